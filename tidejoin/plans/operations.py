"""Running the joined service: start-up from history, closing of days, balance of a job, and what tiers do."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidejoin.functions.orders import fill_unmatched
from tidejoin.functions.wire import CUSTOMER_ORDER_RECORD, encode_value
from tidejoin.operators.common import tasks_for, utc_day, utc_hour
from tidejoin.operators.event_time import with_neighbor, with_stream_time
from tidejoin.operators.joins import latest_by_key, table_join
from tidejoin.operators.tables import committed_versions, fold_into, read_folded
from tidejoin.operators.totals import totals_around
from tidejoin.plans.inputs import customer_roster, order_log, tier_log
from tidejoin.plans.result_logs import arrival_bucket, decoded_results
from tidejoin.plans.streaming import replay
from tidejoin.session import scratch_root
from tidejoin.sources.logs import read_log, write_log
from tidejoin.sources.tables import ORDER_SCHEMA, read_table
from tidejoin.streaming.jobs import run_job, run_until_done, stream_folder
from tidejoin.streaming.log_sink import append_batch

LIVE_FROM = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)
BEFORE_ALL = -2**62  # arrival number of what was known at the start
ORDER_FIELDS = ["seq", "order_id", "customer_id", "product_id", "amount", "timestamp"]


def orders_around_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer ordered in the day before and the day after every tier change."""
    changes = with_neighbor(read_table(spark, data_dir, "surge_tiers").dropDuplicates(["seq"]), "customer_id", ["tier"])
    orders = latest_by_key(read_table(spark, data_dir, "surge_orders"), "order_id")
    around = totals_around(changes, orders, "customer_id", "amount", "24 hours")
    return changes.join(around, "seq").select(
        "seq", "customer_id", F.col("prev_tier").alias("from_tier"), "tier", "record_ts",
        F.col("n_before").alias("orders_before"), F.col("sum_before").alias("amount_before"),
        F.col("n_after").alias("orders_after"), F.col("sum_after").alias("amount_after"))


ORDERS_AROUND_TIER_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM surge_tiers),
f AS (SELECT *, lag(tier) OVER (PARTITION BY customer_id ORDER BY record_ts, seq) AS from_tier FROM c),
o AS (SELECT order_id, arg_max(customer_id, seq) AS customer_id, arg_max(amount, seq) AS amount,
             arg_max(record_ts, seq) AS at FROM surge_orders GROUP BY order_id)
SELECT f.seq, f.customer_id, f.from_tier, f.tier, f.record_ts,
       count(o.at) FILTER (WHERE o.at < f.record_ts) AS orders_before,
       coalesce(sum(o.amount) FILTER (WHERE o.at < f.record_ts), 0) AS amount_before,
       count(o.at) FILTER (WHERE o.at >= f.record_ts) AS orders_after,
       coalesce(sum(o.amount) FILTER (WHERE o.at >= f.record_ts), 0) AS amount_after
FROM f LEFT JOIN o ON o.customer_id = f.customer_id AND o.at >= f.record_ts - INTERVAL 24 HOUR
                  AND o.at < f.record_ts + INTERVAL 24 HOUR
GROUP BY ALL
"""


def balance_customer_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default job on both logs, and balance what it wrote against the order log, hour by hour."""
    root = scratch_root(spark, "balance")
    sources = [f"{root}/orders-topic", f"{root}/customers-topic"]
    write_log(order_log(spark, data_dir), sources[0])
    write_log(tier_log(spark, data_dir), sources[1])
    job = run_job(spark, "stream-table-left", *sources, f"{root}/jobs")
    return balance(read_log(spark, sources[0]), spark.read.parquet(job["quarantine"]).where("topic = 'orders'"),
                   decoded_results(read_log(spark, job["output"])), f"{root}/hours")


def balance(orders: DataFrame, quarantined: DataFrame, results: DataFrame, path: str) -> DataFrame:
    """Per UTC hour, the records of an order log, and those that are copies, in quarantine or delivered.

    The figures are written to ``path``. An hour in which they do not add up raises an error that names it.
    """
    hour = utc_hour("record_ts").alias("hour")
    ids = orders.groupBy("partition", "offset", hour).agg(F.count("*").alias("n"))
    parts = [ids.groupBy("hour").agg(F.sum("n").alias("records"), F.sum(F.col("n") - 1).alias("copies")),
             quarantined.groupBy(hour).agg(F.count("*").alias("quarantined")),
             results.groupBy(hour).agg(F.count("*").alias("delivered"), F.sum("amount").alias("amount"))]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    figures = ["records", "copies", "quarantined", "delivered", "amount"]
    rows.groupBy("hour").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures]).write.parquet(path)
    out = orders.sparkSession.read.parquet(path)
    wrong = out.where("records != copies + quarantined + delivered").orderBy("hour").select("hour").collect()
    if wrong:
        raise RuntimeError("orders were lost, repeated or made up in the hours " + ", ".join(str(r["hour"]) for r in wrong))
    return out


def restate_daily_tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and revenue per tier as published when the day closed, and as they stand now."""
    return publish_days(spark, read_table(spark, data_dir, "surge_orders"), read_table(spark, data_dir, "surge_tiers"),
                        scratch_root(spark, "daily-revenue"))


def publish_days(spark: SparkSession, orders: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Publish the figures of each day that has closed, and correct those published before.

    Orders and changes share one arrival sequence. A day closes with the first record of a later day. Its figures
    rest on what had arrived by then; they are appended to ``<path>/published`` once and stay. Closed
    days whose figures differ by now go to ``<path>/corrections``, a new table for each run. Returns both figures for
    every day and tier; those of a day still open are not published (null).
    """
    work = scratch_root(spark, "closing-days")
    arrivals = (orders.distinct().withColumn("is_order", F.lit(True))
                .unionByName(changes.distinct().withColumn("is_order", F.lit(False)), allowMissingColumns=True))
    # A record is on time for each day that is not over in stream time: the one in progress and later ones.
    (with_stream_time(arrivals).withColumn("day", utc_day("record_ts")).withColumn("in_progress", utc_day("stream_time"))
     .drop("stream_time", "__chunk").write.parquet(f"{work}/arrivals"))
    arrivals = spark.read.parquet(f"{work}/arrivals")
    tasks = tasks_for(arrivals)
    in_progress = arrivals.agg(F.max("in_progress")).first()[0]
    orders, changes = arrivals.where("is_order").drop("tier"), arrivals.where("NOT is_order")

    # An order counts by its last record: of all, or of those that came before the day closed.
    amended = F.lead("in_progress").over(Window.partitionBy("order_id").orderBy("seq"))
    orders = (orders.withColumn("amended", amended).withColumn("final", F.col("amended").isNull())
              .withColumn("on_time", (F.col("in_progress") == F.col("day"))
                          & (F.col("final") | (F.col("amended") > F.col("day"))))
              .where("final OR on_time").select("seq", "customer_id", "day", "amount", "record_ts", "final", "on_time"))
    kept = ["seq", "customer_id", "day", "amount", "final", "on_time"]
    now = table_join(orders, changes, "customer_id", tasks=tasks, joiner=lambda o, c: [
        *[o.getField(f).alias(f) for f in kept], fill_unmatched(c.getField("tier")).alias("tier")])
    both = table_join(now, _known_by_day(orders, changes), ["customer_id", "day"], tasks=tasks, joiner=lambda o, c: [
        *[o.getField(f).alias(f) for f in [*kept, "tier"]], fill_unmatched(c.getField("tier")).alias("tier_then")])
    counted = both.select("day", "amount", F.explode(F.array(
        F.struct(F.col("tier").alias("customer_tier"), F.col("final").alias("now"), F.lit(False).alias("then")),
        F.struct(F.col("tier_then").alias("customer_tier"), F.lit(False).alias("now"), F.col("on_time").alias("then"))
    )).alias("as")).select("day", "amount", "as.*").where("now OR then")
    counted.groupBy("day", "customer_tier").agg(
        F.count_if("now").alias("orders"), F.sum(F.when(F.col("now"), F.col("amount"))).alias("amount"),
        F.count_if("then").alias("published_orders"), F.sum(F.when(F.col("then"), F.col("amount"))).alias("published_amount"),
    ).fillna(0.0, ["amount", "published_amount"]).write.parquet(f"{work}/figures")
    figures = spark.read.parquet(f"{work}/figures")
    closed = F.col("day") < F.lit(in_progress)

    new = figures.where(closed & (F.col("published_orders") > 0)).select(
        "day", "customer_tier", "published_orders", "published_amount")
    versions = committed_versions(spark, f"{path}/published")
    if versions:
        there = spark.read.parquet(*[f"{path}/published/version={v:08d}" for v in versions])
        new = new.join(there.select("day").distinct(), "day", "left_anti")
    number = versions[-1] + 1 if versions else 1
    new.write.parquet(f"{path}/published/version={number:08d}")
    published = spark.read.parquet(*[f"{path}/published/version={v:08d}" for v in [*versions, number]])

    was = lambda name: F.when(closed, F.coalesce(name, F.lit(0))).alias(name)
    out = (figures.drop("published_orders", "published_amount").join(published, ["day", "customer_tier"], "full")
           .select("day", "customer_tier", was("published_orders"), was("published_amount"),
                   F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("amount", F.lit(0.0)).alias("amount"))
           .where(F.coalesce("published_orders", F.lit(0)) + F.col("orders") > 0))
    # Equal amounts summed in another order may differ in their last digits.
    moved = F.abs(F.col("amount") - F.col("published_amount")) > 1e-9 * F.abs("amount")
    out.where(closed & ((F.col("orders") != F.col("published_orders")) | moved)).write.parquet(
        f"{path}/corrections/version={number:08d}")
    return out


def _known_by_day(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The tier changes that were known when a day closed, for each customer and day with orders.

    These are the day's own changes that came on time, and the last one of the days before, late ones included
    from the day on in which they arrived.
    """
    change = F.struct("record_ts", "seq", "tier").alias("change")
    own = changes.where(F.col("in_progress") == F.col("day")).select("customer_id", "day", change)
    seen_from = F.greatest("in_progress", F.date_add("day", 1)).alias("day")
    earlier = changes.groupBy("customer_id", seen_from).agg(F.max(change).alias("change"))
    wanted = orders.select("customer_id", "day").distinct().withColumn("wanted", F.lit(True))
    so_far = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    carried = (earlier.unionByName(wanted, allowMissingColumns=True).withColumn("change", F.max("change").over(so_far))
               .where("wanted AND change IS NOT NULL").drop("wanted"))
    return own.unionByName(carried).select("customer_id", "day", "change.*")


def backfill_then_follow_live(spark: SparkSession, data_dir: str, cut: dt.datetime = LIVE_FROM) -> DataFrame:
    """Orders with their tiers from a service that works off its history and then follows live input.

    The first record at or past ``cut`` begins the live part. An order of the history gets the tier held at its
    record time, a live one the tier known when it arrives; where no change says it, the roster does.
    Both go to one result log. The live part stops and resumes between slices of its input.
    """
    root = scratch_root(spark, "backfill")
    log, known, feed = f"{root}/customer-orders-stream-table-left-topic", f"{root}/tiers", f"{root}/in/live"
    orders, changes = [read_table(spark, data_dir, name).distinct() for name in ("surge_orders", "surge_tiers")]
    first = (orders.select("seq", "record_ts").unionByName(changes.select("seq", "record_ts"))
             .where(F.col("record_ts") >= F.lit(cut)).agg(F.min("seq")).first()[0])
    is_live = F.lit(False) if first is None else F.col("seq") >= first
    roster = customer_roster(spark, data_dir).select("customer_id", "tier", F.lit(BEFORE_ALL).alias("seq"))

    def deliver(rows: DataFrame, phase: str, number: int) -> None:
        # A repeated batch gives the same rows again; they count once in the log and when read.
        path = f"{root}/results/{phase}/{number}"
        rows.withColumn("phase", F.lit(phase)).write.mode("append").parquet(path)
        append_batch(spark.read.parquet(path).dropDuplicates(["seq"]).select(
            F.col("order_id").alias("key"), encode_value(CUSTOMER_ORDER_RECORD).alias("value"), "record_ts"),
            number, log, writer=phase)

    def enriched(orders: DataFrame, changes: DataFrame, **how) -> DataFrame:
        return table_join(orders, changes, "customer_id", result_source="record_ts", **how, joiner=lambda o, c: [
            *[o.getField(f).alias(f) for f in ORDER_FIELDS], fill_unmatched(c.getField("tier")).alias("customer_tier")])

    past = changes.where(~is_live).select("customer_id", "tier", "seq", "record_ts")
    start = roster.withColumn("record_ts", F.timestamp_micros("seq"))
    deliver(enriched(orders.where(~is_live), past.unionByName(start)), "history", 0)
    fold_into(spark, known, past.drop("record_ts").unionByName(roster), "customer_id", number=1)

    def follow(batch: DataFrame, number: int) -> None:
        arrived = lambda df: df.withColumn("arrived", F.timestamp_micros("seq"))
        new = batch.where("NOT is_order").select("customer_id", "tier", "seq")
        live = batch.where("is_order").drop("is_order", "tier")
        before = read_folded(spark, known, "customer_id", number=number + 1)
        deliver(enriched(arrived(live), arrived(before.unionByName(new)), time="arrived", bucket=arrival_bucket(live)),
                "live", number)
        fold_into(spark, known, new, "customer_id", number=number + 2)

    live = (orders.withColumn("is_order", F.lit(True))
            .unionByName(changes.withColumn("is_order", F.lit(False)), allowMissingColumns=True).where(is_live))
    if first is not None:
        replay([(live, feed)], lambda: run_until_done(
            stream_folder(spark, feed, f"{ORDER_SCHEMA}, is_order BOOLEAN, tier STRING"), "follow-live", f"{root}/sink",
            f"{root}/checkpoint", foreach_batch=follow), batches=2)
    return spark.read.option("recursiveFileLookup", True).parquet(f"{root}/results").dropDuplicates(["seq"]).select(
        "seq", "phase", "order_id", "customer_id", "customer_tier", "product_id", "amount", "timestamp", "record_ts")
