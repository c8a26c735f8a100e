"""Jobs that write a result log, read one, or correct what one holds."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.functions.orders import UNKNOWN_TIER, customer_order, fill_unmatched
from tidejoin.functions.repair import repair
from tidejoin.functions.wire import (CUSTOMER_ORDER_RECORD, ORDER_RECORD, TIER_RECORD, decode, encode_value,
                                     quarantine)
from tidejoin.operators.common import tasks_for
from tidejoin.operators.joins import next_change_join, table_join, window_join
from tidejoin.operators.tables import committed_versions
from tidejoin.plans.inputs import decoded_orders, decoded_tiers, order_log, placed_orders, tier_log, tier_updates
from tidejoin.plans.jobs import CHANGE_ORDER, JOBS, RECORD_IDS, batch_job
from tidejoin.session import scratch_root
from tidejoin.sources.logs import publish, read_log, write_log
from tidejoin.sources.tables import read_table
from tidejoin.streaming.jobs import run_job
from tidejoin.streaming.log_sink import append_batch
from tidejoin.streaming.supervision import start_jobs

RESULT_COLUMNS = ["partition", "offset", "order_id", "customer_id", "customer_tier", "product_id", "amount",
                  "timestamp", "record_ts"]
ORDERS_AT_ONCE = 1_000_000


def decoded_results(log: DataFrame) -> DataFrame:
    """The enriched orders of a result log with their positions."""
    return decode(log, CUSTOMER_ORDER_RECORD).withColumnRenamed("seq", "offset").select(*RESULT_COLUMNS)


def log_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and tier changes published to logs, joined by the default job, and read back from its result log."""
    root = scratch_root(spark, "log-round-trip")
    orders, tiers = f"{root}/orders-topic", f"{root}/customers-topic"
    write_log(publish(placed_orders(spark, data_dir), ORDER_RECORD, "order_id", "seq"), orders)
    write_log(publish(tier_updates(spark, data_dir), TIER_RECORD, "customer_id", "seq"), tiers)
    job = run_job(spark, "stream-table-left", orders, tiers, f"{root}/jobs")
    return decoded_results(read_log(spark, job["output"]))


def resolve_unknown_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that the default job gave tier ``Unknown``, with the first tier their customer received afterwards.

    The first job writes its result log; this one reads it, so each row keeps its position there.
    """
    log = batch_job(spark, order_log(spark, data_dir), tier_log(spark, data_dir), "stream-table-left",
                    scratch_root(spark, "resolve-unknown"))["output"]
    unknown = decoded_results(read_log(spark, log)).where(F.col("customer_tier") == UNKNOWN_TIER)
    kept = [c for c in RESULT_COLUMNS if c not in ("customer_tier", "record_ts")]
    found = next_change_join(
        unknown, decoded_tiers(spark, data_dir), "customer_id", stream_id=["partition", "offset"],
        change_order=CHANGE_ORDER, joiner=lambda o, c: [
            *[o.getField(name).alias(name) for name in kept], c.getField("tier").alias("customer_tier"),
            c.getField("record_ts").alias("known_at")])
    return found.select(*RESULT_COLUMNS, "known_at")


def arrival_bucket(orders: DataFrame) -> dt.timedelta:
    """The range of arrival numbers, as a time span, that one task looks up when these are the time axis of a join."""
    lo, hi, n = orders.agg(F.min("seq"), F.max("seq"), F.count("*")).first()
    # Arrival numbers have gaps, so the range follows from the number of orders too.
    return dt.timedelta(microseconds=((hi or 0) - (lo or 0)) // math.ceil((n + 1) / ORDERS_AT_ONCE) + 1)


def late_tier_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that got another tier on arrival than the one their customer held at the order's time.

    The stream-table job answers each order when it is read. An order or a change that comes late then
    leads to a wrong tier. Each such order is published again, keyed by order id, with the right one.
    """
    arrived = lambda df: df.withColumn("arrived", F.timestamp_micros("seq"))  # arrival order as a time axis
    orders = arrived(read_table(spark, data_dir, "surge_orders"))
    changes = arrived(read_table(spark, data_dir, "surge_tiers"))
    fields = ["seq", "order_id", "customer_id", "product_id", "amount", "timestamp"]
    with_tier = lambda kept, name: lambda o, c: [*[o.getField(f).alias(f) for f in kept],
                                                 fill_unmatched(c.getField("tier")).alias(name)]
    tasks = tasks_for(orders, changes)
    given = table_join(orders, changes, "customer_id", time="arrived", result_source="record_ts", tasks=tasks,
                       bucket=arrival_bucket(orders), joiner=with_tier(fields, "given_tier"))
    both = table_join(given, changes, "customer_id", tasks=tasks, joiner=with_tier([*fields, "given_tier"], "right_tier"))
    root = scratch_root(spark, "late-tier-corrections")
    both.where(F.col("given_tier") != F.col("right_tier")).write.parquet(f"{root}/rows")
    wrong = spark.read.parquet(f"{root}/rows")
    append_batch(wrong.withColumn("customer_tier", F.col("right_tier")).select(
        F.col("order_id").alias("key"), encode_value(CUSTOMER_ORDER_RECORD).alias("value"), "record_ts"),
        0, f"{root}/late-tier-corrections-topic")
    return wrong.select("seq", "order_id", "customer_id", "given_tier", "right_tier", "record_ts")


def compare_join_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each kind of join makes of every order: the tier held at its time, and those of the changes nearby."""
    root = scratch_root(spark, "compare-join-jobs")
    decoded_orders(spark, data_dir).distinct().write.parquet(f"{root}/orders")
    decoded_tiers(spark, data_dir).distinct().write.parquet(f"{root}/changes")
    orders, changes = spark.read.parquet(f"{root}/orders"), spark.read.parquet(f"{root}/changes")
    ids = ["partition", "seq", "order_id", "customer_id"]
    own = lambda o: [o.getField(c).alias(c) for c in ids]
    held = table_join(orders, changes, "customer_id", stream_id=RECORD_IDS, change_order=CHANGE_ORDER,
                      tasks=tasks_for(orders, changes),
                      joiner=lambda o, c: [*own(o), c.getField("tier").alias("held_tier")])
    near = (window_join(orders, changes, "customer_id", left_id=RECORD_IDS, right_id=RECORD_IDS,
                        joiner=lambda o, c: [*own(o)[:2], c.getField("tier").alias("tier")])
            .groupBy(*RECORD_IDS).agg(F.count("*").alias("n"), F.sort_array(F.collect_set("tier")).alias("tiers")))
    tiers = F.coalesce("tiers", F.array().cast("array<string>"))
    agree = (F.size(tiers) == 1) & (F.element_at("tiers", 1) == F.col("held_tier"))
    return held.join(near, RECORD_IDS, "left").select(
        *ids, "held_tier", F.coalesce("n", F.lit(0)).cast("long").alias("nearby_changes"), tiers.alias("nearby_tiers"),
        F.coalesce(agree, F.lit(False)).alias("agree"))


def redrive(spark: SparkSession, quarantined: DataFrame, changes: DataFrame, log: str, deliveries: str) -> DataFrame:
    """Mend quarantined orders, give them their tier, and append those not delivered yet to a result log.

    Every run first writes what it is about to deliver as the next numbered table below ``deliveries``, and
    the log takes each number once. So a run that stopped halfway is completed by the next one, and
    nothing is delivered twice. Returns all deliveries; ``partition`` and ``offset`` are the order's.
    """
    mended = decode(repair(quarantined, ORDER_RECORD), ORDER_RECORD).distinct()
    rows = table_join(mended, changes, "customer_id", stream_id=RECORD_IDS, change_order=CHANGE_ORDER,
                      joiner=lambda o, c: [*customer_order(o, c), o.getField("partition").alias("partition"),
                                           o.getField("seq").alias("offset")]).select(*RESULT_COLUMNS)
    versions = committed_versions(spark, deliveries)
    if versions:
        delivered = spark.read.parquet(*[f"{deliveries}/version={v:08d}" for v in versions])
        rows = rows.join(delivered.select("partition", "offset"), ["partition", "offset"], "left_anti")
    number = versions[-1] + 1 if versions else 1
    rows.select(*RESULT_COLUMNS).write.parquet(f"{deliveries}/version={number:08d}")
    for version in [*versions, number]:
        append_batch(spark.read.parquet(f"{deliveries}/version={version:08d}").select(
            F.col("order_id").alias("key"), encode_value(CUSTOMER_ORDER_RECORD).alias("value"), "record_ts"),
            version, log, writer="redrive")
    return spark.read.parquet(*[f"{deliveries}/version={v:08d}" for v in [*versions, number]]).select(*RESULT_COLUMNS)


def redrive_quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid order records that can be mended without guessing, enriched and delivered as the default job would."""
    root = scratch_root(spark, "redrive")
    quarantine(order_log(spark, data_dir), ORDER_RECORD).dropDuplicates(["partition", "offset"]).write.parquet(
        f"{root}/quarantine")
    return redrive(spark, spark.read.parquet(f"{root}/quarantine").drop("error"), decoded_tiers(spark, data_dir),
                   f"{root}/customer-orders-stream-table-left-topic", f"{root}/deliveries")


def supervise_customer_orders_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All jobs run side by side in strict mode until they have read both logs or met an invalid record.

    One row for each job: its state, and for a failed one the position and reason of the record.
    """
    root = scratch_root(spark, "supervised")
    sources = [f"{root}/orders-topic", f"{root}/customers-topic"]
    write_log(order_log(spark, data_dir), sources[0])
    write_log(tier_log(spark, data_dir), sources[1])
    running = start_jobs(spark, JOBS, *sources, f"{root}/jobs")
    try:
        for job in running:
            job.catch_up()
    finally:
        for job in running:
            job.stop()
    tables = {"orders": "order_log", "customers": "tier_log"}
    rows = []
    for job in running:
        why = job.failure(spark)
        rows.append((job.name, job.state, why and tables.get(why.source), why and why.partition, why and why.offset,
                     why and why.error))
    return spark.createDataFrame(rows, "job STRING, state STRING, log STRING, partition INT, offset BIGINT, error STRING")
