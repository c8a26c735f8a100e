"""Streaming forms agree with batch, survive a restart, and hold their laws."""

from __future__ import annotations

from collections import Counter

import pytest

from pyspark.sql import functions as F

from conftest import data_dir
from tidejoin.operators.event_time import drop_late
from tidejoin.operators.joins import window_join
from tidejoin.plans import  jobs, logs, tiers
from tidejoin.sources.tables import read_table
from tidejoin.session import scratch_root
from tidejoin.sources.logs import read_log
from tidejoin.streaming.jobs import (end_inputs, run_job, run_until_done, start,
                                     stream_anchored_windows, stream_folder)

FOLDER = data_dir("sf0.001")
COLS = ["order_id", "customer_id", "customer_tier", "product_id", "amount", "timestamp",
        "record_ts"]


def bag(df, cols=COLS):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """The tables as four files each, every file a partition of its own, as large tables have."""
    folder = str(tmp_path_factory.mktemp("many"))
    for name in ("placed_orders", "tier_updates", "order_log", "tier_log"):
        spark.read.parquet(f"{FOLDER}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))
    yield folder
    spark.conf.unset("spark.sql.files.openCostInBytes")


def on_time(spark, name):
    kept, _ = drop_late(read_table(spark, FOLDER, name), "10 seconds", "0 seconds")
    return {r["seq"] for r in kept.collect()}


def pair_rules(spark):
    """Order rows of the window left join, split by whether every record involved is on time."""
    orders, changes = on_time(spark, "placed_orders"), on_time(spark, "tier_updates")
    o = read_table(spark, FOLDER, "placed_orders").dropDuplicates(["seq"])
    c = read_table(spark, FOLDER, "tier_updates").dropDuplicates(["seq"])
    near = (o.alias("o").join(c.alias("c"), "customer_id")
            .where("abs(unix_micros(o.record_ts) - unix_micros(c.record_ts)) <= 10000000")
            .select("order_id", F.col("o.seq").alias("o"), F.col("c.seq").alias("c")).collect())
    late = {r["order_id"] for r in near if r["o"] not in orders or r["c"] not in changes}
    return late | {r["order_id"] for r in o.collect() if r["seq"] not in orders}


def test_stream_full_window_join_spreads_a_busy_customer(spark):
    # Made-up records of one customer: an order each minute, and a change 10 s, 11 s or 0 s after it.
    root = scratch_root(spark, "busy-customer-full")
    minutes = spark.range(600)
    orders = minutes.selectExpr("'C1' customer_id", "id seq", "timestamp_seconds(id * 60 + 5) record_ts")
    changes = minutes.selectExpr("'C1' customer_id", "id seq",
                                 "timestamp_seconds(id * 60 + 5 + element_at(array(10, 11, 0), int(id % 3) + 1)) record_ts")
    schema = "customer_id STRING, seq LONG, record_ts TIMESTAMP"
    for df, folder in ((orders, "orders"), (changes, "changes")):
        df.unionByName(df.where("seq < 9")).coalesce(1).write.parquet(f"{root}/{folder}")  # the first nine come twice
    end_inputs(spark, [f"{root}/orders", f"{root}/changes"], [schema] * 2, ["record_ts"] * 2)
    run_until_done(window_join(
        stream_folder(spark, f"{root}/orders", schema), stream_folder(spark, f"{root}/changes", schema), "customer_id",
        how="full", joiner=lambda o, c: [o.getField("seq").alias("o"), c.getField("seq").alias("c")]),
        "busy-customer-full", f"{root}/out", f"{root}/checkpoint")
    out = spark.read.parquet(f"{root}/out").where("coalesce(o, c) IS NOT NULL")
    lone = [i for i in range(600) if i % 3 == 1]
    assert Counter((r["o"], r["c"]) for r in out.collect()) == Counter(
        [(i, i) for i in range(600) if i % 3 != 1] + [(i, None) for i in lone] + [(None, i) for i in lone])
    assert out.select(F.input_file_name()).distinct().count() > 1


def test_job_keeps_an_order_that_comes_two_days_late(spark):
    # Made-up log records: two orders, then one stamped two days before them.
    root = scratch_root(spark, "two-days-late")
    value = lambda i: '{"orderId":"O%d","customerId":"C1","productId":"P","amount":1}' % i
    for i, day in ((1, 5), (2, 6), (3, 4)):
        spark.sql(f"SELECT 'O{i}' key, '{value(i)}' value, 0 partition, {i}L offset, "
                  f"TIMESTAMP '2024-03-0{day} 00:00:00' record_ts").write.mode("append").partitionBy(
            "partition").parquet(f"{root}/orders")
        spark.sql(f"SELECT 'C1' key, '{{\"customerId\":\"C1\",\"tier\":\"GOLD\"}}' value, 0 partition, {i}L offset, "
                  "TIMESTAMP '2024-03-01 00:00:00' record_ts").write.mode("append").partitionBy(
            "partition").parquet(f"{root}/tiers")
        paths = run_job(spark, "stream-table-left", f"{root}/orders", f"{root}/tiers", f"{root}/jobs")
    assert {r["key"] for r in spark.read.parquet(paths["output"]).collect()} == {"O1", "O2", "O3"}
    assert len(paths["queries"]) == 2
    # The output is a log that another job can read: each partition is numbered without gaps.
    out = read_log(spark, paths["output"]).collect()
    for partition in {r["partition"] for r in out}:
        own = sorted(r["offset"] for r in out if r["partition"] == partition)
        assert own == list(range(len(own)))


def test_anchored_windows_keep_records_that_come_out_of_order(spark):
    # Made-up records: the second batch holds a smaller arrival number and a copy.
    root = scratch_root(spark, "anchored-out-of-order")
    for rows in ([(2, 0), (4, 5)], [(3, 6), (4, 5)]):
        values = ", ".join(f"('C1', {seq}L, timestamp_seconds({second}))" for seq, second in rows)
        spark.sql(f"SELECT * FROM VALUES {values} AS t(customer_id, seq, record_ts)").write.mode("append").parquet(f"{root}/in")
        run_until_done(stream_anchored_windows(stream_folder(
            spark, f"{root}/in", "customer_id STRING, seq LONG, record_ts TIMESTAMP")), "anchored-out-of-order",
            f"{root}/out", f"{root}/checkpoint")
    got = spark.read.parquet(f"{root}/out").selectExpr("seq", "unix_seconds(window_start) start", "dropped").collect()
    assert sorted(map(tuple, got)) == [(2, 0, False), (3, 0, False), (4, 0, False)]


def test_restart_reads_nothing_twice(spark):
    root = scratch_root(spark, "restart")
    for name, topic in (("order_log", "orders-topic"), ("tier_log", "customers-topic")):
        read_table(spark, FOLDER, name).write.partitionBy("partition").parquet(f"{root}/{topic}")
    first = run_job(spark, "stream-stream-inner", f"{root}/orders-topic",
                    f"{root}/customers-topic", f"{root}/jobs")
    n = spark.read.parquet(first["output"]).count()
    again = run_job(spark, "stream-stream-inner", f"{root}/orders-topic",
                    f"{root}/customers-topic", f"{root}/jobs")
    assert spark.read.parquet(again["output"]).count() == n
    bad = spark.read.parquet(first["quarantine"])
    assert bad.where(F.col("error").isNull()).count() == 0 and bad.count() > 0


@pytest.mark.parametrize("kind", ["stream-stream-left", "stream-stream-outer"])
def test_named_join_job_flushes_at_end_of_input(spark, kind):
    root = scratch_root(spark, f"flush-{kind}")
    for name, topic in (("order_log", "orders-topic"), ("tier_log", "customers-topic")):
        read_table(spark, FOLDER, name).write.partitionBy("partition").parquet(f"{root}/{topic}")
    paths = run_job(spark, kind, f"{root}/orders-topic", f"{root}/customers-topic",
                    f"{root}/jobs", on_error="skip", end_of_input=True)
    got = bag(spark.read.parquet(paths["output"]), ["key", "value", "record_ts"])
    batch = (jobs.customer_orders_stream_stream_left if kind.endswith("left")
             else jobs.customer_orders_stream_stream_outer)(spark, FOLDER)
    assert got == bag(batch, ["key", "value", "record_ts"])
    with pytest.raises(ValueError, match="was ended"):
        run_job(spark, kind, f"{root}/orders-topic", f"{root}/customers-topic", f"{root}/jobs", on_error="skip")
    bad = spark.read.parquet(paths["quarantine"])
    assert bad.where("record_ts > TIMESTAMP '3000-01-01 00:00:00'").count() == 0


def test_strict_job_stops_at_an_invalid_record(spark):
    root = scratch_root(spark, "strict")
    for name, topic in (("order_log", "orders-topic"), ("tier_log", "customers-topic")):
        read_table(spark, FOLDER, name).write.partitionBy("partition").parquet(f"{root}/{topic}")
    with pytest.raises(Exception, match="invalid record"):
        run_job(spark, "stream-table-left", f"{root}/orders-topic", f"{root}/customers-topic",
                f"{root}/jobs", on_error="fail")


def test_restart_with_other_settings_fails_clearly(spark):
    root = scratch_root(spark, "settings")
    for name, topic in (("order_log", "orders-topic"), ("tier_log", "customers-topic")):
        read_table(spark, FOLDER, name).write.partitionBy("partition").parquet(f"{root}/{topic}")
    run_job(spark, "stream-stream-inner", f"{root}/orders-topic", f"{root}/customers-topic",
            f"{root}/jobs", name="orders-job")
    with pytest.raises(ValueError, match="belongs to a job"):
        run_job(spark, "stream-table-left", f"{root}/orders-topic", f"{root}/customers-topic",
                f"{root}/jobs", name="orders-job")
