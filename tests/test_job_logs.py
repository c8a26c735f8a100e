"""Named jobs lose, repeat and falsify nothing, and their results are logs that other jobs read."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidejoin.session import scratch_root
from tidejoin.sources.logs import read_log, write_log
from tidejoin.streaming import jobs, log_sink
from tidejoin.streaming.jobs import run_job
from tidejoin.streaming.log_sink import Positions, append_batch

# Made-up log records of one customer; times are minutes on one day.


def add(spark, folder, partition, offset, minute, **value):
    text = json.dumps(value) if value else "not a record"
    (spark.createDataFrame([(None, text, offset, partition)], "key string, value string, offset long, partition int")
     .selectExpr("key", "value", "offset", f"timestamp'2024-03-05 00:{minute:02}:00' record_ts", "partition")
     .write.mode("append").partitionBy("partition").parquet(folder))


def order(spark, root, number, minute, **place):
    add(spark, f"{root}/orders", place.get("partition", 0), place.get("offset", number), minute,
        orderId=f"O{number}", customerId="C", productId="P", amount=1)


def tier(spark, root, offset, minute, name):
    add(spark, f"{root}/tiers", 0, offset, minute, customerId="C", tier=name)


def run(spark, root, kind, **options):
    paths = run_job(spark, kind, f"{root}/orders", f"{root}/tiers", f"{root}/jobs", **options)
    return paths, {r["key"]: json.loads(r["value"])["customerTier"] for r in read_log(spark, paths["output"]).collect()}


def test_ending_one_job_leaves_the_others_on_the_same_logs_running(spark):
    root = scratch_root(spark, "two-jobs")
    order(spark, root, 1, 1)
    tier(spark, root, 1, 1, "GOLD")
    run(spark, root, "stream-stream-left", name="going-on")
    _, ended = run(spark, root, "stream-stream-left", name="ending", end_of_input=True)
    assert ended == {"O1": "GOLD"}
    order(spark, root, 2, 5)
    tier(spark, root, 2, 5, "SILVER")
    _, out = run(spark, root, "stream-stream-left", name="going-on")
    assert out == {"O1": "GOLD", "O2": "SILVER"}


def test_a_run_that_fails_while_ending_can_be_repeated(spark, monkeypatch):
    root = scratch_root(spark, "fails-ending")
    order(spark, root, 1, 1)
    tier(spark, root, 1, 30, "GOLD")

    def fail(*args, **options):
        raise RuntimeError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="went away"):
        patch.setattr(jobs, "run_until_done", fail)
        run(spark, root, "stream-stream-left", end_of_input=True)
    assert run(spark, root, "stream-stream-left", end_of_input=True)[1] == {"O1": "Unknown"}
    with pytest.raises(ValueError, match="was ended"):
        run(spark, root, "stream-stream-left")


def test_a_change_delivered_again_does_not_bring_an_old_tier_back(spark):
    root = scratch_root(spark, "old-tier")
    tier(spark, root, 1, 1, "GOLD")
    order(spark, root, 1, 2)
    run(spark, root, "stream-table-left")
    tier(spark, root, 2, 3, "SILVER")
    order(spark, root, 2, 4)
    run(spark, root, "stream-table-left")
    tier(spark, root, 1, 1, "GOLD")
    order(spark, root, 3, 5)
    assert run(spark, root, "stream-table-left")[1] == {"O1": "GOLD", "O2": "SILVER", "O3": "SILVER"}


def test_table_jobs_take_no_records_to_python_and_keep_tiers_between_runs(spark):
    root = scratch_root(spark, "in-the-jvm")
    tier(spark, root, 1, 5, "GOLD")
    order(spark, root, 1, 4)
    order(spark, root, 2, 6)
    paths, first = run(spark, root, "stream-table-left")
    assert first == {"O1": "Unknown", "O2": "GOLD"}
    assert "Pandas" not in paths["queries"][0]._jsq.explainInternal(True)
    # Read later, an order gets the tier known by then, unless its own batch holds one for its time.
    tier(spark, root, 2, 3, "SILVER")
    order(spark, root, 3, 2)
    order(spark, root, 4, 4)
    assert run(spark, root, "stream-table-left")[1] == first | {"O3": "GOLD", "O4": "SILVER"}
    order(spark, root, 5, 9)
    assert run(spark, root, "stream-table-left")[1]["O5"] == "SILVER"


def test_an_invalid_record_delivered_again_is_set_aside_once(spark):
    root = scratch_root(spark, "bad-again")
    tier(spark, root, 1, 1, "GOLD")
    for _ in range(2):
        add(spark, f"{root}/orders", 0, 7, 2)
        paths, _ = run(spark, root, "stream-table-left")
    assert [(r["partition"], r["offset"]) for r in spark.read.parquet(paths["quarantine"]).collect()] == [(0, 7)]


def test_a_repeated_batch_keeps_its_positions(spark):
    log = f"{scratch_root(spark, 'repeated-batch')}/log"
    rows = lambda *keys: spark.createDataFrame([(k, k) for k in keys], "key string, value string").selectExpr(
        "key", "value", "timestamp'2024-03-05 00:00:00' record_ts")
    found = lambda: Counter((r["key"], r["partition"], r["offset"]) for r in read_log(spark, log).collect())
    append_batch(rows("a", "b", "c", "c"), 0, log, partitions=2)
    append_batch(rows("a", "d", "e"), 1, log, partitions=2)
    whole = found()
    assert sum(whole.values()) == len(whole) == 7
    # As after a crash between writing the rows and noting that they are complete.
    positions = Positions(spark, log)
    positions.files.rename(positions.path(1, "after"), positions.path(1, "lost"))
    append_batch(rows("e", "d", "a"), 1, log, partitions=2)
    append_batch(rows("e", "d", "a"), 1, log, partitions=2)
    assert found() == whole
    append_batch(rows(), 2, log, partitions=2)
    append_batch(rows("a"), 0, log, partitions=2, writer="another")
    out = found()
    for partition in (0, 1):
        own = sorted(o for _, p, o in out if p == partition)
        assert own == list(range(len(own)))
    assert sum(out.values()) == 8


def test_a_batch_is_kept_once_while_its_positions_are_written(spark, tmp_path, monkeypatch):
    kept = []

    def write(rows, log):
        kept.append(len(spark.sparkContext._jsc.getPersistentRDDs()))
        write_log(rows, log)

    monkeypatch.setattr(log_sink, "write_log", write)
    rows = spark.range(20).selectExpr("string(id) AS key", "'{}' AS value", "timestamp_seconds(id * 600) AS record_ts")
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    append_batch(rows, 0, f"{tmp_path}/log", partitions=2)
    assert kept == [before + 1]
    found = read_log(spark, f"{tmp_path}/log").groupBy("partition").agg(F.sort_array(F.collect_list("offset"))).collect()
    assert sum(len(r[1]) for r in found) == 20 and all(r[1] == list(range(len(r[1]))) for r in found)
