"""The five customer-orders jobs, from raw logs to an output log, in batch form.

Each job decodes both raw logs (invalid records go to its quarantine, or stop it with
``on_error="fail"``), keys orders by customer, joins them to tier changes and appends
JSON records keyed by order id (the outer job: by customer id) to its result log. The streaming form of
each job, with a checkpoint and resume, is :func:`tidejoin.streaming.jobs.run_job`.

Records are identified by (partition, offset); the decoded ``seq`` is the offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.functions.orders import customer_order, pair
from tidejoin.functions.wire import (CUSTOMER_ORDER_RECORD, ORDER_RECORD, TIER_RECORD, WireRecord, decode,
                                     encode_pair, encode_value, validate)
from tidejoin.operators.common import tasks_for
from tidejoin.operators.event_time import with_stream_time
from tidejoin.operators.joins import table_join, window_join
from tidejoin.plans.inputs import decoded_orders, decoded_tiers, order_log, tier_log
from tidejoin.session import scratch_root
from tidejoin.sources.logs import read_log, topic_name
from tidejoin.sources.tables import split_table
from tidejoin.streaming.jobs import job_paths
from tidejoin.streaming.log_sink import append_batch

JOB_PREFIX = "customer-orders-"
JOBS = ("stream-stream-inner", "stream-stream-left", "stream-stream-outer",
        "stream-table-inner", "stream-table-left")
RECORD_IDS = ["partition", "seq"]
# Among tier changes at one instant, the greatest (offset, partition) is the latest.
CHANGE_ORDER = ["seq", "partition"]
JOIN_WINDOW = "10 seconds"


def enrich(orders: DataFrame, changes: DataFrame, kind: str,
           window: str = JOIN_WINDOW, time: str = "record_ts", tasks: int | None = None) -> DataFrame:
    """Run one job's join on decoded frames; returns the output log rows
    (``key``, ``value``, ``record_ts``)."""
    if kind.startswith("stream-stream-"):
        how = {"inner": "inner", "left": "left", "outer": "full"}[kind.rsplit("-", 1)[1]]
        if how == "full":
            rows = window_join(orders, changes, "customer_id", window=window, how="full",
                               left_id=RECORD_IDS, right_id=RECORD_IDS, joiner=pair)
            return rows.select("key", encode_pair(ORDER_RECORD, "order", TIER_RECORD, "customer")
                               .alias("value"), "record_ts")
        rows = window_join(orders, changes, "customer_id", window=window, how=how,
                           left_id=RECORD_IDS, right_id=RECORD_IDS, joiner=customer_order)
    elif kind.startswith("stream-table-"):
        how = kind.rsplit("-", 1)[1]
        rows = table_join(orders, changes, "customer_id", how=how, lookup="as_of", time=time,
                          stream_id=RECORD_IDS, change_order=CHANGE_ORDER,
                          joiner=customer_order, result_source="record_ts", tasks=tasks)
    else:
        raise ValueError(f"unknown job {kind!r}")
    return rows.select(F.col("order_id").alias("key"),
                       encode_value(CUSTOMER_ORDER_RECORD).alias("value"), "record_ts")


def decoded_once(log: DataFrame, record: WireRecord, path: str, on_error: str,
                 source: str) -> tuple[DataFrame, DataFrame | None]:
    """Decode a log into tables below ``path``: its valid records, and the invalid ones with their reason.

    Joins read their inputs several times, and decoding costs more than anything else they do.
    """
    if on_error == "fail":
        decode(log, record, on_error, source=source).write.parquet(path)
        return log.sparkSession.read.parquet(path), None
    checked = validate(log, record)
    raw = [F.when(F.col("error").isNotNull(), F.col(c)).alias(c) for c in ("key", "value")]
    fields = [f.column for f in record.fields]
    rows = split_table(checked.select(*fields, "record_ts", "partition", F.col("offset").alias("seq"), *raw, "error",
                                      F.col("error").isNull().alias("valid")), "valid", path)
    return (rows.where("valid").select(*fields, "record_ts", "partition", "seq"),
            rows.where("NOT valid").select("partition", F.col("seq").alias("offset"), "key", "value", "record_ts", "error"))


def batch_job(spark: SparkSession, orders_log: DataFrame, tiers_log: DataFrame, kind: str, root: str,
              on_error: str = "skip") -> dict[str, str]:
    """Run a job once over two whole logs, under its name below ``root``.

    Returns its folders: ``output`` is its result log, ``quarantine`` holds the invalid records of both inputs.
    """
    name = f"{JOB_PREFIX}{kind}"
    paths = job_paths(root, name)
    paths["output"] = f"{paths['sink']}/{topic_name(name)}"
    orders, bad_orders = decoded_once(orders_log, ORDER_RECORD, f"{paths['table']}/orders", on_error, "orders")
    changes, bad_changes = decoded_once(tiers_log, TIER_RECORD, f"{paths['table']}/customers", on_error, "customers")
    if on_error == "skip":
        (bad_orders.select(F.lit("orders").alias("topic"), "*")
         .unionByName(bad_changes.select(F.lit("customers").alias("topic"), "*"))
         .dropDuplicates(["topic", "partition", "offset"]).write.parquet(paths["quarantine"]))
    append_batch(enrich(orders, changes, kind, tasks=tasks_for(orders, changes)), 0, paths["output"])
    return paths


def customer_orders_job(spark: SparkSession, data_dir: str, kind: str, on_error: str = "skip") -> DataFrame:
    """What a job writes to its result log for the logs of a data folder."""
    paths = batch_job(spark, order_log(spark, data_dir), tier_log(spark, data_dir), kind,
                      scratch_root(spark, "batch-jobs"), on_error)
    return read_log(spark, paths["output"]).select("key", "value", "record_ts")


def customer_orders_stream_stream_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders paired with tier changes of their customer within 10 s, keyed by order id."""
    return customer_orders_job(spark, data_dir, "stream-stream-inner")


def customer_orders_stream_stream_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the inner job, plus orders with no change nearby, tier ``Unknown``."""
    return customer_orders_job(spark, data_dir, "stream-stream-left")


def customer_orders_stream_stream_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer 10 s join with nested sides, keyed by customer id."""
    return customer_orders_job(spark, data_dir, "stream-stream-outer")


def customer_orders_stream_table_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the tier current at their record time; orders before any change dropped."""
    return customer_orders_job(spark, data_dir, "stream-table-inner")


def customer_orders_stream_table_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default job: every order with the tier current at its record time, or ``Unknown``."""
    return customer_orders_job(spark, data_dir, "stream-table-left")


def arrival_order_tier_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream-table left join replayed in the order the logs were read.

    A consumer reads each partition in offset order, so a record stamped earlier than
    records before it is processed when its partition's stream time has already moved
    on. Each record is placed at that stream time (the running maximum of record time
    in offset order within its partition) instead of its own stamp; a late order then
    sees the tier current when it was read, and a late change overrides from then on.
    """
    orders = with_stream_time(decoded_orders(spark, data_dir), arrival="seq", by="partition")
    changes = with_stream_time(decoded_tiers(spark, data_dir), arrival="seq", by="partition")
    orders = orders.drop("__chunk").withColumnRenamed("stream_time", "read_at")
    changes = changes.drop("__chunk").withColumnRenamed("stream_time", "read_at")
    return enrich(orders, changes, "stream-table-left", time="read_at")
