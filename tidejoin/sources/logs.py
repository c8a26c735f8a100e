"""Keyed logs: read a topic or log folder as a log frame, append to one, publish a table.

A log frame has the columns ``key, value, partition, offset, record_ts``. A log folder
is parquet partitioned by ``partition``; a Kafka topic is read from its earliest offset
on first start and written with acknowledgement from all replicas. (The Kafka
connector must be on the classpath to use a topic.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.functions.wire import WireRecord, encode_value
from tidejoin.sources.tables import LOG_SCHEMA

LOG_COLUMNS = ["key", "value", "partition", "offset", "record_ts"]
DEFAULT_PARTITIONS = 12


def topic_name(job_name: str) -> str:
    """The output topic of a named job."""
    return f"{job_name}-topic"


def read_log(spark: SparkSession, source: str, fmt: str = "parquet", streaming: bool = False,
             options: dict[str, str] | None = None) -> DataFrame:
    """Read a log folder (``fmt`` parquet or json) or a Kafka topic (``fmt="kafka"``,
    ``source`` = topic) as a log frame, in batch or as a stream."""
    reader = spark.readStream if streaming else spark.read
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", source)
        opts.setdefault("startingOffsets", "earliest")
        raw = reader.format("kafka").options(**opts).load()
        return raw.select(F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"),
                          "partition", "offset", F.col("timestamp").alias("record_ts"))
    return reader.schema(LOG_SCHEMA).options(**opts).format(fmt).load(source).select(*LOG_COLUMNS)


def write_log(df: DataFrame, target: str, fmt: str = "parquet", mode: str = "append",
              options: dict[str, str] | None = None) -> None:
    """Append a log frame to a log folder or, with ``fmt="kafka"``, a topic."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("topic", target)
        opts.setdefault("kafka.acks", "all")
        # The topic numbers records as they come: one task writes a key's records in order,
        # and the producer picks the key's partition among those that the topic has.
        (df.repartition("key").sortWithinPartitions("offset").select("key", "value")
         .write.format("kafka").options(**opts).save())
        return
    df.select(*LOG_COLUMNS).write.mode(mode).partitionBy("partition").format(fmt).save(target)


def key_partition(key: str, partitions: int = DEFAULT_PARTITIONS):
    """Partition of a key: equal keys always share one partition."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int")


def publish(table: DataFrame, record: WireRecord, key: str, order: str,
            partitions: int = DEFAULT_PARTITIONS, time: str = "record_ts") -> DataFrame:
    """A table as a keyed log: one JSON record per row, keyed by ``key``.

    Equal keys share a partition. When ``order`` is a numeric arrival sequence it is the
    offset, so offsets are unique within a partition and rise with arrival per key.
    A table without an arrival order (one row per key, such as a roster) takes Spark's
    row ids as offsets: unique across the frame, so within each partition, and computed
    without gathering a partition's rows into one task.
    """
    out = table.select(F.col(key).alias("key"), encode_value(record).alias("value"),
                       key_partition(key, partitions).alias("partition"),
                       F.col(order).alias("__order"), F.col(time).alias("record_ts"))
    if dict(table.dtypes)[order] in ("bigint", "int"):
        out = out.withColumn("offset", F.col("__order").cast("bigint"))
    else:
        out = out.withColumn("offset", F.monotonically_increasing_id())
    return out.select(*LOG_COLUMNS)
