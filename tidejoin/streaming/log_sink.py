"""Appending results to a log, each at the next position of its partition, exactly once.

A result's key picks its partition. Within a batch, a partition's results are numbered in the order
of record time, key and value, after the last one of the batch before. The numbers follow from
the rows alone, so a batch that is repeated after a crash gets the same ones: what it had already
written is recognised by position and not written again.

Small files below ``_positions`` in the log folder (hidden from readers) hold the next offset of every
partition before and after each batch. Several writers may append to one log, one at a time, each
counting its own batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidejoin.operators.common import bucket_of
from tidejoin.sources.logs import DEFAULT_PARTITIONS, key_partition, read_log, write_log

HOUR = 3_600_000_000  # microseconds
NO_HOUR = -2**62  # records without a time come first


class Positions:
    """The next offset of each partition of a log folder, before and after each batch of a writer."""

    def __init__(self, spark: SparkSession, log: str, writer: str = "job"):
        self.jvm, self.writer = spark.sparkContext._jvm, writer
        self.folder = self.jvm.org.apache.hadoop.fs.Path(f"{log.rstrip('/')}/_positions")
        self.files = self.folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, batch: int, state: str):
        return self.jvm.org.apache.hadoop.fs.Path(self.folder, f"{self.writer}-{batch}.{state}")

    def _read(self, path) -> dict[int, int]:
        stream = self.files.open(path)
        try:
            return {int(k): v for k, v in json.loads(bytes(stream.readAllBytes()).decode()).items()}
        finally:
            stream.close()

    def _write(self, path, offsets: dict[int, int]) -> None:
        part = path.suffix(".part")
        stream = self.files.create(part, True)
        stream.write(bytearray(json.dumps(offsets), "utf-8"))
        stream.close()
        self.files.rename(part, path)  # appears at once and complete

    def done(self, batch: int) -> bool:
        return self.files.exists(self.path(batch, "after"))

    def begin(self, batch: int) -> tuple[bool, dict[int, int]]:
        """Whether an earlier try had begun the batch, and the offsets it counts on from."""
        path = self.path(batch, "before")
        if self.files.exists(path):
            return True, self._read(path)
        latest: dict[str, tuple[int, object]] = {}
        for status in (self.files.listStatus(self.folder) if self.files.exists(self.folder) else []):
            name, _, state = status.getPath().getName().rpartition(".")
            if state == "after":
                writer, _, number = name.rpartition("-")
                latest[writer] = max(latest.get(writer, (-1, None)), (int(number), status.getPath()), key=lambda x: x[0])
        following: dict[int, int] = {}
        for _, newest in latest.values():
            for partition, offset in self._read(newest).items():
                following[partition] = max(offset, following.get(partition, 0))
        self._write(path, following)
        return False, following

    def commit(self, batch: int, following: dict[int, int]) -> None:
        self._write(self.path(batch, "after"), following)


def _partition(partitions: int) -> Column:
    return F.coalesce(key_partition("key", partitions), F.lit(0)).alias("partition")


def with_positions(rows: DataFrame, following: dict[int, int], partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """``key, value, record_ts`` with ``partition`` and ``offset``, counting on from ``following``.

    Each hour of a partition is numbered on its own, after the number of records in the hours before it.
    """
    start = F.lit(0).cast("long")
    if following:
        starts = F.create_map(*[F.lit(x) for pair in following.items() for x in pair])
        start = F.coalesce(starts[F.col("partition")].cast("long"), start)
    placed = rows.select("key", "value", _partition(partitions),
                         "record_ts", F.coalesce(bucket_of("record_ts", HOUR), F.lit(NO_HOUR)).alias("hour"))
    hours = Window.partitionBy("partition").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("partition", "hour").agg(F.count("*").alias("n")).select(
        "partition", "hour", F.coalesce(F.sum("n").over(hours), F.lit(0)).alias("before"))
    order = Window.partitionBy("partition", "hour").orderBy("record_ts", "key", "value")
    return (placed.join(before, ["partition", "hour"])
            .withColumn("offset", start + F.col("before") + F.row_number().over(order) - 1).drop("hour", "before"))


def append_batch(rows: DataFrame, batch: int, log: str, partitions: int = DEFAULT_PARTITIONS,
                 writer: str = "job") -> None:
    """Append one batch of ``key, value, record_ts`` to a log folder; a batch already there changes nothing."""
    spark = rows.sparkSession
    positions = Positions(spark, log, writer)
    if positions.done(batch):
        return
    again, following = positions.begin(batch)
    rows = rows.select("key", "value", "record_ts").persist()
    new = with_positions(rows, following, partitions)
    # At most one row for each partition; the positions themselves are worked out once, as they are written.
    counts = rows.groupBy(_partition(partitions)).count().collect()
    if again and counts and _has_rows(spark, log):
        first = min(following.get(r["partition"], 0) for r in counts)
        there = read_log(spark, log).where(F.col("offset") >= first).select("partition", "offset")
        new = new.join(there, ["partition", "offset"], "left_anti")
    if counts:
        write_log(new, log)
    rows.unpersist()
    positions.commit(batch, following | {r["partition"]: following.get(r["partition"], 0) + r["count"] for r in counts})


def _has_rows(spark: SparkSession, log: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(s.getPath().getName().startswith("partition=") for s in files.listStatus(folder))


def log_sink(log: str, fmt: str = "parquet", partitions: int = DEFAULT_PARTITIONS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` step that appends results to a log folder or, with ``fmt="kafka"``, a topic.

    A topic numbers its records itself, and a repeated batch is sent again.
    """
    def append(rows: DataFrame, batch: int) -> None:
        if fmt == "kafka":
            write_log(rows.withColumn("offset", F.unix_micros("record_ts")), log, fmt="kafka")
        else:
            append_batch(rows, batch, log, partitions)

    return append
