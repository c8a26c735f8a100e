"""Sharding with a two-pass external shuffle.

Pass one scatters the records over buckets by seeded hashes, so each bucket is a uniform
sample small enough for memory. Pass two puts each bucket in random order (Fisher-Yates) on
its own. Read one after another, the buckets of a shard are a random order of the shard.

A record's shard depends on its id and the number of shards alone. With one more shard,
records only move into the new one.

Null ids share a shard, and rows that repeat an id with other texts are spread over its buckets.
Null texts count as empty, and repeated rows keep their rows.
The seed fixes the whole order.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidejoin.llm.tables import documents

BUCKET_BYTES = 16 << 20
RECORD_BYTES = 16  # what a record takes besides its text


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard, 0 to ``shards - 1``, of a key.

    Shard ``i`` takes each key of the shards before it with chance ``1 / (i + 1)``; the last
    shard that takes a key holds it. So shards are equally likely, and a further shard
    only takes keys into itself.
    """
    takes = lambda i: F.pmod(F.xxhash64(key, i, F.lit(seed)), i + 1) == 0
    return F.array_max(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), takes)).cast("int")


def record_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def shuffled_shards(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return struct column ``record`` (the whole input row) with its ``shard``, ``bucket`` and ``slot``.

    Slots count from 0 without gaps in each shard, in the order in which the shard is to be read.
    """
    total = df.agg(F.sum(record_size(F.col(text)))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    placed = df.select(shard_of(F.col(key), shards, seed).alias("shard"),
                       F.pmod(F.xxhash64(F.col(key), F.col(text), F.lit(seed + 1)), F.lit(buckets)).cast("int").alias("bucket"),
                       F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("record"))
    # Where each bucket begins in its shard: a few numbers per bucket.
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(_earlier_buckets()) - F.col("n")
    starts = counts.select("shard", "bucket", before.alias("begin"))
    kind = T.StructType([*placed.schema.fields, T.StructField("slot", T.LongType())])

    def fisher_yates(bucket: pd.DataFrame) -> pd.DataFrame:
        place = bucket[["shard", "bucket"]].iloc[0]
        # A fixed order first, so that a lost and repeated task gives the same result.
        names = [(str(r[key]), r[text] or "") for r in bucket["record"]]
        bucket = bucket.iloc[sorted(range(len(names)), key=names.__getitem__)]
        order = np.random.default_rng([seed, int(place["shard"]), int(place["bucket"])]).permutation(len(bucket))
        return bucket.iloc[order].assign(slot=np.arange(len(bucket)))

    mixed = placed.groupBy("shard", "bucket").applyInPandas(fisher_yates, kind)
    return (mixed.join(starts, ["shard", "bucket"])
            .select("record", "shard", "bucket", (F.col("begin") + F.col("slot")).alias("slot")))


def _earlier_buckets():
    from pyspark.sql import Window
    return Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write shuffled records below ``path``, one folder per shard and one sorted file per bucket."""
    (shuffled.repartition("shard", "bucket").sortWithinPartitions("shard", "bucket", "slot")
     .select("record.*", F.col("shard").alias("_shard"), F.col("bucket").alias("_bucket"))
     .write.partitionBy("_shard", "_bucket").parquet(path))


def shard_report(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document among 40 shards, and its shard among 41."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    doc = F.col("record.doc_id")
    return shuffled_shards(docs, shards).select(
        doc.alias("doc_id"), record_size(F.col("record.text")).alias("size"),
        F.crc32(F.coalesce("record.text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", shard_of(doc, shards + 1).alias("grown_shard"))
