"""Mixing of sources to target weights by iterative proportional fitting.

The token counts of all (source, language, topic) cells are raked: scaled to the target share
of each source, then of each language, then of each topic, and over again until all three hold.
The ratio of a cell's raked weight to its real one is the chance at which its documents are
drawn, up to one common factor. The factor gives the cell with the highest ratio a chance of 1, so no
chance is cut off and the drawn tokens are expected to meet every target.

Targets can be given, as shares of all tokens: ``{"source": {"web": 0.3}, "lang": {"de": 0.2, None: 0.01}}``. Values
without one divide what is left by their real shares, tempered: an exponent below 1 gives rare values
more weight. A target for a value that does not occur is shared out among the others.
Topics are regions of word space: documents that share many long words fall in one.

Null sources and languages are values of their own. Documents without words weigh one token.
Repeated rows are drawn alike. All columns of the input are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidejoin.llm.blocks import small_batches, span_hasher, sums_between, text_blocks, word_spans
from tidejoin.llm.tables import documents

Targets = dict[str, dict[str | int | None, float]]  # by margin, then by value

TEMPER = 0.7
TOPIC_PLANES = 3  # 2**3 topics
LONG_WORD = 8  # bytes; shorter words say more about the language than about the topic
SWEEPS = 8
SMALL_TABLE = 100_000  # cells up to this number are sent to every executor


def topics(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The topic of each text and its number of words (1 at least)."""
    topic, size = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for _, _, data, at in text_blocks(column, lower=True):
        start, end = word_spans(data)
        bounds = np.searchsorted(start, at)
        word, long = span_hasher(data)(start, end), end - start >= LONG_WORD
        found = np.zeros(len(at) - 1, np.int32)
        for k in range(TOPIC_PLANES):
            side = ((word >> np.uint64(k)) & np.uint64(1)).astype(np.int64) * 2 - 1
            found = found * 2 + (sums_between(side * long, bounds) > 0)
        topic.append(found.astype(np.int32))
        size.append(np.maximum(1, np.diff(bounds)))
    return np.concatenate(topic), np.concatenate(size)


def with_topics(df: DataFrame, text: str = "text") -> DataFrame:
    """Return each row as struct ``record``, with its ``topic`` and ``tokens``."""
    whole = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("record"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            topic, tokens = topics(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(topic), pa.array(tokens)],
                                             names=["record", "topic", "tokens"])

    return whole.mapInArrow(run, f"record {whole.schema[0].dataType.simpleString()}, topic int, tokens long")


def rake(cells: DataFrame, margins: list[str], temper: float = TEMPER, sweeps: int = SWEEPS,
         targets: Targets | None = None) -> DataFrame:
    """Add ``ratio``, the raked weight over the real one, to a table of cells with their ``tokens``."""
    of = lambda value, margin: F.sum(value).over(Window.partitionBy(margin))

    def given(margin: str) -> Column:
        target = F.lit(None).cast("double")
        for value, share in (targets or {}).get(margin, {}).items():
            if not share > 0:
                raise ValueError(f"the target of {value!r} must be above 0")
            target = F.when(F.col(margin).eqNullSafe(F.lit(value)), F.lit(float(share))).otherwise(target)
        return target

    share = cells.select("*", *[given(m).alias(f"given_{m}") for m in margins],
                         *[F.pow(of("tokens", m), F.lit(temper)).alias(f"own_{m}") for m in margins],
                         *[(F.col("tokens") / of("tokens", m)).alias(f"in_{m}") for m in margins]).checkpoint()
    sums = share.agg(*[F.sum(F.col(f"given_{m}") * F.col(f"in_{m}")).alias(f"given_{m}") for m in margins],
                     *[F.sum(F.when(F.col(f"given_{m}").isNull(), F.col(f"own_{m}") * F.col(f"in_{m}"))).alias(f"own_{m}")
                       for m in margins]).first()
    for m in margins:
        known, rest = sums[f"given_{m}"] or 0.0, sums[f"own_{m}"]
        if rest and known >= 1:
            raise ValueError("the targets leave nothing for values without one")
        share = share.withColumn(f"to_{m}", F.coalesce(F.col(f"given_{m}") / F.lit(1.0 if rest else known or 1.0),
                                                       F.col(f"own_{m}") * F.lit((1 - known) / (rest or 1.0))))
    fitted = share.withColumn("weight", F.col("tokens").cast("double"))
    for sweep in range(sweeps):
        for m in margins:
            fitted = fitted.withColumn("weight", F.col("weight") * F.col(f"to_{m}") / of("weight", m))
        if sweep % 4 == 3:
            fitted = fitted.checkpoint()  # keeps the plan short
    return fitted.select(*cells.columns, (F.col("weight") / F.col("tokens")).alias("ratio"))


def with_chances(df: DataFrame, source: str = "source", lang: str = "lang", text: str = "text",
                 targets: Targets | None = None) -> DataFrame:
    """Return each row as struct ``record`` with its ``topic``, ``tokens`` and ``chance`` of being drawn.

    ``targets`` are for ``source``, ``lang`` and ``topic``.
    """
    names = {"source": "s", "lang": "l", "topic": "t"}
    targets = {names[margin]: shares for margin, shares in (targets or {}).items()}
    rows = with_topics(df, text)
    rows = rows.select("record", F.col(f"record.{source}").alias("s"), F.col(f"record.{lang}").alias("l"),
                       F.col("topic").alias("t"), "tokens")
    cells = rake(rows.groupBy("s", "l", "t").agg(F.sum("tokens").alias("tokens")), ["s", "l", "t"],
                 targets=targets).checkpoint()
    size, top = cells.agg(F.count("*"), F.max("ratio")).first()
    cells = cells.select(F.struct("s", "l", "t").alias("cell"), (F.col("ratio") / F.lit(top or 1.0)).alias("chance"))
    same = F.struct(rows.s, rows.l, rows.t).eqNullSafe(cells.cell)
    return (rows.join(F.broadcast(cells) if size <= SMALL_TABLE else cells, same)
            .select("record", F.col("t").alias("topic"), "tokens", "chance"))


def draw(key: Column, seed: int = 0) -> Column:
    """A number from 0 to 1 that depends on the key and the seed alone."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def sample_mixture(df: DataFrame, key: str = "doc_id", seed: int = 0, targets: Targets | None = None) -> DataFrame:
    """The rows of ``df`` that are drawn."""
    return with_chances(df, targets=targets).filter(draw(F.col(f"record.{key}"), seed) < F.col("chance")).select("record.*")


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cell, its chance of being drawn, and whether it is."""
    docs = documents(spark, data_dir).select("doc_id", "source", "lang", "text")
    return with_chances(docs).select(
        "record.doc_id", "record.source", "record.lang", "topic", "tokens", "chance",
        (draw(F.col("record.doc_id")) < F.col("chance")).alias("drawn"))
