"""Quality rules for text: base rules on words and lines, and an n-gram perplexity band.

Spark counts all character 4-grams of all documents and fits a modified Kneser-Ney model to
the counts. A document whose perplexity lies outside the band usual in its language is rejected:
text that is too hard to predict is noise, text that is too easy repeats itself.

The model grows with the corpus and stays a table. The most frequent n-grams are sent to every
executor as sorted hash arrays; what a document has beyond them is looked up by a join.

Null and empty texts have no words and fail the base rules. Null languages share a band.
Repeated rows keep their rows, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidejoin.llm.blocks import SPACE, mix, small_batches, span_hasher, sums_between, text_blocks, word_spans
from tidejoin.llm.tables import documents

ORDER = 4
CHARACTERS = 0x110000  # a character never seen is any of these
COMMON = 1 << 21  # n-grams sent to every executor
MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
BAND_WIDTH = 3.0  # how many times the middle half's width the band extends beyond it
GAP = b"\n" * (ORDER - 1)  # stands before and after each text


def characters(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code point of each character of a block, and where each text begins among them."""
    starts = (data & 0xC0) != 0x80
    first = np.flatnonzero(starts)
    points = data[first].astype(np.uint32)
    wide = np.flatnonzero(points > 0x7F)
    size = np.minimum(np.diff(np.append(first, len(data)))[wide], 4)
    value = points[wide] & (0xFF >> (size + 1)).astype(np.uint32)
    for k in range(1, 4):
        more = size > k
        value[more] = value[more] << 6 | data[first[wide[more]] + k] & 0x3F
    points[wide] = value
    return points, np.concatenate([[0], np.cumsum(starts)])[at]


def gram_hashes(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ORDER characters."""
    n, h = len(points) - ORDER + 1, np.uint64(0)
    for k in range(ORDER):
        h = h * np.uint64(0x9E3779B97F4A7C15) + points[k:k + n]
    return mix(h)


def gram_texts(points: np.ndarray, at: np.ndarray) -> pa.Array:
    """The runs of ORDER characters that begin at ``at``, as strings."""
    joined = points[at[:, None] + np.arange(ORDER)].astype("<u4").tobytes().decode("utf-32-le", "replace")
    return pa.array([joined[i:i + ORDER] for i in range(0, len(joined), ORDER)], pa.string())


@dataclass(frozen=True)
class Known:
    """Sorted hashes of n-grams, and the log probability of each one's last character."""
    hashes: np.ndarray
    logs: np.ndarray

    @classmethod
    def of(cls, grams: list[str], chances: np.ndarray) -> Known:
        points = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32)
        hashes = gram_hashes(points)[::ORDER] if grams else np.zeros(0, np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], np.log(chances)[order])

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Log probabilities; NaN for n-grams that are not here."""
        if not len(self.hashes):
            return np.full(len(hashes), np.nan)
        each, which = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, each), len(self.hashes) - 1)
        return np.where(self.hashes[at] == each, self.logs[at], np.nan)[which]


@dataclass(frozen=True)
class Model:
    """Per order from 1 on, a table ``gram, n, rest, chance``, and the most frequent n-grams of the highest order.

    ``chance`` is the probability of the last character after the others, and ``rest`` what
    the context leaves to characters that never followed it.
    """
    levels: list[DataFrame]
    common: Known

    def look_up(self, grams: DataFrame) -> DataFrame:
        """Add ``chance`` to a table of n-grams; those never seen back off to shorter contexts."""
        chance = F.lit(1 / CHARACTERS)
        for n, level in enumerate(self.levels, start=1):
            seen = level.select(F.col("gram").alias(f"gram{n}"), F.col("chance").alias(f"chance{n}"))
            contexts = (level.groupBy(F.substring("gram", 1, n - 1).alias(f"context{n}"))
                        .agg(F.first("rest").alias(f"rest{n}")))
            first = ORDER - n + 1
            grams = (grams.join(seen, F.substring("gram", first, n) == F.col(f"gram{n}"), "left")
                     .join(contexts, F.substring("gram", first, n - 1) == F.col(f"context{n}"), "left"))
            chance = F.coalesce(f"chance{n}", F.coalesce(f"rest{n}", F.lit(1.0)) * chance)
        return grams.select("gram", chance.alias("chance"))


def kneser_ney(counts: DataFrame) -> list[DataFrame]:
    """The tables of a modified Kneser-Ney model from ``gram, n``, the counts of all n-grams of the highest order."""
    levels = [counts.checkpoint()]
    for n in range(ORDER - 1, 0, -1):  # shorter n-grams count in how many longer ones they end
        levels.append(levels[-1].groupBy(F.substring("gram", 2, n).alias("gram"))
                      .agg(F.count("*").alias("n")).checkpoint())
    out = []
    for n, level in enumerate(reversed(levels), start=1):
        n1, n2, n3, n4 = (max(1, k) for k in level.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first())
        y = n1 / (n1 + 2 * n2)
        cut = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [.1, .1, .1], [.9, 1.8, 2.7])
        taken = F.element_at(F.array(*[F.lit(float(c)) for c in cut]), F.least("n", F.lit(3)).cast("int"))
        context = Window.partitionBy(F.substring("gram", 1, n - 1))
        total = F.sum("n").over(context)
        rows = level.select("gram", "n", ((F.col("n") - taken) / total).alias("share"),
                            (F.sum(taken).over(context) / total).alias("rest"))
        shorter = F.lit(1 / CHARACTERS)
        if out:
            below = out[-1].select(F.col("gram").alias("end"), F.col("chance").alias("shorter"))
            rows, shorter = rows.join(below, F.substring("gram", 2, n - 1) == F.col("end")), F.col("shorter")
        out.append(rows.select("gram", "n", "rest", (F.col("share") + F.col("rest") * shorter).alias("chance")).checkpoint())
    return out


def train(docs: DataFrame, text: str = "text", common: int = COMMON) -> Model:
    """Count the n-grams of every document and fit the model; about ``common`` of them go to every executor."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for _, _, data, at in text_blocks(batch.column(0), GAP):
                points = padded(characters(data, at)[0])
                _, first, times = np.unique(gram_hashes(points), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([gram_texts(points, first), pa.array(times.astype(np.int64))],
                                                 names=["gram", "n"])

    levels = kneser_ney(docs.select(text).mapInArrow(count, "gram string, n long")
                        .groupBy("gram").agg(F.sum("n").alias("n")))
    often, size = levels[-1], levels[-1].count()
    if size > common:
        often = often.where(F.col("n") > often.agg(F.percentile_approx("n", 1 - common / size)).first()[0])
    rows = often.select("gram", "chance").toArrow()
    return Model(levels, Known.of(rows["gram"].to_pylist(), rows["chance"].to_numpy()))


def padded(points: np.ndarray) -> np.ndarray:
    """The characters of a block after a gap, so that an n-gram ends at each of them."""
    return np.concatenate([np.frombuffer(GAP, np.uint8), points])


def text_figures(column: pa.Array, common: Known) -> dict[str, np.ndarray | list[pa.Array]]:
    """Per text: word and line counts for the base rules, its length with the gap, the summed log probability
    of the characters that ``common`` tells, and the n-grams that it does not have (``others``)."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "length", "log_chance")
    parts, others = {k: [np.zeros(0)] for k in names}, []
    marks = np.zeros(256, bool)
    marks[list(b"#*$%&|<>")] = True
    for _, _, data, at in text_blocks(column, GAP):
        hashed, texts = span_hasher(data), len(at) - 1
        start, end = word_spans(data)
        doc = np.searchsorted(at, start, "right") - 1
        parts["n_words"].append(np.bincount(doc, minlength=texts))
        parts["word_chars"].append(sums_between(~SPACE[data] & ((data & 0xC0) != 0x80), at))
        parts["n_symbols"].append(sums_between(marks[data], at))

        breaks = np.flatnonzero(data == 10)
        line = np.concatenate([[0], breaks[:-1] + 1])
        filled = np.diff(np.searchsorted(start, np.append(line, len(data)))) > 0
        line_doc = np.searchsorted(at, line[filled], "right") - 1
        key = mix(hashed(line[filled], breaks[filled]) + line_doc.astype(np.uint64))
        _, first = np.unique(key, return_index=True)
        parts["n_dup_lines"].append(np.bincount(line_doc, minlength=texts)
                                    - np.bincount(line_doc[first], minlength=texts))

        word = hashed(start, end)
        covered = np.zeros(len(word), bool)
        if len(word) > 2:
            inside = np.flatnonzero(doc[:-2] == doc[2:])  # windows that do not run into the next text
            three = mix(mix(mix(word[inside] + doc[inside].astype(np.uint64)) + word[inside + 1]) + word[inside + 2])
            _, which, times = np.unique(three, return_inverse=True, return_counts=True)
            again = inside[times[which] > 1]
            for k in range(3):
                covered[again + k] = True
        parts["n_repeat_words"].append(np.bincount(doc[covered], minlength=texts))

        points, bounds = characters(data, at)
        points = padded(points)
        logs = common.look_up(gram_hashes(points))
        other = np.flatnonzero(np.isnan(logs))
        parts["length"].append(np.diff(bounds))
        parts["log_chance"].append(sums_between(np.nan_to_num(logs), bounds))
        others.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(other, bounds).astype(np.int32)),
                                               gram_texts(points, other)))
    return {k: np.concatenate(v) for k, v in parts.items()} | {"others": others}


def measure(docs: DataFrame, model: Model) -> DataFrame:
    """Return doc_id, lang, the word and line counts of ``text_figures`` and the perplexity of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model.common)
    whole = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = text_figures(batch.column(2), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *[pa.array(found[k].astype(np.int64)) for k in (*whole, "length")],
                 pa.array(found["log_chance"]), pa.concat_arrays([pa.array([], pa.list_(pa.string())), *found["others"]])],
                names=["doc_id", "lang", *whole, "length", "log_chance", "others"])

    columns = docs.select("doc_id", "lang", "text")
    rows = columns.mapInArrow(run, f"doc_id {columns.schema[0].dataType.simpleString()}, lang string, "
                              + ", ".join(f"{k} long" for k in (*whole, "length"))
                              + ", log_chance double, others array<string>")
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    log_chance = F.col("log_chance")
    others = rows.select("row", F.explode("others").alias("gram"))
    if not others.isEmpty():
        chances = model.look_up(others.select("gram").distinct())
        rest = others.join(chances, "gram").groupBy("row").agg(F.sum(F.log("chance")).alias("log_rest"))
        rows, log_chance = rows.join(rest, "row", "left"), log_chance + F.coalesce("log_rest", F.lit(0.0))
    return rows.select("doc_id", "lang", *whole, F.exp(-log_chance / F.col("length")).alias("perplexity"))


def with_verdict(figures: DataFrame, band_width: float = BAND_WIDTH) -> DataFrame:
    """Add the base verdict, each language's perplexity band, and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEAT_SHARE * F.col("n_words"))
    judged = figures.withColumn("base_failed", failed)
    hard = F.log("perplexity")
    bands = (judged.filter(~F.col("base_failed")).groupBy("lang")
             .agg(F.percentile_approx(hard, [0.25, 0.75], 1000).alias("q")).select(
                 F.col("lang").alias("of"),
                 F.exp(F.col("q")[0] - band_width * (F.col("q")[1] - F.col("q")[0])).alias("lower"),
                 F.exp(F.col("q")[1] + band_width * (F.col("q")[1] - F.col("q")[0])).alias("upper")))
    return (judged.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("kept", ~F.col("base_failed")
                        & F.coalesce(F.col("perplexity").between(F.col("lower"), F.col("upper")), F.lit(True))))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base figures, perplexity and the verdict for every document."""
    docs = documents(spark, data_dir)
    # The figures are read twice, for the bands and for the verdicts; they are small.
    figures = measure(docs, train(docs)).checkpoint()
    return with_verdict(figures).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "perplexity", "lower", "upper")
