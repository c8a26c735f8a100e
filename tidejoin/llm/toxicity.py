"""Toxicity scoring with subword embeddings averaged into a linear softmax.

A passage of a few words is the bag of its character n-grams. The vectors of the n-grams are
averaged and a linear softmax reads the average; vectors and softmax are trained together in
numpy. A misspelt or inflected word shares most n-grams with the word it comes from, so it
scores alike without having been seen. A document is as toxic as its worst passage, however
long the rest of it is.

Training uses a bounded sample of labelled documents (``Settings``); scoring covers every
document whole. Null and empty texts get the score of an empty passage. Null labels are not
learned from. Repeated rows keep their rows, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.llm.blocks import small_batches, text_blocks, word_spans
from tidejoin.llm.tables import documents, fold, labels


@dataclass(frozen=True)
class Settings:
    sample_per_label: int = 1024  # labelled documents to learn from, for each label
    sample_bytes: int = 8192  # longer documents are not learned from; all are scored
    passage_words: int = 8
    bits: int = 16  # 2**bits n-gram vectors
    size: int = 8  # numbers in a vector
    epochs: int = 8
    rate: float = 0.25
    seed: int = 7


@dataclass(frozen=True)
class Model:
    """Per n-gram, the softmax's log-odds of the positive label; then a line from worst passage to document."""
    odds: np.ndarray
    bias: float
    slope: float
    shift: float
    passage_words: int


def gram_codes(data: np.ndarray, bits: int) -> list[np.ndarray]:
    """For each byte position, hashed codes of the 3, 4 and 5 bytes that begin there."""
    b = np.concatenate([data, np.full(4, 32, np.uint8)]).astype(np.uint32)
    n = len(data)
    three = b[:n] | b[1:n + 1] << 8 | b[2:n + 2] << 16
    four = three | b[3:n + 3] << 24
    shift = np.uint32(32 - bits)
    five = (four * np.uint32(0x85EBCA6B)) ^ (b[4:n + 4] * np.uint32(0xC2B2AE35))
    return [(x * np.uint32(m)) >> shift
            for x, m in ((three, 0x9E3779B1), (four, 0x27D4EB2F), (five, 0x165667B1))]


def passages(data: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where passages of ``words`` words begin, and the first passage of each text.

    Every text has a passage, also one without words. The last entry of both closes them.
    """
    starts, _ = word_spans(data)
    first = np.searchsorted(starts, at)
    number = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
    heads = np.concatenate([at[:-1], starts[(number % words == 0) & (number > 0)]])
    heads.sort()
    return np.append(heads, at[-1]), np.searchsorted(heads, at)


def fit(texts: list[str], toxic: np.ndarray, settings: Settings = Settings()) -> Model:
    """Train on labelled texts. Passages of toxic texts count as toxic at first, then only the worst of each."""
    s, rng = settings, np.random.default_rng(settings.seed)
    grams, bounds, owner = [], [0], []
    for first, _, data, at in text_blocks(pa.array(texts, pa.string()), b"     ", lower=True):
        heads, per_text = passages(data, at, s.passage_words)
        grams.append(np.stack(gram_codes(data, s.bits), axis=1).astype(np.int32).ravel())
        bounds.extend(bounds[-1] + 3 * heads[1:])
        owner.append(first + np.repeat(np.arange(len(at) - 1), np.diff(per_text)))
    if not texts or len(set(toxic.tolist())) < 2:
        share = float(np.mean(toxic)) if len(toxic) else 0.0
        return Model(np.zeros(1 << s.bits, np.float32), 0.0, 0.0, np.log((share + 1e-3) / (1 - share + 1e-3)),
                     s.passage_words)
    grams, bounds, owner = np.concatenate(grams), np.array(bounds), np.concatenate(owner)
    sizes, label = np.diff(bounds), toxic[owner].astype(np.float32)
    vectors = rng.normal(0, 0.1, (1 << s.bits, s.size)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.1, (2, s.size)).astype(np.float32), np.zeros(2, np.float32)
    past = np.full_like(vectors, 1e-6)
    past_softmax, past_bias = np.full_like(softmax, 1e-6), np.full(2, 1e-6, np.float32)
    learned = np.ones(len(owner), bool)

    def odds_now() -> np.ndarray:
        flat = vectors @ (softmax[1] - softmax[0])
        return np.add.reduceat(flat[grams], bounds[:-1]) / sizes + bias[1] - bias[0]

    for epoch in range(s.epochs):
        if epoch >= 2:  # from here on, only the worst passage of a toxic text is an example of toxicity
            odds = odds_now()
            worst = np.maximum.reduceat(odds, np.searchsorted(owner, np.unique(owner)))
            learned = (label == 0) | (odds >= np.repeat(worst, np.unique(owner, return_counts=True)[1]))
        chosen = rng.permutation(np.flatnonzero(learned))
        for part in np.array_split(chosen, max(1, len(chosen) // 2048)):
            lens = sizes[part]
            ids = grams[np.repeat(bounds[part] - np.concatenate([[0], np.cumsum(lens)[:-1]]), lens)
                        + np.arange(lens.sum())]
            at = np.concatenate([[0], np.cumsum(lens)[:-1]])
            mean = np.add.reduceat(vectors[ids], at) / lens[:, None]
            logits = mean @ softmax.T + bias
            p = 1 / (1 + np.exp(logits[:, 0] - logits[:, 1]))
            weight = np.where(label[part] == 1, (label[part] == 0).mean() + 0.05, label[part].mean() + 0.05)
            error = ((p - label[part]) * weight / weight.sum())[:, None] * np.float32([-1, 1])
            back = (error @ softmax / lens[:, None]).astype(np.float32)
            step = np.stack([np.bincount(ids, np.repeat(back[:, k], lens), 1 << s.bits) for k in range(s.size)], 1)
            for value, slope, seen in ((vectors, step, past), (softmax, error.T @ mean, past_softmax),
                                       (bias, error.sum(0), past_bias)):
                seen += slope ** 2
                value -= (s.rate * slope / np.sqrt(seen)).astype(np.float32)
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, owner, odds_now())
    slope, shift = _line(worst, toxic)
    return Model((vectors @ (softmax[1] - softmax[0])).astype(np.float32), float(bias[1] - bias[0]), slope, shift,
                 s.passage_words)


def _line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of ``y`` on one number, by Newton steps with a little shrinkage."""
    centre, scale = x.mean(), x.std() + 1e-9
    z = np.stack([(x - centre) / scale, np.ones(len(x))], 1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 0.5 * np.eye(2), z.T @ (p - y) + 0.5 * w)
    return float(w[0] / scale), float(w[1] - w[0] * centre / scale)


def score_texts(column: pa.Array, model: Model) -> np.ndarray:
    """The score, 0 to 1, of each text."""
    bits = int(np.log2(len(model.odds)))
    out = []
    for _, _, data, at in text_blocks(column, b"     ", lower=True):
        heads, per_text = passages(data, at, model.passage_words)
        odds = sum(model.odds[codes] for codes in gram_codes(data, bits))
        mean = np.add.reduceat(odds, heads[:-1], dtype=np.float64) / (3 * np.diff(heads)) + model.bias
        worst = np.maximum.reduceat(mean, per_text[:-1])
        out.append(1 / (1 + np.exp(-np.clip(model.slope * worst + model.shift, -30, 30))))
    return np.concatenate(out) if out else np.zeros(0)


def labelled_sample(docs: DataFrame, marks: DataFrame, keep: Column, settings: Settings) -> DataFrame:
    """``text, toxic`` of at most ``sample_per_label`` documents for each label, spread evenly by hash."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(settings.sample_per_label))
    chosen = (marks.filter(keep & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("toxic", slot.alias("slot")).agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic"))
    return (docs.filter(F.octet_length("text") <= settings.sample_bytes)
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"))


def train(docs: DataFrame, marks: DataFrame, keep: Column | None = None,
          settings: Settings = Settings()) -> Model:
    """Fit a model on labelled documents; ``keep`` selects among the marks."""
    rows = labelled_sample(docs.select("doc_id", "text"), marks.select("doc_id", "toxic"),
                           F.lit(True) if keep is None else keep, settings).toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy(np.float64), settings)


def with_scores(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Return each row as struct ``record`` with the ``score`` of its text."""
    shared = df.sparkSession.sparkContext.broadcast(model)  # one number per n-gram: 2**bits floats
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("record"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_texts(batch.column(1), shared.value))],
                                             names=["record", "score"])

    return rows.mapInArrow(run, f"record {rows.schema[0].dataType.simpleString()}, score double")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; one fifth of the ids are held out from training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = lambda key: fold(F.col(key), 5) == 0
    model = train(docs, labels(spark, data_dir), ~held_out("doc_id"))
    return with_scores(docs, model).select(
        "record.doc_id", held_out("record.doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
