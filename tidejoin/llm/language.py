"""Language identification in two steps: the family first, then the language within it.

Texts are hashed counts of byte 1- to 4-grams, as shares of the text. Linear support vector
machines, one per family against the rest, choose the family. Within it, one machine for
each pair of languages votes, so close relatives are told apart by what differs between them.

Training uses a bounded sample of documents for each language (``Settings``); prediction reads
every text whole, and nothing but the text. A null text or one without a letter is ``und``.
Null languages are not learned from. Repeated rows keep their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.llm.blocks import SPACE, small_batches, sums_between, text_blocks
from tidejoin.llm.tables import documents, fold

# Languages by family (ISO 639-1 codes). A language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no is af lb",
    "romance": "fr es it pt ca gl ro oc",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indic": "hi ur bn mr ne pa gu",
    "semitic": "ar he am mt",
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}


@dataclass(frozen=True)
class Settings:
    sample_per_language: int = 400  # documents to learn from, for each language
    sample_bytes: int = 8192  # longer documents are not learned from; all are predicted
    bits: int = 14
    rounds: int = 100


@dataclass(frozen=True)
class Model:
    languages: list[str]
    families: list[str]
    family_machines: np.ndarray  # families x (2**bits + 1)
    pairs: list[tuple[int, int]]
    pair_machines: np.ndarray  # pairs x (2**bits + 1)


def gram_codes(data: np.ndarray, bits: int) -> list[np.ndarray]:
    """For each byte position, hashed codes of the 1, 2, 3 and 4 bytes that begin there."""
    b = np.concatenate([data, np.full(3, 32, np.uint8)]).astype(np.uint32)
    n, out, code = len(data), [], np.zeros(len(data), np.uint32)
    for k, odd in enumerate((0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)):
        code = code | b[k:k + n] << np.uint32(8 * k)
        out.append((code + np.uint32(k)) * np.uint32(odd) >> np.uint32(32 - bits))
    return out


def _margins(data: np.ndarray, at: np.ndarray, machines: np.ndarray) -> np.ndarray:
    """The output of each machine for each text of a block."""
    codes = gram_codes(data, int(np.log2(machines.shape[1] - 1)))
    out = np.empty((len(at) - 1, len(machines)))
    for k, weights in enumerate(machines):
        each = weights[codes[0]]
        for code in codes[1:]:
            each += weights[code]
        out[:, k] = sums_between(each, at) / (4 * np.diff(at)) + weights[-1]
    return out


def _machine(x: np.ndarray, y: np.ndarray, rounds: int) -> np.ndarray:
    """A linear support vector machine (squared hinge loss) by accelerated gradient descent; y is 1 or -1."""
    y = y.astype(np.float32)
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    step = np.float32(0.5 / (weight @ np.einsum("ij,ij->i", x, x) + 1e-4))
    for i in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (np.float32(1e-4) * ahead - 2 * (weight * y * slack) @ x)
        ahead, w = new + np.float32(i / (i + 3)) * (new - w), new
    return w


def fit(texts: list[str], langs: list[str], settings: Settings = Settings()) -> Model:
    """Train all machines on labelled texts."""
    size = 1 << settings.bits
    x = np.zeros((len(texts), size + 1), np.float32)
    for first, last, data, at in text_blocks(pa.array(texts, pa.string()), b"    ", lower=True):
        owner = np.repeat(np.arange(last - first), np.diff(at))
        for codes in gram_codes(data, settings.bits):
            x[first:last, :size] += np.bincount(owner * size + codes, minlength=(last - first) * size).reshape(-1, size)
    x /= np.maximum(1, x.sum(1, keepdims=True))
    # Frequent n-grams would drown the others; machines see each in units of its usual share.
    unit = np.sqrt(x.sum(0) / max(1, len(x))) + 1e-4
    x /= unit
    x[:, -1], unit[-1] = 1, 1
    languages = sorted(set(langs))
    lang = np.array([languages.index(v) for v in langs])
    family_of = [FAMILY_OF.get(v, v) for v in languages]
    families = sorted(set(family_of))
    family = np.array([families.index(f) for f in family_of])[lang] if len(lang) else lang
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family_of[a] == family_of[b]]
    by_family = [_machine(x, np.where(family == k, 1, -1), settings.rounds) for k in range(len(families))]
    by_pair = []
    for a, b in pairs:
        own = (lang == a) | (lang == b)
        by_pair.append(_machine(x[own], np.where(lang[own] == a, 1, -1), settings.rounds))
    stack = lambda rows: (np.array(rows).reshape(-1, size + 1) / unit).astype(np.float32)
    return Model(languages, families, stack(by_family), pairs, stack(by_pair))


def predict_texts(column: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The language of each text and a score from 0 to 1."""
    machines = np.concatenate([model.family_machines, model.pair_machines])
    family_of = np.array([model.families.index(FAMILY_OF.get(v, v)) for v in model.languages], int)
    names, scores = [np.zeros(0, object)], [np.zeros(0)]
    sure = lambda margin: 1 / (1 + np.exp(-np.clip(3 * margin, -30, 30)))
    for _, _, data, at in text_blocks(column, b"    ", lower=True):
        if not model.languages:
            names.append(np.full(len(at) - 1, "und", object))
            scores.append(np.zeros(len(at) - 1))
            continue
        margin = _margins(data, at, machines)
        family = margin[:, :len(model.families)].argmax(1)
        votes = np.where(family_of == family[:, None], 0.0, -np.inf)
        for (a, b), m in zip(model.pairs, margin[:, len(model.families):].T):
            votes[:, a] += (m > 0) + 0.5 * np.tanh(m)  # equal votes fall to the wider margin
            votes[:, b] += (m <= 0) - 0.5 * np.tanh(m)
        best = votes.argmax(1)
        score = sure(margin[np.arange(len(best)), family])
        for (a, b), m in zip(model.pairs, margin[:, len(model.families):].T):
            score = np.where(best == a, np.minimum(score, sure(m)), np.where(best == b, np.minimum(score, sure(-m)), score))
        names.append(np.array(model.languages, object)[best])
        scores.append(score)
    letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    return np.where(letters, np.concatenate(names), "und"), np.where(letters, np.concatenate(scores), 0.0)


def train(docs: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit on at most ``sample_per_language`` documents of each language, spread evenly by hash."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(settings.sample_per_language))
    known = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
                        & (F.octet_length("text") <= settings.sample_bytes))
    chosen = known.groupBy("lang", slot.alias("slot")).agg(F.min("doc_id").alias("doc_id")).select("lang", "doc_id")
    rows = (known.join(F.broadcast(chosen), ["lang", "doc_id"]).select("doc_id", "lang", "text").toPandas()
            .sort_values(["doc_id", "lang", "text"]))
    return fit(rows["text"].tolist(), rows["lang"].tolist(), settings)


def predict(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key, lang_pred, score`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**bits floats for each machine

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names, scores = predict_texts(batch.column(1), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[key, "lang_pred", "score"])

    columns = docs.select(key, text)
    return columns.mapInArrow(run, f"`{key}` {columns.schema[0].dataType.simpleString()}, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; one quarter of the ids are held out from training."""
    docs = documents(spark, data_dir)
    held_out: Column = fold(F.col("doc_id"), 4) == 2
    model = train(docs.filter(~held_out))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
