"""Alignment of two tokenizers' tokens over the same text, and how often their ids meet.

Both tokenizers spell a text with the same bytes, so the ends of their tokens can be compared. A
dictionary from end to index for each side, intersected, gives the ends that both share. These
cut both id lists into groups that cover the same bytes; within a group, tokens whose byte ranges
overlap are linked.

Neither tokenizer joins words across a single space, so a text is the sum of its words, and a word
that comes again is looked up. How often two ids are linked in the whole corpus tells which piece
usually stands for which. Documents are handled in blocks. A block asks once for each pair it holds, so a
pair that every document has costs one row for each block, not one for each document; then each
document reads off its own figures.

A text that is null or empty, or that a tokenizer does not spell byte for byte, has no tokens:
its counts are 0 and its groups ''. Repeated rows count each time and null ids keep their rows.
Very long texts are aligned whole. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.llm.blocks import small_batches
from tidejoin.llm.tables import documents
from tidejoin.llm.word_ids import Learned, byte_letters
from tidejoin.session import scratch_root

BLOCK_LINKS = 4 << 20  # links of the documents that ask for their pairs together
MAX_WORDS = 1 << 19  # words that a worker remembers

# How the byte-level vocabulary splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space that neither tokenizer joins to what stands before it.
_GAP = re.compile(r"(?<=\S) (?=\S)")
_WIDE = re.compile(r"\s\s|^\s|\s$")


class Aligner:
    """Aligns a byte-level BPE vocabulary (A) with a SentencePiece model with byte pieces (B).

    ``words`` maps a text to its numbers of A tokens, B tokens and groups, the groups in words, and
    the links as 64-bit numbers: the id of A times the size of B's vocabulary, plus the id of B.
    """

    def __init__(self, byte_level: str, sentence_pieces: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        with open(byte_level, encoding="utf-8") as file:
            saved = json.load(file)
        letters, special = byte_letters(), {t["id"] for t in saved["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): number
                 for token, number in saved["model"]["vocab"].items() if number not in special}
        self.a = tiktoken.Encoding("byte level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.size_a = {number: len(token) for token, number in ranks.items()}
        self.b = SentencePieceProcessor(model_file=sentence_pieces)
        self.spelling_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                           for i in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(i)]]
        self.size_b = list(map(len, self.spelling_b))
        self.words = Learned(self._align)

    def align(self, text: str | None) -> tuple[int, int, int, str, bytes]:
        """The figures of a text; all are nothing where the tokenizers do not spell it."""
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        words = (_GAP.split(text) if _WIDE.search(text) else text.split(" ")) if text else []
        found = list(map(self.words.__getitem__, words))
        if not found or None in found:
            return 0, 0, 0, "", b""
        n_a, n_b, n_groups, groups, links = zip(*found)
        return sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)

    def _align(self, text: str) -> tuple[int, int, int, str, bytes] | None:
        b = self.b.encode(text)
        whole = f" {text}"
        if b"".join([self.spelling_b[i] for i in b]) != whole.encode():
            return None
        a = self.a.encode_ordinary(whole)
        groups = list(token_groups(a, b, [self.size_a[i] for i in a], [self.size_b[i] for i in b]))
        width = len(self.size_b)
        return (len(a), len(b), len(groups),
                ";".join([f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right, _ in groups]),
                b"".join([(i * width + j).to_bytes(8, "little") for *_, links in groups for i, j in links]))


@lru_cache(maxsize=1)
def aligner(byte_level: str, sentence_pieces: str) -> Aligner:
    """The aligner of this Python worker; later tasks find its words again."""
    return Aligner(byte_level, sentence_pieces)


def token_groups(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]
                 ) -> Iterator[tuple[list[int], list[int], list[tuple[int, int]]]]:
    """The smallest groups of ids that cover the same bytes, each with the links between its ids.

    ``a_sizes`` and ``b_sizes`` tell how many bytes each token has.
    """
    a_ends, b_ends = list(accumulate(a_sizes)), list(accumulate(b_sizes))
    in_a, in_b = dict(zip(a_ends, count(1))), dict(zip(b_ends, count(1)))
    i = j = 0
    for end in sorted(in_a.keys() & in_b.keys()):
        p, q = in_a[end], in_b[end]
        left, right = a[i:p], b[j:q]
        if len(left) == 1 or len(right) == 1:
            links = [(x, y) for x in left for y in right]
        else:
            links = []
            while i < p:  # j reaches its end together with i
                links.append((a[i], b[j]))
                ahead = a_ends[i] - b_ends[j]
                i, j = i + (ahead <= 0), j + (ahead >= 0)
        yield left, right, links
        i, j = p, q


FIGURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def align(df: DataFrame, byte_level: str, sentence_pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key`` and ``groups``: the groups of each text, spelled ``a1,a2|b1;a3|b2,b3``.

    The arguments are the paths of both vocabularies, readable on every executor.
    """
    columns = df.select(key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_level, sentence_pieces)
        for batch in small_batches(batches):
            groups = [both.align(t)[3] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(groups, pa.string())], names=[key, "groups"])

    return columns.mapInArrow(run, f"`{key}` {columns.schema[0].dataType.simpleString()}, groups string")


def _linked_pairs(df: DataFrame, byte_level: str, sentence_pieces: str, key: str, text: str, block_links: int) -> DataFrame:
    """Each document's figures with its linked pairs and how often it has each, and its block.

    The last row of a block also lists the pairs of the whole block.
    """
    columns = df.select(key, text, F.spark_partition_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, block, held = aligner(byte_level, sentence_pieces), None, []

        def close() -> pa.RecordBatch:
            every = np.concatenate([pairs for _, _, pairs, _ in held])
            times = np.concatenate([t for *_, t in held])
            kinds, place = np.unique(every, return_inverse=True)
            total = np.bincount(place, times, len(kinds)).astype(np.int64)
            blank = [None] * (len(held) - 1)
            figures = list(zip(*[f for _, f, _, _ in held]))
            types = [pa.int64()] * 4 + [pa.string()]
            return pa.RecordBatch.from_arrays(
                [pa.array([k for k, *_ in held], key_type), *[pa.array(c, t) for c, t in zip(figures, types)],
                 pa.array([p for _, _, p, _ in held], pa.list_(pa.int64())),
                 pa.array([t for *_, t in held], pa.list_(pa.int32())),
                 pa.array([block] * len(held), pa.int64()), pa.array([*blank, kinds], pa.list_(pa.int64())),
                 pa.array([*blank, total], pa.list_(pa.int64()))],
                names=[key, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times", "block",
                       "block_pairs", "block_times"])

        size = 0
        for batch in small_batches(batches):
            key_type = batch.column(0).type
            if block is None:
                block = batch.column(2)[0].as_py() << 33
            for name, text_ in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n_a, n_b, n_groups, groups, links = both.align(text_)
                pairs, times = np.unique(np.frombuffer(links, np.int64), return_counts=True)
                digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                held.append((name, (n_a, n_b, n_groups, len(links) // 8, digest), pairs, times))
                size += len(links) // 8
                if size >= block_links:
                    yield close()
                    block, held, size = block + 1, [], 0
        if held:
            yield close()

    return columns.mapInArrow(run, f"`{key}` {columns.schema[0].dataType.simpleString()}, {FIGURES}, pairs array<long>, "
                              "times array<int>, block long, block_pairs array<long>, block_times array<long>")


def link_counts(df: DataFrame, byte_level: str, sentence_pieces: str, key: str = "doc_id", text: str = "text",
                block_links: int = BLOCK_LINKS) -> DataFrame:
    """Align every text and weigh its links by the whole corpus.

    Returns ``key``, the numbers of tokens (``n_a``, ``n_b``), groups and links, the digest of the
    groups as :func:`align` spells them, ``n_best`` (links whose pair is the most frequent one of its B
    id in the corpus, ties included) and ``count_sum`` (the pairs' corpus counts, summed over the links).
    """
    spark = df.sparkSession
    width = len(aligner(byte_level, sentence_pieces).size_b)
    path = scratch_root(spark, "alignment")
    _linked_pairs(df, byte_level, sentence_pieces, key, text, block_links).write.parquet(path)
    stored = spark.read.parquet(path)
    asked = stored.where("block_pairs is not null").select(
        "block", F.explode(F.arrays_zip("block_pairs", "block_times")).alias("p")).select(
        "block", F.col("p.block_pairs").alias("pair"), F.col("p.block_times").alias("n"))
    totals = asked.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair") % width)
    # At most one row for each id of B.
    best = totals.groupBy("b").agg(F.max("total").alias("top"))
    known = totals.join(F.broadcast(best), "b").select("pair", "total", (F.col("total") == F.col("top")).alias("best"))
    answers = asked.join(known, "pair").select(F.col("block").alias("asker"), "pair", "total", "best")
    figures = [f.name for f in stored.schema.fields][:6]

    def read_off(docs: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("pair")
        known, total = answers["pair"].to_numpy(), answers["total"].to_numpy()
        best = answers["best"].to_numpy().astype(np.int64)
        pairs, times = docs["pairs"].combine_chunks(), docs["times"].combine_chunks()
        ends = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
        place = np.searchsorted(known, pairs.flatten().to_numpy())
        times = times.flatten().to_numpy().astype(np.int64)
        sums = [np.concatenate([[0], np.cumsum(times * x[place])]) for x in (best, total)]
        out = docs.select(figures)
        for name, s in zip(("n_best", "count_sum"), sums):
            out = out.append_column(name, pa.array(s[ends[1:]] - s[ends[:-1]], pa.int64()))
        return out

    schema = f"`{key}` {stored.schema[0].dataType.simpleString()}, {FIGURES}, n_best long, count_sum long"
    return (stored.select(*[f"`{c}`" for c in figures], "pairs", "times", "block").groupBy("block")
            .cogroup(answers.groupBy("asker")).applyInArrow(read_off, schema))


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment between the byte-level and the piece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    return link_counts(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"),
                       os.path.join(folder, "piece_bpe_32k.model"))
