"""Sampled SentencePiece segmentations, and their lossless decoding.

A text can be cut into vocabulary pieces in many ways. All ways form a lattice; a forward
pass sums the probability of reaching each point, and a backward pass draws one way from the
end to the start in proportion to its probability (forward-filtering backward-sampling). The
draws follow from the row key and a seed, so a row gets the same pieces in any batch, on any
executor. Bytes that no piece covers become byte pieces, so decoding returns the exact text.

Pieces do not cross into the next word. Equal words share one lattice, whatever their number.
A word longer than ``MAX_UNIT`` bytes is cut there first.

A null text counts as an empty one and has no pieces. Repeated rows get equal pieces. Other
columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.llm.blocks import mix, ranges_between, small_batches, span_hasher, text_blocks
from tidejoin.llm.tables import documents

BLANK = 0xFF  # stands for a space; no byte of UTF-8 has this value
MAX_UNIT = 40  # so that the product of a word's chances stays within a double
BYTE_CHANCE = 1e-7  # far below any real piece
BLOCK = 1 << 19  # words that repeat within a block share their work, in three hundred times its memory


@dataclass(frozen=True)
class Vocabulary:
    """Piece texts as bytes (a space is ``BLANK``) with weights; the number of a piece is its place.

    The pieces that stand for single bytes have weight 0.
    """
    pieces: list[bytes]
    weights: np.ndarray

    @classmethod
    def load(cls, path: str, alpha: float = 1.0) -> Vocabulary:
        """Read a SentencePiece model with byte pieces. ``alpha`` below 1 flattens the choice among ways.

        Such a model ranks its pieces by merge order; by Zipf's law, a piece's probability falls with its rank.
        """
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        pieces, weights = [], []
        for i in range(model.get_piece_size()):
            special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            if model.is_byte(i):
                pieces.append(bytes([int(model.id_to_piece(i)[3:5], 16)]))
                weights.append(0.0)
            else:
                text = b"" if special else model.id_to_piece(i).encode().replace("▁".encode(), bytes([BLANK]))
                pieces.append(text)
                # Pieces that merging never makes (runs of spaces) have a huge negative score.
                weights.append((2 + min(-model.get_score(i), model.get_piece_size())) ** -alpha)
        return cls(pieces, np.array(weights))

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Next state by state and byte (0: none; the root is state 1), and the piece that ends in each state."""
        steps: dict[tuple[int, int], int] = {}
        ends = {}
        for number, text in enumerate(self.pieces):
            if not text or self.weights[number] == 0:
                continue
            state = 1
            for byte in text:
                state = steps.setdefault((state, byte), len(steps) + 2)
            ends[state] = number
        following = np.zeros((len(steps) + 2, 256), np.int32)
        keys = np.array(list(steps))
        following[keys[:, 0], keys[:, 1]] = list(steps.values())
        piece = np.full(len(steps) + 2, -1, np.int32)
        piece[list(ends)] = list(ends.values())
        return following, piece

    @cached_property
    def byte_pieces(self) -> np.ndarray:
        """The byte piece of each byte."""
        out = np.zeros(256, np.int32)
        for number, text in enumerate(self.pieces):
            if self.weights[number] == 0 and text:
                out[text[0]] = number
        out[BLANK] = out[32]
        return out

    @cached_property
    def spelling(self) -> tuple[np.ndarray, np.ndarray]:
        """All pieces end to end with plain spaces, and where each begins."""
        joined = np.frombuffer(b"".join(self.pieces), np.uint8).copy()
        starts = np.concatenate([[0], np.cumsum([len(p) for p in self.pieces])])
        is_byte = np.repeat(self.weights == 0, np.diff(starts))
        joined[(joined == BLANK) & ~is_byte] = 32
        return joined, starts


def _lattice(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, words: Vocabulary):
    """The pieces that can end at each byte of each word, with running chances among them.

    Returns ``(first, chance, piece, length)``: entries ``first[p]`` onwards are the pieces that
    end just before byte ``p``.
    """
    following, piece_of = words.trie
    reach = np.zeros(len(data) + len(starts) + 1)  # one point more than bytes in each word
    lone = piece_of[following[1]] < 0  # bytes that are no piece by themselves
    point = starts + np.arange(len(starts))
    reach[point] = 1.0
    found = []
    longest = int(sizes.max(initial=0))
    for k in range(longest):
        own = np.flatnonzero(sizes > k)
        here = point[own] + k
        byte = data[starts[own] + k]
        # A byte piece leads on where needed; real pieces outweigh it wherever they fit.
        bare = np.flatnonzero(lone[byte])
        weight = reach[here[bare]] * BYTE_CHANCE
        found.append((here[bare] + 1, weight, words.byte_pieces[byte[bare]], np.ones(len(bare), np.int32)))
        reach[here[bare] + 1] += weight
        state, at, length = np.ones(len(own), np.int32), starts[own] + k, 0
        end = starts[own] + sizes[own]
        while len(state):
            state = following[state, data[at]]
            length += 1
            ends = np.flatnonzero(piece_of[state] >= 0)
            number = piece_of[state[ends]]
            weight = reach[here[ends]] * words.weights[number]
            target = here[ends] + length
            found.append((target, weight, number, np.full(len(ends), length, np.int32)))
            reach[target] += weight
            at = at + 1
            on = (state > 0) & (at < end)
            state, at, end, here = state[on], at[on], end[on], here[on]
    target, weight, piece, length = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, int)] * 4
    order = np.argsort(target, kind="stable")
    target = target[order]
    chance = np.cumsum(weight[order] / reach[target])
    first = np.searchsorted(target, np.arange(len(reach) + 1))
    chance -= np.concatenate([[0.0], chance])[first[target]]
    last = first[target + 1] - 1 == np.arange(len(target))
    chance[last] = 2.0  # rounding never leaves a draw without a piece
    return point, first, chance, piece[order], length[order]


def encode_texts(column: pa.Array, seeds: np.ndarray, words: Vocabulary) -> pa.ListArray:
    """A sampled segmentation of each text, as piece numbers."""
    values, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for first, last, raw, at in text_blocks(column, b" ", size=BLOCK):
        # The separator before a text is its leading blank; the block's last one belongs to no text.
        data = np.concatenate([[np.uint8(32)], raw[:-1]])
        data[data == 32] = BLANK
        blank = data == BLANK
        edge = blank & ~np.concatenate([[False], blank[:-1]])
        edge[at[:-1]] = True
        starts = np.flatnonzero(edge)
        sizes = np.diff(np.append(starts, len(data)))
        if sizes.max(initial=0) > MAX_UNIT:
            cuts = -(-sizes // MAX_UNIT)
            inner = ranges_between(np.zeros(len(starts), np.int64), cuts) * MAX_UNIT + np.repeat(starts, cuts)
            for _ in range(3):  # never inside a character
                inner -= ((data[inner] & 0xC0) == 0x80) & (inner > 0)
            edge[inner] = True
            starts = np.flatnonzero(edge)
            sizes = np.diff(np.append(starts, len(data)))
        _, one, kind = np.unique(span_hasher(data)(starts, starts + sizes), return_index=True, return_inverse=True)
        letters = data[ranges_between(starts[one], sizes[one])]
        point, begin, chance, piece, length = _lattice(letters, np.cumsum(sizes[one]) - sizes[one], sizes[one], words)
        doc = np.searchsorted(at, starts, "right") - 1
        seed = mix(seeds[first:last][doc] + (starts - at[doc]).astype(np.uint64))
        where, token, steps = point[kind] + sizes, np.arange(len(starts)), []
        stop = point[kind]
        while len(token):
            draw = mix(seed[token] + np.uint64(len(steps) + 1)) / 2.0 ** 64
            entry = begin[where]
            more = np.flatnonzero(chance[entry] < draw)
            while len(more):
                entry[more] += 1
                more = more[chance[entry[more]] < draw[more]]
            steps.append((token, piece[entry]))
            where = where - length[entry]
            on = where > stop
            where, stop, token = where[on], stop[on], token[on]
        total = np.zeros(len(starts), np.int64)
        for token, _ in steps:
            total[token] += 1
        ends, out = np.cumsum(total), np.empty(total.sum(), np.int32)
        for i, (token, number) in enumerate(steps):  # drawn from the end of each word
            out[ends[token] - 1 - i] = number
        per_text = np.bincount(doc, total, last - first).astype(np.int64)
        empty = np.diff(at) == 1  # an empty text has no leading blank either
        values.append(out[np.repeat(~empty[doc], total)])
        counts.append(np.where(empty, 0, per_text))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)))


def decode_texts(column: pa.ListArray, words: Vocabulary) -> list[str]:
    """The text of each list of piece numbers."""
    letters, starts = words.spelling
    out = []
    for row in column:
        number = np.asarray(row.values if row.values is not None else [], np.int64)
        text = letters[ranges_between(starts[number], starts[number + 1] - starts[number])].tobytes()
        out.append(text[1:].decode("utf-8", "replace"))
    return out


def encode(df: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Return ``key, pieces, lossless``; lossless tells that decoding the pieces gave back the text."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1024):
            seeds = batch.column(2).to_numpy().astype(np.uint64)
            pieces = encode_texts(batch.column(1), seeds, shared.value)
            same = [a == (b or "") for a, b in zip(decode_texts(pieces, shared.value), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pieces, pa.array(same, pa.bool_())],
                                             names=[key, "pieces", "lossless"])

    columns = df.select(key, text, F.xxhash64(F.col(key), F.lit(seed)).alias("__seed"))
    return columns.mapInArrow(run, f"`{key}` {columns.schema[0].dataType.simpleString()}, "
                              "pieces array<int>, lossless boolean")


def default_vocabulary() -> Vocabulary:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return encode(documents(spark, data_dir), default_vocabulary()).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", "lossless")
