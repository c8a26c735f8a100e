"""Packing documents into training sequences of several context sizes.

Documents are routed to tiers by length. The longest tier is packed first: each of its documents
opens a sequence as long as the tier, and the gap behind it is filled with the longest shorter
documents that fit. Where none fits, one is cut, and its rest goes back to the tier of its new
length. So sequences are full, and most documents stay in one piece. A document longer
than the largest context first fills whole sequences of its own.

Sequences are dealt to step groups of equal token counts, so that each training step has the
same work whatever the mix of lengths.

Each task packs its own documents and holds only those that still wait for a sequence: there is no
shuffle, and a lost task is simply repeated. What is left at the end of a task is cut into
sequences whose lengths are powers of two, which need no padding.

A null text counts as empty and has only the closing id. Repeated rows and null ids keep their
pieces. Very long texts are encoded whole. An empty table gives no pieces. Other columns are ignored.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.llm.blocks import small_batches
from tidejoin.llm.tables import documents
from tidejoin.llm.word_ids import word_encoder

CONTEXTS = (512, 1024, 2048, 4096)  # powers of two
STEP_TOKENS = 32_768
WAITING_TOKENS = 1 << 20  # documents that wait together choose among more partners
END_OF_TEXT = 2

PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, `offset` long, "
          "context long, step long")


class Packer:
    """Packs documents given one after another. ``done`` holds the finished sequences:
    ``(sequence, step, pieces)`` with pieces ``(document, start, length)``."""

    def __init__(self, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS):
        self.contexts, self.step_tokens = sorted(contexts), step_tokens
        self.waiting: dict[int, list[tuple[object, int]]] = defaultdict(list)
        self.lengths = 0  # bit n is set while a document of length n waits
        self.tokens = 0
        self.room: dict[int, int] = {}  # of steps that are not full
        self.sequences = self.steps = 0
        self.done: list[tuple[int, int, list[tuple[object, int, int]]]] = []

    def add(self, document: object, tokens: int) -> None:
        start, longest = 0, self.contexts[-1]
        while tokens - start >= longest:
            self._finish([(document, start, longest)], longest)
            start += longest
        self._wait(document, start, tokens - start)

    def pack(self, last: bool = False) -> None:
        """Pack what waits. The rest of an unfinished sequence waits on, unless nothing more comes."""
        for context in reversed(self.contexts):
            shorter = max((c for c in self.contexts if c < context), default=0)
            while (length := self._longest(context)) > shorter:
                pieces, gap = [self._take(length)], context - length
                while gap and self.lengths:
                    fits = self._longest(gap)
                    piece = self._take(fits or self._longest(shorter) or self._longest(context))
                    if piece[2] > gap:
                        self._wait(piece[0], piece[1] + gap, piece[2] - gap)
                        piece = (*piece[:2], gap)
                    pieces.append(piece)
                    gap -= piece[2]
                if not gap:
                    self._finish(pieces, context)
                elif last:
                    self._split(pieces, context - gap)
                else:
                    for piece in pieces:
                        self._wait(*piece)
                    return

    def _split(self, pieces: list[tuple[object, int, int]], tokens: int) -> None:
        """Finish pieces as sequences whose lengths are powers of two."""
        pieces = pieces[::-1]
        while tokens:
            size = room = 1 << (tokens.bit_length() - 1)
            own = []
            while room:
                document, start, length = pieces.pop()
                if length > room:
                    pieces.append((document, start + room, length - room))
                    length = room
                own.append((document, start, length))
                room -= length
            self._finish(own, size)
            tokens -= size

    def _finish(self, pieces: list[tuple[object, int, int]], tokens: int) -> None:
        # The fullest step that has room; lengths are powers of two, so few steps are ever open.
        step = min((s for s, room in self.room.items() if room >= tokens), key=self.room.__getitem__, default=None)
        if step is None:
            step, self.steps = self.steps, self.steps + 1
            self.room[step] = self.step_tokens
        self.room[step] -= tokens
        if not self.room[step]:
            del self.room[step]
        self.done.append((self.sequences, step, pieces))
        self.sequences += 1

    def _wait(self, document: object, start: int, length: int) -> None:
        if length:
            self.waiting[length].append((document, start))
            self.lengths |= 1 << length
            self.tokens += length

    def _longest(self, limit: int) -> int:
        """The greatest length up to ``limit`` that waits; 0 if none does."""
        return max(0, (self.lengths & ((2 << limit) - 1)).bit_length() - 1)

    def _take(self, length: int) -> tuple[object, int, int]:
        document, start = self.waiting[length].pop()
        if not self.waiting[length]:
            self.lengths ^= 1 << length
        self.tokens -= length
        return document, start, length


def pack(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = END_OF_TEXT,
         contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Return one row for each piece: ``key``, ``start`` and ``length`` in its document's ids, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` of its place,
    and the ``context`` (length) and ``step`` of the sequence.

    ``tokenizer`` is the path of a word-level BPE vocabulary, readable on every executor. The id
    ``end`` closes each document.
    """
    columns = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.spark_partition_id().alias("part"))
    kind = columns.schema["key"].dataType.simpleString()
    close = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base = Packer(contexts, step_tokens), 0

        def rows(key_type: pa.DataType) -> pa.RecordBatch:
            out = []
            for sequence, step, pieces in packer.done:
                size, offset = sum(p[2] for p in pieces), 0
                for (name, ids), start, length in pieces:
                    out.append((name, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                                base + sequence, offset, size, base + step))
                    offset += length
            packer.done = []
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step"]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names=names)

        key_type = None
        for batch in small_batches(batches):
            key_type, base = batch.column(0).type, batch.column(2)[0].as_py() << 33
            ids = word_encoder(tokenizer).encode([t or "" for t in batch.column(1).to_pylist()])
            for name, own in zip(batch.column(0).to_pylist(), ids):
                packer.add((name, own + close), len(own) // 4 + 1)
            if packer.tokens > WAITING_TOKENS:
                packer.pack()
            if packer.done:
                yield rows(key_type)
        packer.pack(last=True)
        if packer.done:
            yield rows(key_type)

    return columns.mapInArrow(run, f"`{key}` {kind}, {PIECES}")


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies among the packed sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(documents(spark, data_dir), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context", "step")
