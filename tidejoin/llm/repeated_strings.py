"""Removal of long byte strings that occur more than once in a collection of texts.

Every byte covered by a string of ``LENGTH`` bytes that also starts anywhere else, in the same
document or another, is removed. Matches never cross documents.

The repeated strings come from a Burrows-Wheeler order that is built column by column: each
round adds one symbol of every text piece, sorts the pieces by what they have read so far, and
updates the length that each has in common with its neighbours. A common length of ``LENGTH``
is a repeated string. Pieces are short, so the number of rounds is fixed:

1. Each window of ``LENGTH`` bytes names an anchor, its substring of ``ANCHOR`` bytes with the
   smallest hash. Equal windows have equal anchors at equal places.
2. Only anchors that occur twice can lie in repeated strings. The text around them is cut out,
   lined up at the anchor, and brought together by anchor.
3. Each group of pieces is sorted column by column, as above.

An anchor inside a very common passage would bring more pieces together than one task can hold.
Beyond ``GROUP`` pieces, Spark counts the hashes of the windows around the anchor instead, which
finds the same repeated strings however many texts share them.

Equal texts are worked on once. A null text counts as empty. Repeated rows repeat each other,
so both lose their text if it is long enough. Other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.llm.blocks import ranges_between, small_batches, span_hasher, text_blocks
from tidejoin.llm.tables import documents

LENGTH, ANCHOR = 200, 32
SIDE = LENGTH - ANCHOR  # bytes of a window that can lie on one side of its anchor
WIDTH = LENGTH + SIDE  # columns of a lined-up piece
GROUP = 30_000  # pieces sorted together; anchors with more are counted
SHARE = 4_096  # places of a common anchor that are looked up together
SMALL_TABLE = 500_000  # anchors up to this number are sent to every executor
BLOCK = 1 << 18  # bytes of text searched together; the search takes a hundred times as much memory
PAD = 0xFF  # no byte of UTF-8


def anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per anchor of a block: its text, place, hash, and the first and last window that name it."""
    n = len(data) - ANCHOR + 1
    if n <= SIDE:
        return (np.zeros(0, np.int64),) * 5
    place = np.arange(n)
    code = span_hasher(data)(place, place + ANCHOR)
    # The hash in front and the place behind, so that the leftmost of equal hashes is taken.
    least = (code & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    width = 1
    while width * 2 <= SIDE + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = SIDE + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.searchsorted(at, np.arange(len(chosen)), "right") - 1
    inside = np.arange(len(chosen)) + LENGTH <= at[doc + 1] - 1  # the separator belongs to no window
    window = np.flatnonzero(inside)
    if not len(window):
        return (np.zeros(0, np.int64),) * 5
    new = np.append(True, (chosen[window][1:] != chosen[window][:-1]) | (doc[window][1:] != doc[window][:-1]))
    first = window[new]
    last = window[np.append(np.flatnonzero(new)[1:], len(window)) - 1]
    return doc[first], chosen[first], code[chosen[first]].view(np.int64), first, last


def common_columns(pieces: np.ndarray) -> np.ndarray:
    """For rows of equal width: whether the ``LENGTH`` columns that begin at a column also stand there in another row.

    One symbol of every row is added per round. ``order`` sorts the rows by the columns read so
    far, the latest first; ``common`` is how many of these each row shares with the row before it.
    """
    rows, width = pieces.shape
    columns = np.ascontiguousarray(pieces.T)
    order, common = np.arange(rows), np.zeros(rows + 1, np.int16)
    found = np.zeros((width - LENGTH + 1, rows), bool)
    for k in range(width):
        symbol = columns[k][order]
        by_symbol = np.argsort(symbol, kind="stable")
        symbol = symbol[by_symbol]
        new = np.append(True, symbol[1:] != symbol[:-1])
        # Rows with one symbol share what all rows between them shared, and this symbol.
        bounds = np.empty(2 * rows, np.int64)
        bounds[0::2] = np.append(0, by_symbol[:-1] + 1)
        bounds[0::2][new] = by_symbol[new]
        bounds[1::2] = by_symbol + 1
        shared = np.minimum.reduceat(common, bounds)[0::2] + 1
        shared[new] = 0
        order, common = order[by_symbol], np.append(shared, 0).astype(np.int16)
        if k >= LENGTH - 1:
            found[k - LENGTH + 1, order] = np.maximum(common[:-1], common[1:]) >= LENGTH
    return found.T


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of each run of true values."""
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edge == 1)
    return row, first, np.nonzero(edge == -1)[1] - 1


def known_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """From rows ``version, text, known``: blocks of text with those of their anchors that are known.

    Yields the version of each anchor, the block, where the anchor's text begins in it, and the
    anchor's place, hash, first and last window.
    """
    before = None
    for batch in small_batches(batches):
        # A join leaves copies of a text side by side; one stands for all.
        version = batch.column(0).to_numpy()
        new = np.append(version[:1] != before, version[1:] != version[:-1])
        before = version[-1] if len(version) else before
        batch, version = batch.filter(pa.array(new)), version[new]
        known = batch.column(2)
        for first, last, data, at in text_blocks(batch.column(1), size=BLOCK):
            doc, place, code, start, stop = anchors(data, at)
            own = np.flatnonzero(np.isin(code, np.concatenate([np.asarray(known[i].values) for i in range(first, last)])))
            yield version[first + doc[own]], data, at[doc[own]], place[own], code[own], start[own], stop[own]


def sorted_repeats(texts: DataFrame, wanted: DataFrame, group: int = GROUP) -> DataFrame:
    """Return ``version, start, stop`` of repeated strings, found by sorting the pieces around each anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for version, data, begin, place, code, start, stop in known_anchors(batches):
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(version), pa.array(code), pa.array(place - begin), pa.array(start - place + SIDE, pa.int32()),
                pa.array([raw[a:b + LENGTH] for a, b in zip(start, stop)], pa.binary())],
                names=["version", "anchor", "place", "column", "piece"])

    def sort(pieces: pa.Table) -> pa.Table:
        at = pd.DataFrame({name: pieces[name].to_numpy() for name in ("version", "place")})
        pieces = pieces.filter(pa.array(~at.duplicated()))
        version, place, column = (pieces[name].to_numpy() for name in ("version", "place", "column"))
        table, pad, sizes = bytearray(), bytes([PAD]) * WIDTH, []
        for batch in pieces.select(["column", "piece"]).to_batches(max_chunksize=4_096):
            texts = batch.column(1).to_pylist()
            table += b"".join(pad[:c] + piece + pad[c + len(piece):] for c, piece in zip(batch.column(0).to_pylist(), texts))
            sizes += map(len, texts)
        del pieces
        found = common_columns(np.frombuffer(table, np.uint8).reshape(-1, WIDTH))
        starts = np.arange(found.shape[1])
        found &= (starts >= column[:, None]) & (starts + LENGTH <= (column + sizes)[:, None])
        row, first, last = _runs(found)
        origin = place[row] - SIDE
        return pa.table({"version": version[row], "start": origin + first, "stop": origin + last + LENGTH})

    # Anchors share a group until it has a quarter of what one anchor may bring, since the sizes of groups vary.
    groups = max(1, 4 * (wanted.agg(F.sum(F.size("sorted"))).first()[0] or 0) // group)
    pieces = texts.join(wanted.filter(F.size("sorted") > 0).select("version", "sorted"), "version").mapInArrow(
        cut, "version long, anchor long, place long, column int, piece binary")
    return pieces.groupBy(F.pmod("anchor", F.lit(groups))).applyInArrow(sort, "version long, start long, stop long")


def counted_repeats(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return ``version, start, stop`` of repeated strings around very common anchors, found by counting."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for version, data, begin, _, _, start, stop in known_anchors(batches):
            sizes = stop - start + 1
            window = ranges_between(start, sizes)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(version, sizes)), pa.array(window - np.repeat(begin, sizes)),
                pa.array(span_hasher(data)(window, window + LENGTH).view(np.int64))], names=["version", "start", "code"])

    every = texts.join(wanted.filter(F.size("counted") > 0).select("version", "counted"), "version").mapInArrow(
        windows, "version long, start long, code long")
    again = every.groupBy("code").agg(F.count("*").alias("n")).filter("n > 1").select("code")
    found = every.join(again, "code").groupBy("version").agg(F.array_sort(F.collect_list("start")).alias("starts"))
    # Of windows side by side, the ends and one in each half length cover the same bytes.
    beside = lambda i, start: F.get("starts", i).eqNullSafe(start)
    needed = F.filter("starts", lambda s, i: (s % (LENGTH // 2) == 0) | ~beside(i - 1, s - 1) | ~beside(i + 1, s + 1))
    return found.select("version", F.explode(needed).alias("start")).withColumn("stop", F.col("start") + LENGTH)


def in_shares(every: DataFrame, again: DataFrame, share: int = SHARE) -> DataFrame:
    """Join the places of anchors with the counts ``n`` of those that repeat; a common anchor is spread over many tasks."""
    shares = F.ceil(F.col("n") / share).cast("int")
    common = again.filter(F.col("n") > share).select("anchor", shares.alias("shares"))
    few = common.count() <= SMALL_TABLE
    places = every.join(F.broadcast(common) if few else common, "anchor", "left").withColumn(
        "share", F.coalesce(F.pmod(F.xxhash64("version"), "shares"), F.lit(0)).cast("int")).drop("shares")
    return places.join(again.withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))), ["anchor", "share"])


def repeated_ranges(df: DataFrame, text: str = "text", group: int = GROUP) -> DataFrame:
    """Return ``version, ranges``: for texts (by ``xxhash64``) with repeated strings, the byte ranges these cover."""
    texts = df.select(F.xxhash64(text).alias("version"), F.col(text).alias("text")).filter(
        F.octet_length("text") >= LENGTH)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            version = batch.column(0).to_numpy()
            for first, _, data, at in text_blocks(batch.column(1), size=BLOCK):
                doc, _, code, _, _ = anchors(data, at)
                yield pa.RecordBatch.from_arrays([pa.array(version[first + doc]), pa.array(code)],
                                                 names=["version", "anchor"])

    copies = texts.groupBy("version").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size")) \
        .filter("n > 1").select("version", F.array(F.struct(F.lit(0).cast("long").alias("start"),
                                                            F.col("size").cast("long").alias("stop"))).alias("ranges"))
    every = texts.mapInArrow(find, "version long, anchor long")
    again = every.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").checkpoint()
    common = F.col("n") > group
    wanted = (in_shares(every, again).groupBy("version")
              .agg(F.collect_set(F.when(~common, F.col("anchor"))).alias("sorted"),
                   F.collect_set(F.when(common, F.col("anchor"))).alias("counted")).checkpoint())
    found = sorted_repeats(texts, wanted, group)
    if not wanted.filter(F.size("counted") > 0).isEmpty():
        found = found.unionByName(counted_repeats(texts, wanted))
    ranges = found.groupBy("version").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return ranges.join(copies.select("version"), "version", "left_anti").unionByName(copies)


def removed_runs(ranges) -> list[tuple[int, int]]:
    """Byte ranges joined where they touch or overlap."""
    out: list[list[int]] = []
    for start, stop in sorted((r["start"], r["stop"]) for r in ranges or ()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return [tuple(r) for r in out]


def without_repeats(df: DataFrame, text: str = "text", as_text: bool = False, group: int = GROUP) -> DataFrame:
    """Return each row as struct ``record`` with ``kept`` (the remaining bytes) and ``removed`` (byte ranges).

    With ``as_text``, ``kept`` is a string; characters that a range cuts in two are left out.
    """
    rows = (df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("record"), F.xxhash64(text).alias("version"))
            .join(repeated_ranges(df, text, group), "version", "left").select("record", "ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, removed = [], []
            for raw, found in zip(batch.column(0).field(text).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                runs, raw, at, parts = removed_runs(found), raw or b"", 0, []
                for start, stop in runs:
                    parts.append(raw[at:start])
                    at = stop
                rest = b"".join(parts) + raw[at:]
                kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
                removed.append([{"start": a, "stop": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.string() if as_text else pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                names=["record", "kept", "removed"])

    return rows.mapInArrow(cut, f"record {rows.schema[0].dataType.simpleString()}, "
                           f"kept {'string' if as_text else 'binary'}, removed array<struct<start:long,stop:long>>")


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to repeated strings of 200 bytes, and a digest of what remains."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return without_repeats(docs).select(
        "record.doc_id", F.coalesce(F.octet_length("record.text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.stop - r.start).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
