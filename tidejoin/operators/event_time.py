"""Event time: stream time, lateness, anchored windows and per-key neighbours.

Stream time is the greatest record time seen so far in arrival order. It never falls,
and idle time does not advance it. A record is late once stream time has passed its
window end plus the grace period.
"""

from __future__ import annotations

import sys
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tidejoin.operators.common import as_list, bucket_of, micros, to_micros

# Arrival chunks used to compute a global running maximum in parallel.
ROWS_PER_CHUNK = 1_000_000
MAX_CHUNKS = 65_536

# Python steps of this module run on executors, which need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_stream_time(df: DataFrame, time: str = "record_ts", arrival: str = "seq",
                     by: str | Sequence[str] | None = None,
                     rows_per_chunk: int = ROWS_PER_CHUNK,
                     max_chunks: int = MAX_CHUNKS) -> DataFrame:
    """Add ``stream_time``: the greatest ``time`` among rows with ``arrival`` at or below
    the row's own (itself included), over the whole frame or per ``by`` group.

    A window over the whole frame would run in one task. Instead the arrival range is
    cut into contiguous chunks: each chunk's maximum is taken, the prefix maximum of
    that small per-chunk table gives what precedes each chunk, and a running maximum
    inside each chunk finishes the job in parallel. Without ``by`` the chunk table has
    at most ``max_chunks`` rows, so broadcasting it is bounded.
    """
    by = as_list(by)
    stats = df.agg(F.min(arrival).alias("lo"), F.max(arrival).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return df.withColumn("__chunk", F.lit(0).cast("bigint")).withColumn(
            "stream_time", F.col(time))
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    chunks = max(1, min(max_chunks, math.ceil(n / rows_per_chunk)))
    width = (hi - lo) // chunks + 1
    tagged = df.withColumn("__chunk", F.floor((F.col(arrival) - F.lit(lo)) / F.lit(width))
                           .cast("bigint"))
    before = (tagged.groupBy(*by, "__chunk").agg(F.max(time).alias("__cmax"))
              .withColumn("__before", F.max("__cmax").over(
                  Window.partitionBy(*by).orderBy("__chunk")
                  .rowsBetween(Window.unboundedPreceding, -1)))
              .select(*by, "__chunk", "__before"))
    running = Window.partitionBy(*by, "__chunk").orderBy(arrival).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = (tagged.join(F.broadcast(before), "__chunk") if not by
              else tagged.join(before, [*by, "__chunk"]))
    out = joined.withColumn("stream_time", F.greatest(F.col("__before"),
                                                      F.max(time).over(running)))
    return out.drop("__before")


def lateness_ms(time: str = "record_ts", stream_time: str = "stream_time") -> Column:
    """How far a record trails stream time, in whole milliseconds (never negative)."""
    return F.floor((micros(stream_time) - micros(time)) / F.lit(1000)).cast("bigint")


def is_late(window: str | int | float, grace: str | int | float, time: str = "record_ts",
            stream_time: str = "stream_time") -> Column:
    """Stream time has passed the record's window end plus grace (at the limit: kept)."""
    limit = to_micros(window) + to_micros(grace)
    return micros(stream_time) > micros(time) + F.lit(limit)


def drop_late(df: DataFrame, window: str | int | float = "10 seconds",
              grace: str | int | float = "0 seconds", time: str = "record_ts",
              arrival: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Split records into (kept, late) by stream time in ``arrival`` order.

    Copies of a record (equal ``arrival``) count once.
    """
    tagged = with_stream_time(df, time=time, arrival=arrival)
    tagged = tagged.dropDuplicates(["__chunk", arrival])
    late = is_late(window, grace, time)
    cols = df.columns
    return tagged.where(~late).select(*cols), tagged.where(late).select(*cols)


def with_neighbor(df: DataFrame, by: str | Sequence[str], cols: Sequence[str],
                  time: str = "record_ts", order: str | Sequence[str] = "seq",
                  direction: str = "prev", bucket: str | int | None = "1 hour",
                  prefix: str | None = None) -> DataFrame:
    """Add the previous (or next) row's ``cols`` within each ``by`` group, rows ordered
    by ``(time, order)``, as ``prev_<col>`` (or ``next_<col>``).

    With ``bucket`` the group is split into time buckets, each processed on its own;
    the edge row of the neighbouring bucket comes from a small per-(key, bucket) table,
    so a hot key spreads over many tasks. ``None`` windows over whole groups.
    """
    by, order = as_list(by), as_list(order)
    prefix = prefix or direction
    step = F.lag if direction == "prev" else F.lead
    if not bucket:
        w = Window.partitionBy(*by).orderBy(time, *order)
        for c in cols:
            df = df.withColumn(f"{prefix}_{c}", step(c).over(w))
        return df
    bw = to_micros(bucket)
    d = df.withColumn("__nb", bucket_of(time, bw))
    w = Window.partitionBy(*by, "__nb").orderBy(time, *order)
    d = d.withColumn("__edge", step(F.lit(1)).over(w).isNull())
    for c in cols:
        d = d.withColumn(f"{prefix}_{c}", step(c).over(w))
    pick = F.max_by if direction == "prev" else F.min_by
    edges = (df.withColumn("__nb", bucket_of(time, bw))
             .groupBy(*by, "__nb")
             .agg(pick(F.struct(*cols), F.struct(time, *order)).alias("__e"))
             .withColumn("__carry", step("__e").over(Window.partitionBy(*by).orderBy("__nb")))
             .select(*[F.col(b).alias(f"__e_{b}") for b in by],
                     F.col("__nb").alias("__e_nb"), "__carry"))
    cond = F.col("__nb") == F.col("__e_nb")
    for b in by:
        cond = cond & F.col(b).eqNullSafe(F.col(f"__e_{b}"))
    d = d.join(edges, cond, "left")
    for c in cols:
        d = d.withColumn(f"{prefix}_{c}", F.when(F.col("__edge"), F.col("__carry").getField(c))
                         .otherwise(F.col(f"{prefix}_{c}")))
    return d.drop("__nb", "__edge", "__carry", "__e_nb", *[f"__e_{b}" for b in by])


def peak_records(df: DataFrame, on: str, span: str | int | float, time: str = "record_ts",
                 bucket: str | int = "1 hour") -> DataFrame:
    """Per key, ``peak_records``: the most records that ever lie within ``span`` of each other, ends included.

    The most are reached at the time of some record, looking back. Each record also visits the bucket in which
    its span ends, so time buckets are counted on their own and a busy key spreads over many tasks.
    """
    width, back = to_micros(bucket), to_micros(span)
    if back > width:
        raise ValueError("a bucket must be at least as long as the span")
    t = micros(time)
    visits = F.array_distinct(F.array(F.floor(t / width), F.floor((t + back) / width)))
    held = Window.partitionBy(on, "__bucket").orderBy("__t").rangeBetween(-back, 0)
    return (df.select(on, t.alias("__t"), F.explode(visits).alias("__bucket"))
            .withColumn("__n", F.count(F.lit(1)).over(held)).groupBy(on).agg(F.max("__n").alias("peak_records")))


ANCHOR_SCHEMA = "key STRING, seq BIGINT, t BIGINT, window_start BIGINT, dropped BOOLEAN"


def assign_anchored(t: np.ndarray, size: int, grace: int,
                    state: tuple[list[int], int | None] | None = None
                    ) -> tuple[np.ndarray, np.ndarray, tuple[list[int], int | None]]:
    """Assign one key's events, in arrival order, to windows opened by a first event.

    ``t`` holds event times in microseconds. Returns (window start, dropped, state);
    the state (anchors, stream time) lets a later call continue where this one ended.
    Windows are ``[a, a + size]``. An event inside a window joins it unless stream time
    has passed ``a + size + grace``; an event later than every window opens a new one;
    any other event is dropped, since no window opens in the past.
    """
    anchors, stream_time = (list(state[0]), state[1]) if state else ([], None)
    start = np.full(len(t), -1, dtype=np.int64)
    dropped = np.zeros(len(t), dtype=bool)
    for i, x in enumerate(t.tolist()):
        stream_time = x if stream_time is None else max(stream_time, x)
        # Windows never overlap (a new anchor lies past the last window's end), so at
        # most one contains x: the one with the greatest anchor at or below x.
        j = _last_at_or_below(anchors, x)
        if j >= 0 and x <= anchors[j] + size:
            if stream_time > anchors[j] + size + grace:
                dropped[i] = True
            else:
                start[i] = anchors[j]
        elif not anchors or x > anchors[-1]:
            anchors.append(x)
            start[i] = x
        else:
            dropped[i] = True
    return start, dropped, (anchors, stream_time)


def _last_at_or_below(values: list[int], x: int) -> int:
    lo, hi = 0, len(values)
    while lo < hi:
        mid = (lo + hi) // 2
        if values[mid] <= x:
            lo = mid + 1
        else:
            hi = mid
    return lo - 1


def anchored_windows(df: DataFrame, on: str = "customer_id", time: str = "record_ts",
                     arrival: str = "seq", size: str | int | float = "10 seconds",
                     grace: str | int | float = "0 seconds") -> DataFrame:
    """Per key, group events into windows opened by a first event (see
    :func:`assign_anchored`). One row per record (equal ``arrival`` once):
    ``on``, ``arrival``, ``time``, ``window_start`` (null when dropped), ``dropped``.

    The rule is sequential per key. Rows are hash-partitioned by key and sorted by
    (key, arrival) within each partition. One pandas pass per partition then walks them,
    restarting the state at each new key, so there is no per-key call overhead. Only the
    key, arrival and time columns travel to Python, and copies are removed before that.
    """
    size_us, grace_us = to_micros(size), to_micros(grace)

    def per_partition(batches):
        key, state = None, None
        for pdf in batches:
            keys = pdf["key"].to_numpy()
            times = pdf["t"].to_numpy(dtype=np.int64)
            start = np.empty(len(pdf), dtype=np.int64)
            dropped = np.empty(len(pdf), dtype=bool)
            i = 0
            while i < len(pdf):
                j = i
                while j < len(pdf) and keys[j] == keys[i]:
                    j += 1
                if keys[i] != key:
                    key, state = keys[i], None
                s_, d_, state = assign_anchored(times[i:j], size_us, grace_us, state)
                start[i:j], dropped[i:j] = s_, d_
                i = j
            yield pd.DataFrame({"key": keys, "seq": pdf["seq"].to_numpy(), "t": times,
                                "window_start": start, "dropped": dropped})

    slim = (df.select(F.col(on).alias("key"), F.col(arrival).alias("seq"),
                      micros(time).alias("t"))
            .repartition("key")
            .dropDuplicates(["key", "seq"])
            .sortWithinPartitions("key", "seq"))
    out = slim.mapInPandas(per_partition, ANCHOR_SCHEMA)
    return out.select(F.col("key").alias(on), F.col("seq").alias(arrival),
                      F.timestamp_micros("t").alias(time),
                      F.when(~F.col("dropped"), F.timestamp_micros("window_start"))
                      .alias("window_start"),
                      "dropped")
