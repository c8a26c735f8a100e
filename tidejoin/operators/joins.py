"""Keyed joins of a stream of facts to a stream of changes.

* :func:`window_join` pairs records of the same key at most ``window`` apart in time
  (inner, left or full outer), as a stream-stream join with a sliding, symmetric,
  inclusive window does.
* :func:`table_join` gives each stream record the change of its key that was current at
  the record's time (as-of), or the latest change overall (``lookup="current"``), as a
  stream-table join does; :func:`next_change_join` gives it the first change afterwards.

All take a ``joiner(left, right) -> list[Column]`` that shapes the output from the
two sides as struct columns; either side may be null. Streaming input is dispatched
to :mod:`tidejoin.streaming.joins`.

Scale. A key may hold a large share of all rows. A plain equi-join on the key would
compare every pair of that key (quadratic) and put the key into one task; instead the
window join adds a time bucket of one window width to the key and lets each change
visit the three buckets it can match in, so work is linear and a hot key spreads over
many tasks. The as-of join partitions by key and time bucket and carries the last
change of earlier buckets forward through a small per-key table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidejoin.operators.common import (as_list, bucket_of, micros, null_of, row_struct,
                                       struct_type, to_micros)

Joiner = Callable[[Column, Column], list[Column]]


def _default_joiner(left: Column, right: Column) -> list[Column]:
    return [left.alias("left"), right.alias("right")]


def _key_names(on: Sequence[str], side: str) -> list[str]:
    return [f"__{side}k{i}" for i in range(len(on))]


def window_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
                window: str | int | float = "10 seconds", how: str = "inner",
                time: str = "record_ts", right_time: str | None = None,
                left_id: str | Sequence[str] = "seq", right_id: str | Sequence[str] = "seq",
                grace: str | int | float = "0 seconds", flush: bool = True,
                joiner: Joiner | None = None, result_time: str = "record_ts",
                **stream_options) -> DataFrame:
    """Join records of equal key whose times differ by at most ``window`` (ends included).

    ``how`` is ``inner``, ``left`` or ``full``. One row per matching pair (no
    de-duplication of fan-out); ``left`` adds one row per left record that matched
    nothing, ``full`` also one per unmatched right record. Null keys never match.
    Copies of a record (equal ``left_id`` / ``right_id``) count once.

    The output is ``joiner(left_struct, right_struct)`` plus ``result_time``: the later
    time of a pair, else the present side's. With ``flush=False`` an unmatched record is
    kept only once its window has closed, ``time + window + grace`` being strictly less
    than the greatest time of both inputs, which is what a run that has not yet seen the
    end of its input has emitted.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"how must be inner, left or full, not {how!r}")
    if left.isStreaming or right.isStreaming:
        from tidejoin.streaming.joins import stream_window_join
        return stream_window_join(left, right, on, window=window, how=how, time=time,
                                  right_time=right_time, left_id=left_id, right_id=right_id,
                                  grace=grace, joiner=joiner, result_time=result_time,
                                  **stream_options)
    on = as_list(on)
    right_time = right_time or time
    joiner = joiner or _default_joiner
    w = to_micros(window)
    rid = as_list(right_id)
    lk, rk = _key_names(on, "l"), _key_names(on, "r")

    L = left.select(*[F.col(k).alias(a) for k, a in zip(on, lk)],
                    micros(time).alias("__lt"), bucket_of(time, w).alias("__lb"),
                    row_struct(left).alias("__l"))
    rb = bucket_of(right_time, w)
    R = right.select(*[F.col(k).alias(a) for k, a in zip(on, rk)],
                     micros(right_time).alias("__rt"),
                     F.explode(F.array(rb - 1, rb, rb + 1)).alias("__rb"),
                     *[F.col(c).alias(f"__rid{i}") for i, c in enumerate(rid)],
                     row_struct(right).alias("__r"))
    cond = [F.col(a) == F.col(b) for a, b in zip(lk, rk)]
    cond += [F.col("__lb") == F.col("__rb"), F.abs(F.col("__rt") - F.col("__lt")) <= F.lit(w)]
    cond_col = cond[0]
    for c in cond[1:]:
        cond_col = cond_col & c
    rids = [f"__rid{i}" for i in range(len(rid))]

    if how in ("inner", "left"):
        joined = L.join(R, cond_col, "inner" if how == "inner" else "left_outer")
        # Copies of a record are equal rows and share key and bucket: a hash distinct
        # over key, bucket and both records removes them inside the join's partitioning.
        rows = joined.select(*lk, "__lb", "__l", "__r").distinct().select("__l", "__r")
    else:
        # Pairs and unmatched left rows: a left join (Catalyst plans the full join's
        # left-present part that way anyway).
        with_left = (L.join(R, cond_col, "left_outer")
                     .select(*lk, "__lb", "__l", "__r").distinct().select("__l", "__r"))
        # A right record visits three buckets; it is unmatched only if none of the three
        # visits finds a left row. Copies are equal rows, removed by the hash distinct.
        right_only = (R.join(L, cond_col, "left_anti").distinct()
                      .groupBy(*rk, *rids, "__r")
                      .agg(F.count(F.lit(1)).alias("__visits"))
                      .where(F.col("__visits") == 3)
                      .select(null_of(struct_type(left)).alias("__l"), "__r"))
        rows = with_left.unionByName(right_only)

    if not flush and how != "inner":
        g = to_micros(grace)
        both = (left.select(micros(time).alias("__t"))
                .unionByName(right.select(micros(right_time).alias("__t"))))
        horizon = both.agg(F.max("__t").alias("__horizon"))
        rows = rows.crossJoin(F.broadcast(horizon))
        lt = micros(F.col("__l").getField(time))
        rt = micros(F.col("__r").getField(right_time))
        closed_left = lt + F.lit(w + g) < F.col("__horizon")
        closed_right = rt + F.lit(w + g) < F.col("__horizon")
        keep = ((F.col("__l").isNotNull() & F.col("__r").isNotNull())
                | (F.col("__r").isNull() & closed_left)
                | (F.col("__l").isNull() & closed_right))
        rows = rows.where(keep).drop("__horizon")

    l, r = F.col("__l"), F.col("__r")
    out_time = F.greatest(l.getField(time), r.getField(right_time))
    return rows.select(*joiner(l, r), out_time.alias(result_time))


def latest_by_key(changes: DataFrame, on: str | Sequence[str],
                  order: str | Sequence[str] = "seq") -> DataFrame:
    """One row per key: the change with the greatest ``order`` (the last arrival wins,
    whatever its timestamps). Rows with a null key are dropped.

    Planned as a two-step aggregate, so each task folds its own rows first and a hot
    key costs one partial row per task in the shuffle.
    """
    on = as_list(on)
    order = as_list(order)
    ordering = F.struct(*[F.col(c) for c in order])
    not_null = F.lit(True)
    for k in on:
        not_null = not_null & F.col(k).isNotNull()
    picked = (changes.where(not_null)
              .groupBy(*on)
              .agg(F.max_by(row_struct(changes), ordering).alias("__row")))
    return picked.select("__row.*")


def table_join(stream: DataFrame, changes: DataFrame, on: str | Sequence[str],
               how: str = "left", lookup: str = "as_of", time: str = "record_ts",
               change_time: str | None = None, stream_id: str | Sequence[str] = "seq",
               change_order: str | Sequence[str] = "seq", joiner: Joiner | None = None,
               result_time: str = "record_ts", result_source: str | None = None,
               bucket: str | int | None = "1 hour", stream_keys: DataFrame | None = None,
               tasks: int | None = None,
               **stream_options) -> DataFrame:
    """Give each stream record the change of its key current at the record's time.

    ``lookup="as_of"``: the change with the greatest ``(change_time, change_order)``
    among changes at or before the record's ``time`` (a change at the same instant
    counts). ``lookup="current"``: the last-arrived change overall
    (:func:`latest_by_key`), whatever the times. ``how="inner"`` drops records with no
    such change; ``left`` keeps exactly one row per stream record. Copies of a stream
    record (equal ``stream_id``) count once. The output time ``result_time`` is the
    stream record's ``result_source`` column (default: ``time``).

    ``bucket`` sets the time partitioning of the as-of join (see the module notes);
    ``None`` partitions by key alone. The join needs the (key, bucket) pairs holding
    stream records; ``stream_keys`` (the key columns and ``time``) may supply a cheaper
    superset of them, such as keys read from raw records without decoding them fully.
    ``tasks`` is the number of tasks that share the sorted records (see
    :func:`~tidejoin.operators.common.tasks_for`); without it the session's settings decide.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, not {how!r}")
    if stream.isStreaming or changes.isStreaming:
        from tidejoin.streaming.joins import stream_table_join
        return stream_table_join(stream, changes, on, how=how, lookup=lookup, time=time,
                                 change_time=change_time, stream_id=stream_id,
                                 change_order=change_order, joiner=joiner,
                                 result_time=result_time, result_source=result_source,
                                 **stream_options)
    on = as_list(on)
    change_time = change_time or time
    result_source = result_source or time
    joiner = joiner or _default_joiner
    corder = as_list(change_order)
    l, r = F.col("__l"), F.col("__r")

    if lookup == "current":
        latest = latest_by_key(changes, on, corder)
        # Copies of a record are equal rows. They go before the join: with no step after it
        # that needs its partitioning, adaptive execution can split a busy key.
        S = stream.distinct().select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(on)],
                                     row_struct(stream).alias("__l"))
        C = latest.select(*[F.col(k).alias(f"__ck{i}") for i, k in enumerate(on)],
                          row_struct(latest).alias("__r"))
        cond = None
        for i in range(len(on)):
            c = F.col(f"__k{i}") == F.col(f"__ck{i}")
            cond = c if cond is None else cond & c
        rows = S.join(C, cond, "inner" if how == "inner" else "left_outer")
        return rows.select(*joiner(l, r), l.getField(result_source).alias(result_time))
    if lookup != "as_of":
        raise ValueError(f"lookup must be as_of or current, not {lookup!r}")

    ks = [f"__k{i}" for i in range(len(on))]
    lstruct, rstruct = struct_type(stream), struct_type(changes)
    bw = to_micros(bucket) if bucket is not None else None
    order_types = {c: changes.schema[c].dataType for c in corder}

    def bucket_col(col: str) -> Column:
        return bucket_of(col, bw) if bw else F.lit(0).cast("bigint")

    S = stream.select(*[F.col(k).alias(a) for k, a in zip(on, ks)],
                      micros(time).alias("__t"), bucket_col(time).alias("__b"),
                      F.lit(1).alias("__side"),
                      *[null_of(order_types[c]).alias(f"__o{i}") for i, c in enumerate(corder)],
                      row_struct(stream).alias("__l"), null_of(rstruct).alias("__r"))
    not_null = F.lit(True)
    for k in on:
        not_null = not_null & F.col(k).isNotNull()
    C = changes.where(not_null).select(
        *[F.col(k).alias(a) for k, a in zip(on, ks)],
        micros(change_time).alias("__t"), bucket_col(change_time).alias("__b"),
        F.lit(0).alias("__side"),
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(corder)],
        null_of(lstruct).alias("__l"), row_struct(changes).alias("__r"))
    orders = [f"__o{i}" for i in range(len(corder))]
    parts = [S, C]

    def shared(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(tasks, *keys) if tasks else df

    if bw:
        # The last change of each (key, bucket), then for every (key, bucket) holding
        # stream records, the last change of any earlier bucket. Per key this table has
        # at most two rows per bucket of the time span, however hot the key.
        last_in_bucket = (shared(C, *ks, "__b").groupBy(*ks, "__b")
                          .agg(F.max_by("__r", F.struct("__t", *orders)).alias("__r"))
                          .withColumn("__f", F.lit(1)))
        if stream_keys is not None:
            where = stream_keys.select(*[F.col(k).alias(a) for k, a in zip(on, ks)],
                                       bucket_col(time).alias("__b"))
        else:
            where = S.select(*ks, "__b")
        wanted = (shared(where, *ks, "__b").distinct()
                  .withColumn("__r", null_of(rstruct)).withColumn("__f", F.lit(0)))
        earlier = Window.partitionBy(*ks).orderBy("__b", "__f").rowsBetween(
            Window.unboundedPreceding, -1)
        carry = (shared(last_in_bucket.unionByName(wanted), *ks)
                 .withColumn("__c", F.last("__r", ignorenulls=True).over(earlier))
                 .where((F.col("__f") == 0) & F.col("__c").isNotNull())
                 .select(*ks, "__b", F.lit(None).cast("bigint").alias("__t"),
                         F.lit(-1).alias("__side"),
                         *[null_of(order_types[c]).alias(f"__o{i}")
                           for i, c in enumerate(corder)],
                         null_of(lstruct).alias("__l"), F.col("__c").alias("__r")))
        parts.append(carry)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    union = shared(union, *ks, "__b")
    # Copies of a record are equal rows. Sorted by the whole record they lie side by side, so the
    # window that finds the change drops them too, and a task holds its rows only once, in the sort.
    in_time = (Window.partitionBy(*ks, "__b")
               .orderBy(F.col("__t").asc_nulls_first(), "__side", *orders, "__l"))
    running = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (union.withColumns({"__m": F.last("__r", ignorenulls=True).over(running),
                               "__copy": l.eqNullSafe(F.lag("__l").over(in_time))})
            .where((F.col("__side") == 1) & ~F.col("__copy")))
    if how == "inner":
        rows = rows.where(F.col("__m").isNotNull())
    m = F.col("__m")
    return rows.select(*joiner(l, m), l.getField(result_source).alias(result_time))


def next_change_join(stream: DataFrame, changes: DataFrame, on: str | Sequence[str], how: str = "left",
                     time: str = "record_ts", change_time: str | None = None, stream_id: str | Sequence[str] = "seq",
                     change_order: str | Sequence[str] = "seq", joiner: Joiner | None = None,
                     **options) -> DataFrame:
    """Give each record the first change of its key that came after the record's time.

    Among later changes, the one with the smallest ``(change_time, change_order)`` counts; a change at the
    same instant does not. This is :func:`table_join` with time running backwards, so changes are
    carried back over time buckets and a busy key spreads over many tasks.
    """
    order = as_list(change_order)
    backwards = lambda t, shift: F.timestamp_micros(-micros(t) - F.lit(shift))
    records = stream.withColumn("__back", backwards(time, 1))
    later = changes.withColumn("__back", backwards(change_time or time, 0)).select(
        "*", *[(-F.col(c)).alias(f"__back{i}") for i, c in enumerate(order)])
    return table_join(records, later, on, how=how, time="__back", stream_id=stream_id, joiner=joiner,
                      change_order=[f"__back{i}" for i in range(len(order))], result_source=time, **options)
