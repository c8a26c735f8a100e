"""Streaming forms of the window join and the table join.

Window joins are Spark's stream-stream joins. Both inputs carry a watermark of
``window + grace + 1 ms`` on their time column, which keeps a record that is exactly at
the window end plus grace, evicts join state once no partner can arrive, and emits an
unmatched record once its window has closed. Copies of a record are dropped by a
watermarked de-duplication on (id, time) before the join, so that state is bounded too.

The as-of table join keeps one change per key as state (``applyInPandasWithState``):
each micro-batch is sorted by time, changes update the state and orders read it, so an
order sees the tier current when it is processed, as a stream-table join does.
:func:`join_by_batch` gives the same rows to a ``foreachBatch`` step. It runs the join of stored
tables on each micro-batch, so a batch of any size spreads over tasks that sort on disk.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidejoin.operators.common import as_list, bucket_of, micros, row_struct, tasks_for, to_micros
from tidejoin.session import remove_scratch, scratch_root

# Python steps of this module run on executors, which need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Joiner = Callable[[Column, Column], list[Column]]
Step = Callable[[DataFrame, int], None]  # takes a micro-batch and its number

BEFORE_ALL = -2**62  # microseconds; the time of what was known before a micro-batch


def watermark_delay_ms(window: str | int | float, grace: str | int | float) -> int:
    """Watermark delay keeping every record that is not late: window + grace + 1 ms."""
    return (to_micros(window) + to_micros(grace)) // 1000 + 1


def dedupe_within_watermark(stream: DataFrame, ids: Sequence[str], time: str,
                            delay_ms: int) -> DataFrame:
    """Drop copies of a record (equal ids and time) with state bounded by the watermark."""
    return (stream.withWatermark(time, f"{delay_ms} milliseconds")
            .dropDuplicates([*ids, time]))


def dedupe_arrivals(stream: DataFrame, arrival: str | Sequence[str] = "seq") -> DataFrame:
    """Drop copies of a record by its id alone, in whatever order and however late they come.

    Every id stays in state (on disk with the RocksDB state store), since nothing tells
    when its last copy has come.
    """
    return stream.dropDuplicates(as_list(arrival))


def stream_window_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
                       window: str | int | float = "10 seconds", how: str = "inner",
                       time: str = "record_ts", right_time: str | None = None,
                       left_id: str | Sequence[str] = "seq",
                       right_id: str | Sequence[str] = "seq",
                       grace: str | int | float = "0 seconds", joiner: Joiner | None = None,
                       result_time: str = "record_ts", watermarked: bool = False) -> DataFrame:
    """Watermarked stream-stream join with the batch :func:`window_join` semantics.

    ``watermarked=True`` says both inputs already carry a watermark on their time
    column (for example set on a raw log before decoding), which is then kept.
    """
    on = as_list(on)
    right_time = right_time or time
    joiner = joiner or (lambda l, r: [l.alias("left"), r.alias("right")])
    delay = watermark_delay_ms(window, grace)
    w_ms = to_micros(window) // 1000
    if how == "full":
        if not watermarked:
            left, right = [df.withWatermark(t, f"{delay} milliseconds") for df, t in ((left, time), (right, right_time))]
        return _stream_full_join(left, right, on, w_ms, time, right_time, as_list(left_id), as_list(right_id),
                                 joiner, result_time)
    if watermarked:
        L = left.dropDuplicates([*as_list(left_id), time])
        R = right.dropDuplicates([*as_list(right_id), right_time])
    else:
        L = dedupe_within_watermark(left, as_list(left_id), time, delay)
        R = dedupe_within_watermark(right, as_list(right_id), right_time, delay)
    # The state is also keyed by a time bucket one window wide, each right record visiting the
    # three buckets it can match in, so a busy key's state is split into short lists.
    L = L.select(*[F.col(k).alias(f"__lk{i}") for i, k in enumerate(on)],
                 bucket_of(time, _bucket_width(w_ms)).alias("__lb"),
                 F.col(time).alias("__lt"), row_struct(left).alias("__l"))
    R = R.select(*[F.col(k).alias(f"__rk{i}") for i, k in enumerate(on)], _visits(right_time, w_ms).alias("__rb"),
                 F.col(right_time).alias("__rt"), row_struct(right).alias("__r"))
    cond = _near("__lt", "__rt", w_ms) & (F.col("__lb") == F.col("__rb"))
    for i in range(len(on)):
        cond = cond & (F.col(f"__lk{i}") == F.col(f"__rk{i}"))
    joined = L.join(R, cond, {"inner": "inner", "left": "left_outer"}[how])
    l, r = F.col("__l"), F.col("__r")
    out_time = F.greatest(F.col("__lt"), F.col("__rt"))
    return joined.select(*joiner(l, r), out_time.alias(result_time))


def _bucket_width(w_ms: int) -> int:
    return max(w_ms * 1000, 1)


def _visits(time: str, w_ms: int) -> Column:
    """One row for each time bucket that may hold a partner of a record."""
    b = bucket_of(time, _bucket_width(w_ms))
    return F.explode(F.array(b - 1, b, b + 1))


def _near(time: str, other: str, w_ms: int) -> Column:
    width = F.expr(f"INTERVAL {w_ms} MILLISECONDS")
    return (F.col(other) >= F.col(time) - width) & (F.col(other) <= F.col(time) + width)


def _stream_full_join(left: DataFrame, right: DataFrame, on: list[str], w_ms: int, time: str, right_time: str,
                      left_id: list[str], right_id: list[str], joiner: Joiner, result_time: str) -> DataFrame:
    """Full outer window join of two watermarked streams, its state keyed by key and time bucket.

    An unmatched record of either side must surface once, so none may visit several buckets on the
    side that surfaces. Records of both sides therefore wait on the left of one left outer join, each
    in its own bucket, and visit the buckets of the other side's records on its right. Pairs are taken
    from the left records' matches; right records only surface here when nothing matched them.
    """
    keys = [f"__k{i}" for i in range(len(on))]
    kinds = {f.name: f.dataType for df, ids, names in ((left, left_id, ("__id0", "__l")), (right, right_id, ("__id1", "__r")))
             for f in df.select(F.struct(*ids).alias(names[0]), row_struct(df).alias(names[1])).schema}

    def records(df: DataFrame, t: str, ids: list[str], side: int) -> DataFrame:
        own = {f"__id{side}": F.struct(*ids), "__r" if side else "__l": row_struct(df)}
        return df.select(*[F.col(k).alias(a) for k, a in zip(on, keys)], F.lit(side).alias("__side"),
                         F.col(t).alias("__t"), *[own.get(c, F.lit(None).cast(kind)).alias(c) for c, kind in kinds.items()])

    both = (records(left, time, left_id, 0).unionByName(records(right, right_time, right_id, 1))
            .dropDuplicates(["__side", "__id0", "__id1", "__t"]))
    waiting = both.select(*keys, "__side", bucket_of("__t", _bucket_width(w_ms)).alias("__b"), "__t", "__l", "__r")
    visiting = both.select(*[F.col(k).alias(f"__v{k}") for k in keys], (1 - F.col("__side")).alias("__vside"),
                           _visits("__t", w_ms).alias("__vb"), F.col("__t").alias("__vt"), F.col("__r").alias("__vr"))
    cond = _near("__t", "__vt", w_ms) & (F.col("__b") == F.col("__vb")) & (F.col("__side") == F.col("__vside"))
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"__v{k}"))
    rows = (waiting.join(visiting, cond, "left_outer").where((F.col("__side") == 0) | F.col("__vt").isNull())
            .withColumn("__r", F.when(F.col("__side") == 0, F.col("__vr")).otherwise(F.col("__r"))))
    return rows.select(*joiner(F.col("__l"), F.col("__r")), F.greatest("__t", "__vt").alias(result_time))


def _flat(df: DataFrame, prefix: str) -> list[Column]:
    return [F.col(f"`{c}`").alias(f"{prefix}{c}") for c in df.columns]


def _nulls(df: DataFrame, prefix: str) -> list[Column]:
    return [F.lit(None).cast(f.dataType).alias(f"{prefix}{f.name}") for f in df.schema.fields]


def stream_table_join(stream: DataFrame, changes: DataFrame, on: str | Sequence[str],
                      how: str = "left", lookup: str = "as_of", time: str = "record_ts",
                      change_time: str | None = None, stream_id: str | Sequence[str] = "seq",
                      change_order: str | Sequence[str] = "seq", joiner: Joiner | None = None,
                      result_time: str = "record_ts", result_source: str | None = None,
                      ) -> DataFrame:
    """Streaming stream-table join.

    ``lookup="current"`` with a static ``changes`` frame is a stream-static join to its
    latest row per key. ``lookup="as_of"`` with a streaming ``changes`` frame keeps the
    latest change per key as state and answers each record when it is processed.
    """
    from tidejoin.operators.joins import latest_by_key
    on = as_list(on)
    joiner = joiner or (lambda l, r: [l.alias("left"), r.alias("right")])
    result_source = result_source or time
    if lookup == "current":
        if changes.isStreaming:
            raise ValueError("lookup='current' needs a static change table")
        latest = latest_by_key(changes, on, change_order)
        S = stream.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(on)],
                          row_struct(stream).alias("__l"))
        C = latest.select(*[F.col(k).alias(f"__ck{i}") for i, k in enumerate(on)],
                          row_struct(latest).alias("__r"))
        cond = None
        for i in range(len(on)):
            c = F.col(f"__k{i}") == F.col(f"__ck{i}")
            cond = c if cond is None else cond & c
        joined = S.join(C, cond, "inner" if how == "inner" else "left_outer")
        l, r = F.col("__l"), F.col("__r")
        return joined.select(*joiner(l, r), l.getField(result_source).alias(result_time))
    if not changes.isStreaming:
        raise ValueError("lookup='as_of' on a stream needs a streaming change table")
    return _stateful_asof(stream, changes, on, how, time, change_time or time,
                          as_list(change_order), joiner, result_time, result_source)


def join_by_batch(stream: DataFrame, changes: DataFrame, on: str | Sequence[str], table: str, deliver: Step,
                  how: str = "left", time: str = "record_ts", ids: str | Sequence[str] = "seq",
                  change_order: str | Sequence[str] = "seq", joiner: Joiner | None = None,
                  set_aside: Step | None = None) -> tuple[DataFrame, Step]:
    """The streaming as-of join as one stream and the ``foreachBatch`` step that joins its micro-batches.

    Each record gets the last change of its key at or before its time in its own micro-batch, else the one
    that was current after the batch before. The current changes are a folded table at ``table``. Joined
    rows go to ``deliver`` with the batch's number; a batch that is repeated after a crash gives the same rows. Copies
    of a record or change (equal ``ids``) count once, however late they come. Columns that both
    sides have must be of one type. With ``set_aside``, rows of either side that have an ``error`` are not
    joined but go there, with ``__is_change`` telling their side.
    """
    from tidejoin.operators.joins import table_join
    from tidejoin.operators.tables import fold_into, read_folded
    latest = ["__batch", time, *as_list(change_order)]
    sides = stream.columns, changes.columns
    both = (stream.withColumn("__is_change", F.lit(False))
            .unionByName(changes.withColumn("__is_change", F.lit(True)), allowMissingColumns=True))

    spark = stream.sparkSession

    def step(batch: DataFrame, number: int) -> None:
        # Reading the batch again would take it through the stream's state again.
        path = scratch_root(spark, "micro-batches")
        batch.write.partitionBy("__is_change").parquet(path)
        rows = spark.read.schema(batch.schema).parquet(path)
        if set_aside:
            set_aside(rows.where("error IS NOT NULL"), number)
            rows = rows.where("error IS NULL")
        records = rows.where("NOT __is_change").select(*sides[0])
        new = rows.where("__is_change").select(*sides[1], F.lit(number).cast("long").alias("__batch"))
        known = new.withColumn("__from", F.col(time))
        if number:
            before = read_folded(spark, table, on, latest, number=number)
            known = known.unionByName(before.withColumn("__from", F.timestamp_micros(F.lit(BEFORE_ALL))))
        deliver(table_join(records, known, on, how=how, time=time, change_time="__from", stream_id=ids,
                           change_order=change_order, joiner=joiner, tasks=tasks_for(rows)), number)
        fold_into(spark, table, new, on, latest, number=number + 1)
        remove_scratch(spark, path)

    return dedupe_arrivals(both, ["__is_change", *as_list(ids)]), step


# Groups of keys sharing one state row in the streaming as-of lookup.
KEY_GROUPS = 256


def _stateful_asof(stream: DataFrame, changes: DataFrame, on: list[str], how: str, time: str,
                   change_time: str, order: list[str], joiner: Joiner, result_time: str,
                   result_source: str, key_groups: int = KEY_GROUPS) -> DataFrame:
    """Keys are hashed into ``key_groups`` groups; each group's state maps its keys to
    their latest change. One Python call then serves a whole group per micro-batch
    instead of one call per key, and the state of a group stays small as long as there
    are enough groups for the number of keys."""
    lcols, rcols = stream.columns, changes.columns
    key_cols = [f"__k{i}" for i in range(len(on))]
    S = stream.select(*[F.col(k).alias(a) for k, a in zip(on, key_cols)],
                      micros(time).alias("__t"), F.lit(1).alias("__side"),
                      *[F.lit(None).cast(changes.schema[c].dataType).alias(f"__o{i}")
                        for i, c in enumerate(order)],
                      *_flat(stream, "l__"), *_nulls(changes, "r__"))
    not_null = F.lit(True)
    for k in on:
        not_null = not_null & F.col(k).isNotNull()
    C = changes.where(not_null).select(
        *[F.col(k).alias(a) for k, a in zip(on, key_cols)],
        micros(change_time).alias("__t"), F.lit(0).alias("__side"),
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
        *_nulls(stream, "l__"), *_flat(changes, "r__"))
    both = S.unionByName(C).withColumn(
        "__g", F.pmod(F.xxhash64(*[F.col(k) for k in key_cols]), F.lit(key_groups)))
    out_fields = ([T.StructField(f"l__{f.name}", f.dataType, True) for f in stream.schema.fields]
                  + [T.StructField(f"r__{f.name}", f.dataType, True)
                     for f in changes.schema.fields]
                  + [T.StructField("__hit", T.BooleanType(), False)])
    out_schema = T.StructType(out_fields)
    state_schema = T.StructType(
        [T.StructField("__keys", T.ArrayType(T.StringType()), True)]
        + [T.StructField(f"r__{f.name}", T.ArrayType(f.dataType), True)
           for f in changes.schema.fields])
    lnames = [f"l__{c}" for c in lcols]
    rnames = [f"r__{c}" for c in rcols]
    onames = [f"__o{i}" for i in range(len(order))]
    out_names = [f.name for f in out_fields]
    inner = how == "inner"

    def step(group: tuple, batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        # Only what puts the rows in order is brought together; records stay in the parts they came in.
        parts = list(batches)
        ordered = pd.concat([p[[*key_cols, "__t", "__side", *onames]] for p in parts], ignore_index=True)
        latest: dict = {}
        if state.exists:
            saved = state.get
            for j, k in enumerate(saved[0] or []):
                latest[k] = tuple(saved[1 + i][j] for i in range(len(rnames)))
        key_text = ordered[key_cols].astype(str).agg("\x1f".join, axis=1) if len(key_cols) > 1 \
            else ordered[key_cols[0]].astype(str)
        ordered = ordered.assign(__key=key_text.to_numpy(),
                                 __nokey=ordered[key_cols].isna().any(axis=1).to_numpy())
        side = ordered["__side"].to_numpy()
        change_at = np.cumsum(side == 0) - 1
        found = pd.concat([p.loc[p["__side"] == 0, rnames] for p in parts], ignore_index=True)
        rvals = [found[c].to_numpy(dtype=object) for c in rnames]
        ordered = ordered.sort_values(["__key", "__t", "__side", *onames], kind="stable", na_position="first")
        taken = np.full(len(ordered), None, dtype=object)
        for pos, k, no_key in zip(ordered.index, ordered["__key"], ordered["__nokey"]):
            if side[pos] == 0:
                latest[k] = tuple(v[change_at[pos]] for v in rvals)
            elif not no_key:
                taken[pos] = latest.get(k)
        del ordered
        if latest:
            names = list(latest)
            state.update((names, *[[None if pd.isna(latest[n][i]) else latest[n][i]
                                    for n in names] for i in range(len(rnames))]))
        begin = 0
        while parts:
            part = parts.pop(0)
            own = taken[begin:begin + len(part)]
            begin += len(part)
            hit = np.array([t is not None for t in own], dtype=bool)
            rows = np.flatnonzero(hit if inner else part["__side"].to_numpy() == 1)
            if len(rows):
                out = {c: part[c].to_numpy()[rows] for c in lnames}
                for i, c in enumerate(rnames):
                    out[c] = [t[i] if t is not None else None for t in own[rows]]
                out["__hit"] = hit[rows]
                yield pd.DataFrame(out, columns=out_names)

    looked = both.groupBy("__g").applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
    l = F.struct(*[F.col(f"l__{c}").alias(c) for c in lcols])
    r = F.when(F.col("__hit"), F.struct(*[F.col(f"r__{c}").alias(c) for c in rcols]))
    return looked.select(*joiner(l, r), F.col(f"l__{result_source}").alias(result_time))
