"""Records that found no partner within a time window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidejoin.operators.common import as_list, bucket_of, micros, to_micros


def window_anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
                     window: str | int | float = "10 seconds", time: str = "record_ts",
                     right_time: str | None = None) -> DataFrame:
    """Rows of ``left`` with no ``right`` row of equal key within ``window`` (ends
    included), copies of a row once. Null keys never match, so they are always kept.

    The right side visits the three time buckets it can match in, so a left row only
    meets right rows near it in time, and a hot key spreads over many tasks.
    """
    on = as_list(on)
    right_time = right_time or time
    w = to_micros(window)
    L = (left.withColumn("__lt", micros(time)).withColumn("__lb", bucket_of(time, w)))
    rb = bucket_of(right_time, w)
    R = right.select(*[F.col(k).alias(f"__rk{i}") for i, k in enumerate(on)],
                     micros(right_time).alias("__rt"),
                     F.explode(F.array(rb - 1, rb, rb + 1)).alias("__rb"))
    cond = (F.col("__lb") == F.col("__rb")) & (F.abs(F.col("__rt") - F.col("__lt")) <= F.lit(w))
    for i, k in enumerate(on):
        cond = cond & (F.col(k) == F.col(f"__rk{i}"))
    kept = L.join(R, cond, "left_anti")
    # Copies are equal rows sharing key and bucket: a hash distinct removes them inside
    # the join's partitioning.
    return kept.distinct().drop("__lt", "__lb")


def window_match_counts(left: DataFrame, right: DataFrame, on: str | Sequence[str],
                        windows: dict[str, str | int | float], time: str = "record_ts",
                        right_time: str | None = None, left_id: str | Sequence[str] = "seq",
                        right_id: str | Sequence[str] = "seq") -> DataFrame:
    """Each ``left`` record (one row per id) with, per named window, the number of
    ``right`` records of equal key within that window (ends included).

    Counts come from running totals over time instead of a join, so no pair is ever
    built: rows are partitioned by key and a time bucket as wide as the widest window,
    right rows visit the three buckets they can match in, and per left row the count is
    the number of right rows within +-window. Copies (equal ids) count once.
    """
    on, lid, rid = as_list(on), as_list(left_id), as_list(right_id)
    right_time = right_time or time
    widths = {name: to_micros(w) for name, w in windows.items()}
    width = max(widths.values())
    ks = [f"__k{i}" for i in range(len(on))]
    n_ids = max(len(lid), len(rid))
    id_types = [left.schema[c].dataType for c in lid]

    def ids(df, cols):
        out = [F.col(c).alias(f"__id{i}") for i, c in enumerate(cols)]
        out += [F.lit(None).cast(id_types[i] if i < len(id_types) else "bigint").alias(f"__id{i}")
                for i in range(len(cols), n_ids)]
        return out

    L = left.select(*[F.col(k).alias(a) for k, a in zip(on, ks)], micros(time).alias("__t"),
                    bucket_of(time, width).alias("__b"), F.lit(1).alias("__side"),
                    *ids(left, lid), F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("__l"))
    rb = bucket_of(right_time, width)
    R = right.select(*[F.col(k).alias(a) for k, a in zip(on, ks)],
                     micros(right_time).alias("__t"),
                     F.explode(F.array(rb - 1, rb, rb + 1)).alias("__b"), F.lit(0).alias("__side"),
                     *ids(right, rid), F.lit(None).cast(L.schema["__l"].dataType).alias("__l"))
    idn = [f"__id{i}" for i in range(n_ids)]
    rows = (L.unionByName(R).repartition(*ks, "__b")
            .dropDuplicates([*ks, "__b", "__side", *idn]))
    order = Window.partitionBy(*ks, "__b").orderBy("__t")
    for name, w in widths.items():
        # Two running counts: a sliding frame would be added up anew for every row.
        upto = lambda t: F.coalesce(F.sum(1 - F.col("__side")).over(
            order.rangeBetween(Window.unboundedPreceding, t)), F.lit(0))
        rows = rows.withColumn(name, upto(w) - upto(-w - 1))
    return rows.where(F.col("__side") == 1).select(
        "__l.*", *[F.col(name).cast("bigint").alias(name) for name in widths])
