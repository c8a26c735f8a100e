"""Small helpers shared by the operators: durations, keys, structs and de-duplication."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNITS = {
    "microsecond": 1, "millisecond": 1000, "second": 1_000_000, "minute": 60_000_000,
    "hour": 3_600_000_000, "day": 86_400_000_000, "ms": 1000, "s": 1_000_000,
    "m": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000,
}


def to_micros(duration: str | int | float | dt.timedelta) -> int:
    """A duration as whole microseconds: ``"10 seconds"``, ``"6 hours"``, a timedelta,
    or a number of seconds."""
    if isinstance(duration, dt.timedelta):
        return int(round(duration.total_seconds() * 1_000_000))
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    total = 0
    parts = re.findall(r"(-?\d+(?:\.\d+)?)\s*([a-zA-Z]+)", duration)
    if not parts:
        raise ValueError(f"cannot read duration {duration!r}")
    for num, unit in parts:
        u = unit.lower()
        if u not in _UNITS:
            u = u.rstrip("s")
        if u not in _UNITS:
            raise ValueError(f"unknown unit {unit!r} in {duration!r}")
        total += int(round(float(num) * _UNITS[u]))
    return total


def as_list(cols: str | Sequence[str] | None) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


# A task sorts this many records in about 150 MB.
ROWS_PER_TASK = 200_000


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks should share the rows of stored tables, so that none holds more the larger the
    tables are. Counting a parquet table reads no rows."""
    rows = sum(t.count() for t in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def micros(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def bucket_of(col: str | Column, width_us: int) -> Column:
    """Time bucket number of a timestamp for buckets of ``width_us`` microseconds."""
    return F.floor(micros(col) / F.lit(max(int(width_us), 1))).cast("bigint")


def row_struct(df: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def null_of(dtype: T.DataType) -> Column:
    return F.lit(None).cast(dtype)


def struct_type(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])


def utc_day(col: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(col) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(col: str | Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(micros(col) / F.lit(hour)).cast("bigint") * F.lit(hour))
