"""Mending records that a decoder rejected, where their meaning leaves no doubt.

Property names match whatever their ASCII case, an exactly written one winning; properties that the
record does not know are dropped; a number written as a string becomes a number; a null time
counts as absent. Nothing else is changed. A record in which several spellings of one
property meet, none of them exact, stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidejoin.functions.wire import WireField, WireRecord, parse_value

# A JSON number and nothing else.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spellings(field: WireField) -> Column:
    """The keys that name the property: the exact one alone if it is there."""
    keys = F.map_keys("__props")
    same = F.filter(keys, lambda k: F.translate(k, _UPPER, _LOWER) == field.json_name.translate(str.maketrans(_UPPER, _LOWER)))
    return F.when(F.array_contains(keys, field.json_name), F.array(F.lit(field.json_name))).otherwise(same)


def _written(field: WireField, value: Column) -> Column:
    """The property as JSON text; null if it is left out."""
    text = F.to_json(value)
    if field.kind == "number":
        inner = value.try_cast("string")
        quoted = F.schema_of_variant(value) == "STRING"
        text = F.when(quoted & inner.rlike(JSON_NUMBER), inner).otherwise(text)
    if field.kind == "time":
        text = F.when(F.schema_of_variant(value) != "VOID", text)
    return F.concat(F.lit(f'"{field.json_name}":'), text)


def repair(log: DataFrame, record: WireRecord, value: str = "value") -> DataFrame:
    """The log with each value rewritten as above; what cannot be mended keeps its value."""
    props = log.withColumn("__props", parse_value(F.col(value)).try_cast("map<string,variant>"))
    named = props.select("*", *[_spellings(f).alias(f"__k{i}") for i, f in enumerate(record.fields)])
    clear, parts = F.col("__props").isNotNull(), []
    for i, field in enumerate(record.fields):
        clear = clear & (F.size(f"__k{i}") <= 1)
        parts.append(F.when(F.size(f"__k{i}") == 1, _written(field, F.col("__props")[F.col(f"__k{i}")[0]])))
    mended = F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
    return named.withColumn(value, F.when(clear, mended).otherwise(F.col(value))).select(*log.columns)
