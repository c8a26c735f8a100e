"""The JSON wire format of the order and tier-change logs.

A log record carries one JSON object as text. Decoding validates it against a fixed
record layout and yields typed columns; encoding writes typed rows back as JSON.
Everything here is a Column expression (JSON parsed once into a VARIANT), so it runs
inside whole-stage code generation with no Python on the executors.

Time on the wire is decimal epoch seconds such as ``1704067200.123456000``. Decoding also
accepts whole epoch seconds and ISO-8601 instants ending in ``Z``; fractions below a
microsecond are truncated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Reasons a record is invalid, in the order they are checked; the first that applies wins.
ERROR_REASONS = ("null_value", "malformed_json", "unknown_property", "missing_field",
                 "null_field", "wrong_type", "bad_timestamp")

# ISO-8601 instant in UTC, e.g. 2024-03-04T10:00:00.123Z (fraction of 1 to 9 digits optional).
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


@dataclass(frozen=True)
class WireField:
    """One property of a wire record: JSON name, column name and kind.

    kind is ``string``, ``number`` or ``time``; a ``time`` field may be absent.
    """

    json_name: str
    column: str
    kind: str
    required: bool = True


@dataclass(frozen=True)
class WireRecord:
    fields: tuple[WireField, ...]

    @property
    def names(self) -> list[str]:
        return [f.json_name for f in self.fields]


# Record layouts of the two topics (property names are case-sensitive).
ORDER_RECORD = WireRecord((
    WireField("orderId", "order_id", "string"),
    WireField("customerId", "customer_id", "string"),
    WireField("productId", "product_id", "string"),
    WireField("amount", "amount", "number"),
    WireField("timestamp", "timestamp", "time", required=False),
))
TIER_RECORD = WireRecord((
    WireField("customerId", "customer_id", "string"),
    WireField("tier", "tier", "string"),
    WireField("timestamp", "timestamp", "time", required=False),
))
# An enriched order as other consumers read it.
CUSTOMER_ORDER_RECORD = WireRecord((
    WireField("orderId", "order_id", "string"),
    WireField("customerId", "customer_id", "string"),
    WireField("customerTier", "customer_tier", "string"),
    WireField("productId", "product_id", "string"),
    WireField("amount", "amount", "number"),
    WireField("timestamp", "timestamp", "time"),
))


def _type_of(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Decimal epoch seconds to TIMESTAMP, truncating below the microsecond."""
    micros = F.floor(seconds.cast("decimal(38,18)") * F.lit(1000000))
    return F.timestamp_micros(micros.try_cast("bigint"))


def timestamp_to_epoch_seconds(ts: Column) -> Column:
    """TIMESTAMP to exact decimal epoch seconds with nine fraction digits."""
    return (F.unix_micros(ts).cast("decimal(38,0)") / F.lit(1000000)).cast("decimal(20,9)")


def _parse_time(v: Column, t: Column, path: str) -> Column:
    as_number = epoch_seconds_to_timestamp(F.try_variant_get(v, path, "decimal(38,18)"))
    text = F.try_variant_get(v, path, "string")
    as_text = F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))
    return F.when(_is_number(t), as_number).when(t == "STRING", as_text)


def parse_wire_time(v: Column, name: str = "timestamp") -> Column:
    """Timestamp of a JSON number (epoch seconds) or ISO-8601 instant text; null otherwise."""
    return _parse_time(v, _type_of(v, name), f"$.{name}")


# Follows the value in the array that is parsed; no payload text ends a record with it.
_END = "end of this record"


def _in_array(value: Column) -> Column:
    """The text parsed as the first of two array elements; null if it is not JSON."""
    spark = SparkSession.active()
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # of repeated names, the last counts
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))


def _alone(parsed: Column, kind: str = "variant") -> Column:
    """The first element, if nothing else stood in the text. A parser stops after a whole
    value and ignores the rest, so the closing element is missing where text followed."""
    return F.when(F.try_variant_get(parsed, "$[1]", "string") == _END, F.try_variant_get(parsed, "$[0]", kind))


def parse_value(value: Column) -> Column:
    """A JSON text as a VARIANT; null unless the text is one JSON value and nothing more."""
    return _alone(_in_array(value))


def validate(log: DataFrame, record: WireRecord, value: str = "value",
             default_time: Column | str = "record_ts") -> DataFrame:
    """Add ``error`` (null when valid) and the typed payload columns to a log frame.

    A valid value is one JSON object whose property names are exactly among the
    record's, with every required property present, no property null, strings as JSON
    strings, numbers as JSON numbers, and a time as a number or an ISO-8601 instant.
    An absent time takes ``default_time``. Typed columns are null on invalid rows.

    The text is parsed once into a VARIANT column, and the JSON type of each property
    is taken once, in steps that Catalyst keeps apart instead of re-parsing per use.
    """
    raw = F.col(value)
    default = F.col(default_time) if isinstance(default_time, str) else default_time
    base = log.columns
    d = log.withColumn("__default", default).withColumn("__a", _in_array(raw))
    # The properties are taken out once, each as a small VARIANT of its own that the later steps read.
    d = d.withColumn("__m", _alone(F.col("__a"), "map<string,variant>"))
    d = d.select("*", F.map_keys("__m").alias("__keys"),
                 *[F.try_element_at("__m", F.lit(f.json_name)).alias(f"__x_{f.json_name}") for f in record.fields])
    x = {f.json_name: F.col(f"__x_{f.json_name}") for f in record.fields}
    d = d.select("*", *[F.schema_of_variant(x[f.json_name]).alias(f"__t_{f.json_name}") for f in record.fields])
    keys = F.col("__keys")
    allowed = F.array(*[F.lit(n) for n in record.names])
    present = {f.json_name: x[f.json_name].isNotNull() for f in record.fields}
    times = [f for f in record.fields if f.kind == "time"]
    d = d.select("*", *[_parse_time(x[f.json_name], F.col(f"__t_{f.json_name}"), "$")
                        .alias(f"__p_{f.json_name}") for f in times])
    missing = F.lit(False)
    null_field = F.lit(False)
    wrong_type = F.lit(False)
    bad_time = F.lit(False)
    for f in record.fields:
        t = F.col(f"__t_{f.json_name}")
        here = present[f.json_name]
        if f.required:
            missing = missing | ~here
        null_field = null_field | (here & (t == "VOID"))
        if f.kind == "string":
            wrong_type = wrong_type | (here & (t != "STRING"))
        elif f.kind == "number":
            wrong_type = wrong_type | (here & ~_is_number(t))
        else:
            wrong_type = wrong_type | (here & ~(_is_number(t) | (t == "STRING")))
            bad_time = bad_time | (here & F.col(f"__p_{f.json_name}").isNull())
    error = (F.when(raw.isNull(), "null_value")
             .when(keys.isNull(), "malformed_json")
             .when(F.size(F.array_except(keys, allowed)) > 0, "unknown_property")
             .when(missing, "missing_field")
             .when(null_field, "null_field")
             .when(wrong_type, "wrong_type")
             .when(bad_time, "bad_timestamp"))
    d = d.withColumn("error", error)
    ok = F.col("error").isNull()
    typed = []
    for f in record.fields:
        if f.kind == "string":
            c = F.try_variant_get(x[f.json_name], "$", "string")
        elif f.kind == "number":
            c = F.try_variant_get(x[f.json_name], "$", "double")
        else:
            c = F.when(present[f.json_name], F.col(f"__p_{f.json_name}")).otherwise(
                F.col("__default"))
        typed.append(F.when(ok, c).alias(f.column))
    # Filters on ``error`` would otherwise be pushed below these steps with every
    # reference to the parse inlined; emitting the row through a generator keeps the
    # parse to once per record.
    row = F.struct(*[F.col(f"`{c}`") for c in base], F.col("error"), *typed)
    return d.select(F.inline(F.array(row)))


def decode(log: DataFrame, record: WireRecord, on_error: str = "skip",
           value: str = "value", default_time: Column | str = "record_ts", source: str = "log") -> DataFrame:
    """Decode a log frame into typed rows plus ``record_ts``, ``partition`` and ``seq``.

    ``on_error``: ``skip`` drops invalid records (send them to a quarantine with
    :func:`quarantine`), ``fail`` stops the job at the first invalid record, as a
    consumer without an error handler does, and ``flag`` keeps them with ``error``. The failure
    names the record's position in ``source``.
    """
    checked = validate(log, record, value=value, default_time=default_time)
    cols = [f.column for f in record.fields]
    tail = ["record_ts", "partition", F.col("offset").alias("seq")]
    if on_error == "flag":
        return checked.select(*cols, *tail, "error")
    if on_error == "fail":
        guard = F.when(F.col("error").isNotNull(), F.raise_error(F.concat(
            F.lit(f"invalid record in {source} at partition "), F.col("partition").cast("string"),
            F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), F.col("error"))))
        checked = checked.where(guard.isNull())
    elif on_error != "skip":
        raise ValueError(f"on_error must be skip, fail or flag, not {on_error!r}")
    return checked.where(F.col("error").isNull()).select(*cols, *tail)


def quarantine(log: DataFrame, record: WireRecord, value: str = "value") -> DataFrame:
    """Invalid records with their reason, position, key and value."""
    return (validate(log, record, value=value)
            .where(F.col("error").isNotNull())
            .select("partition", "offset", "key", "value", "record_ts", "error"))


def _field_value(f: WireField, col: Column) -> Column:
    if f.kind == "time":
        return timestamp_to_epoch_seconds(col)
    return col


def record_struct(record: WireRecord, prefix: Column | None = None) -> Column:
    """A struct of the record's JSON names over its typed columns."""
    def col(name: str) -> Column:
        return prefix.getField(name) if prefix is not None else F.col(name)
    return F.struct(*[_field_value(f, col(f.column)).alias(f.json_name) for f in record.fields])


def encode_value(record: WireRecord, prefix: Column | None = None) -> Column:
    """JSON text of one record, with every property written (null as JSON null)."""
    return F.to_json(record_struct(record, prefix), {"ignoreNullFields": "false"})


def encode_pair(left_record: WireRecord, left: str, right_record: WireRecord,
                right: str) -> Column:
    """JSON text of a pair of nested records; an absent side is written as JSON null."""
    def side(rec: WireRecord, name: str) -> Column:
        c = F.col(name)
        return F.when(c.isNotNull(), record_struct(rec, c))
    return F.to_json(F.struct(side(left_record, left).alias(left),
                              side(right_record, right).alias(right)),
                     {"ignoreNullFields": "false"})
