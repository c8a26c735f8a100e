"""Raw keyed logs: decoding, validation, publishing, de-duplication and profiles.

A raw log row is one record: ``key``, JSON ``value``, ``partition``, ``offset`` and
``record_ts``. Rows sharing (partition, offset) are one record delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.functions.wire import ORDER_RECORD, TIER_RECORD, decode, quarantine, validate
from tidejoin.operators.profiles import partition_summary, property_profile
from tidejoin.operators.tables import compact_log
from tidejoin.plans.inputs import (customer_roster, order_log, placed_orders, tier_log,
                                   tier_updates)
from tidejoin.session import scratch_root
from tidejoin.sources.logs import publish, read_log, write_log
from tidejoin.sources.tables import split_table

LOG_IDS = ["partition", "offset"]


def decode_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated orders: one row per valid order-log record."""
    return decode(order_log(spark, data_dir).dropDuplicates(LOG_IDS), ORDER_RECORD)


def decode_tier_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated tier changes: one row per valid tier-log record."""
    return decode(tier_log(spark, data_dir).dropDuplicates(LOG_IDS), TIER_RECORD)


def _checked(log: DataFrame, record, folder: str) -> DataFrame:
    """Write the verdict on each record; the table ``invalid=true`` is the quarantine, with the values."""
    checked = validate(log.dropDuplicates(LOG_IDS), record)
    verdicts = checked.select("partition", "offset", "key", "error", F.col("error").isNotNull().alias("invalid"),
                              F.when(F.col("error").isNotNull(), F.col("value")).alias("value"))
    return split_table(verdicts, "invalid", folder).select("partition", "offset", "key", "error")


def validate_order_log(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every order-log record with the reason it is invalid (null when valid).

    Invalid records are also set aside with their values, in table ``invalid=true`` of ``folder``.
    """
    return _checked(order_log(spark, data_dir), ORDER_RECORD, folder or scratch_root(spark, "order-log-checks"))


def validate_tier_log(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every tier-log record with the reason it is invalid (null when valid), written as for the order log."""
    return _checked(tier_log(spark, data_dir), TIER_RECORD, folder or scratch_root(spark, "tier-log-checks"))


def _validation_sql(table: str, fields: dict[str, str]) -> str:
    """Reference SQL for the record rules of one log: one row per log position with
    its error (null when valid) and the typed payload values."""
    names = ", ".join(f"'{n}'" for n in fields)
    required = " AND ".join(f"list_contains(k, '{n}')" for n, kind in fields.items()
                            if kind != "time")
    t = {n: f"json_type(value, '$.{n}')" for n in fields}
    nulls = " OR ".join(f"{t[n]} = 'NULL'" for n in fields)
    numeric = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
    wrong = []
    for n, kind in fields.items():
        if kind == "string":
            wrong.append(f"{t[n]} <> 'VARCHAR'")
        elif kind == "number":
            wrong.append(f"{t[n]} NOT IN {numeric}")
        else:
            wrong.append(f"({t[n]} IS NOT NULL AND {t[n]} NOT IN {numeric} AND {t[n]} <> 'VARCHAR')")
    ts_text = "json_extract_string(value, '$.timestamp')"
    iso = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$'"
    raw_number = r"""regexp_extract(value, '"timestamp"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)"""
    cols = []
    for n, kind in fields.items():
        col = {"orderId": "order_id", "customerId": "customer_id", "productId": "product_id",
               "amount": "amount", "tier": "tier", "timestamp": "timestamp"}[n]
        if kind == "string":
            cols.append(f"json_extract_string(value, '$.{n}') AS {col}")
        elif kind == "number":
            cols.append(f"CAST(json_extract(value, '$.{n}') AS DOUBLE) AS {col}")
        else:
            cols.append(f"""CASE WHEN {t[n]} IS NULL THEN record_ts
                 WHEN {t[n]} = 'VARCHAR' THEN TRY_CAST({ts_text} AS TIMESTAMPTZ)
                 ELSE make_timestamp(CAST(floor(CAST({raw_number} AS DECIMAL(38, 18)) * 1000000)
                                          AS BIGINT))::TIMESTAMPTZ END AS {col}""")
    return f"""
WITH r AS (SELECT DISTINCT * FROM {table}),
j AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                     THEN json_keys(value) END AS k FROM r),
v AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN k IS NULL THEN 'malformed_json'
    WHEN len(list_filter(k, lambda x: x NOT IN ({names}))) > 0 THEN 'unknown_property'
    WHEN NOT ({required}) THEN 'missing_field'
    WHEN {nulls} THEN 'null_field'
    WHEN {" OR ".join(wrong)} THEN 'wrong_type'
    WHEN {t['timestamp']} = 'VARCHAR' AND (NOT regexp_matches({ts_text}, {iso})
         OR TRY_CAST({ts_text} AS TIMESTAMPTZ) IS NULL) THEN 'bad_timestamp'
  END AS error FROM j)
SELECT partition, "offset", key, error, {", ".join(cols)}, record_ts FROM v
"""


_ORDER_FIELDS = {"orderId": "string", "customerId": "string", "productId": "string",
                 "amount": "number", "timestamp": "time"}
_TIER_FIELDS = {"customerId": "string", "tier": "string", "timestamp": "time"}
_ORDER_CHECK_SQL = _validation_sql("order_log", _ORDER_FIELDS)
_TIER_CHECK_SQL = _validation_sql("tier_log", _TIER_FIELDS)

VALIDATE_ORDER_LOG_SQL = f"""
SELECT partition, "offset", key, error FROM ({_ORDER_CHECK_SQL})
"""
VALIDATE_TIER_LOG_SQL = f"""
SELECT partition, "offset", key, error FROM ({_TIER_CHECK_SQL})
"""
DECODE_ORDER_LOG_SQL = f"""
SELECT order_id, customer_id, product_id, amount, timestamp, record_ts, partition,
       "offset" AS seq
FROM ({_ORDER_CHECK_SQL}) WHERE error IS NULL
"""
DECODE_TIER_LOG_SQL = f"""
SELECT customer_id, tier, timestamp, record_ts, partition, "offset" AS seq
FROM ({_TIER_CHECK_SQL}) WHERE error IS NULL
"""


def quarantine_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid order-log records with their reason and value, once per log position."""
    return quarantine(order_log(spark, data_dir).dropDuplicates(LOG_IDS), ORDER_RECORD)


def quarantine_tier_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid tier-log records with their reason and value, once per log position."""
    return quarantine(tier_log(spark, data_dir).dropDuplicates(LOG_IDS), TIER_RECORD)


def _written(spark: SparkSession, name: str, log: DataFrame) -> DataFrame:
    """Write a keyed log to a new log folder, and return it as read back."""
    folder = scratch_root(spark, f"{name}-log")
    write_log(log, folder)
    return read_log(spark, folder).select(*log.columns)


def publish_orders_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded orders as a keyed order log, in arrival order per order id."""
    orders = placed_orders(spark, data_dir).dropDuplicates(["seq"])
    return _written(spark, "orders", publish(orders, ORDER_RECORD, key="order_id", order="seq"))


def publish_tier_changes_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded tier changes as a keyed customer log, in arrival order per customer."""
    changes = tier_updates(spark, data_dir).dropDuplicates(["seq"])
    return _written(spark, "tier-changes", publish(changes, TIER_RECORD, key="customer_id", order="seq"))


def publish_roster_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The starting customer table as the customer log, one record per customer,
    stamped with the customer record's own time."""
    roster = customer_roster(spark, data_dir).withColumn("record_ts", F.col("timestamp"))
    return _written(spark, "roster", publish(roster, TIER_RECORD, key="customer_id", order="customer_id"))


def dedupe_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log position of the raw order log; producer retries stay."""
    return order_log(spark, data_dir).dropDuplicates(LOG_IDS)


DEDUPE_REDELIVERED_RECORDS_SQL = "SELECT DISTINCT * FROM order_log"


def dedupe_order_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries of one order payload collapsed to the first-arrived copy;
    amendments (another amount, customer, product or time) stay separate."""
    orders = placed_orders(spark, data_dir)
    payload = ["order_id", "customer_id", "product_id", "amount", "timestamp"]
    first = orders.groupBy(*payload).agg(
        F.min_by(F.struct(*orders.columns), F.col("seq")).alias("__r"))
    return first.select("__r.*")


DEDUPE_ORDER_RETRIES_SQL = """
SELECT * FROM placed_orders
QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, product_id, amount, timestamp
                           ORDER BY seq) = 1
"""


def order_log_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-log records per set of JSON property names, to spot schema drift."""
    return property_profile(order_log(spark, data_dir).dropDuplicates(LOG_IDS))


def log_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition of both raw logs: counts, ranges and out-of-order records."""
    return (partition_summary(order_log(spark, data_dir), "order_log")
            .unionByName(partition_summary(tier_log(spark, data_dir), "tier_log")))


LOG_PARTITION_SUMMARY_SQL = """
WITH r AS (
  SELECT 'order_log' AS topic, * FROM (SELECT DISTINCT * FROM order_log)
  UNION ALL
  SELECT 'tier_log', * FROM (SELECT DISTINCT * FROM tier_log)),
m AS (
  SELECT topic, partition, "offset", record_ts,
         max(record_ts) OVER (PARTITION BY topic, partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM r)
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, min(record_ts) AS min_record_ts,
       max(record_ts) AS max_record_ts,
       count(*) FILTER (WHERE record_ts < before) AS out_of_order
FROM m GROUP BY topic, partition
"""


def compact_tier_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw tier log compacted: the last record per key in each partition."""
    return compact_log(tier_log(spark, data_dir))


COMPACT_TIER_LOG_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM tier_log WHERE key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) = 1
    AND value IS NOT NULL
"""
