"""Enriching orders with customer tiers, and the reports built on those joins.

Orders are ``placed_orders`` rows and tier changes ``tier_updates`` rows; a record is
identified by ``seq`` (copies count once, a producer retry under a new ``seq`` counts
again). Customer ids match as exact strings. Joins run on the record time ``record_ts``
unless a query says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.functions.orders import (UNKNOWN_TIER, customer_order, epoch_second,
                                       join_trace_line, match_kind, pair)
from tidejoin.functions.wire import (CUSTOMER_ORDER_RECORD, ORDER_RECORD, TIER_RECORD, encode_pair,
                                     encode_value)
from tidejoin.operators.anti import window_anti_join, window_match_counts
from tidejoin.operators.common import micros, tasks_for, utc_day
from tidejoin.operators.event_time import with_neighbor
from tidejoin.operators.joins import latest_by_key, table_join, window_join
from tidejoin.plans.inputs import customer_roster, placed_orders, tier_updates
from tidejoin.session import scratch_root

DEFAULT_WINDOW = "10 seconds"
ENRICHED_COLUMNS = ["order_id", "customer_id", "customer_tier", "product_id", "amount",
                    "timestamp", "record_ts"]

# Inputs of the oracle queries: one row per record.
_RECORDS_SQL = """
WITH o AS (SELECT DISTINCT * FROM placed_orders),
     c AS (SELECT DISTINCT * FROM tier_updates)
"""


def _with_seq(order: Column, change: Column) -> list[Column]:
    return customer_order(order, change) + [order.getField("seq").alias("seq")]


def window_join_rows(spark: SparkSession, data_dir: str, how: str,
                     window: str = DEFAULT_WINDOW) -> DataFrame:
    orders, changes = placed_orders(spark, data_dir), tier_updates(spark, data_dir)
    joiner = pair if how == "full" else customer_order
    out = window_join(orders, changes, "customer_id", window=window, how=how, joiner=joiner)
    if how == "full":
        return out.select("key", "order", "customer", "record_ts")
    return out.select(*ENRICHED_COLUMNS)


def window_join_inner(spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Each order paired with every tier change of its customer within ``window``."""
    return window_join_rows(spark, data_dir, "inner", window)


def window_join_left(spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    """The inner window join plus each order with no nearby change, tier ``Unknown``."""
    return window_join_rows(spark, data_dir, "left", window)


def window_join_full(spark: SparkSession, data_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Full outer window join with both sides nested; an absent side is null."""
    return window_join_rows(spark, data_dir, "full", window)


WINDOW_JOIN_INNER_SQL = _RECORDS_SQL + """
SELECT o.order_id, o.customer_id, c.tier AS customer_tier, o.product_id, o.amount, o.timestamp,
       greatest(o.record_ts, c.record_ts) AS record_ts
FROM o JOIN c ON o.customer_id = c.customer_id
 AND c.record_ts BETWEEN o.record_ts - INTERVAL 10 SECOND AND o.record_ts + INTERVAL 10 SECOND
"""

WINDOW_JOIN_LEFT_SQL = _RECORDS_SQL + """
SELECT o.order_id, o.customer_id, coalesce(c.tier, 'Unknown') AS customer_tier, o.product_id,
       o.amount, o.timestamp, coalesce(greatest(o.record_ts, c.record_ts), o.record_ts) AS record_ts
FROM o LEFT JOIN c ON o.customer_id = c.customer_id
 AND c.record_ts BETWEEN o.record_ts - INTERVAL 10 SECOND AND o.record_ts + INTERVAL 10 SECOND
"""

WINDOW_JOIN_FULL_SQL = _RECORDS_SQL + """
SELECT coalesce(o.customer_id, c.customer_id) AS key,
       CASE WHEN o.seq IS NULL THEN NULL ELSE struct_pack(order_id := o.order_id,
            customer_id := o.customer_id, product_id := o.product_id, amount := o.amount,
            timestamp := o.timestamp) END AS "order",
       CASE WHEN c.seq IS NULL THEN NULL ELSE struct_pack(customer_id := c.customer_id,
            tier := c.tier, timestamp := c.timestamp) END AS customer,
       CASE WHEN o.seq IS NULL THEN c.record_ts WHEN c.seq IS NULL THEN o.record_ts
            ELSE greatest(o.record_ts, c.record_ts) END AS record_ts
FROM o FULL JOIN c ON o.customer_id = c.customer_id
 AND c.record_ts BETWEEN o.record_ts - INTERVAL 10 SECOND AND o.record_ts + INTERVAL 10 SECOND
"""


def outer_match_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the full outer window join by match kind."""
    orders, changes = placed_orders(spark, data_dir), tier_updates(spark, data_dir)
    rows = window_join(orders, changes, "customer_id", window=DEFAULT_WINDOW, how="full",
                       joiner=lambda o, c: [match_kind(o, c).alias("kind")])
    return rows.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))


OUTER_MATCH_KIND_COUNTS_SQL = _RECORDS_SQL + """
SELECT CASE WHEN o.seq IS NOT NULL AND c.seq IS NOT NULL THEN 'BOTH'
            WHEN o.seq IS NOT NULL THEN 'ORDER_ONLY' ELSE 'CUSTOMER_ONLY' END AS kind,
       count(*) AS rows
FROM o FULL JOIN c ON o.customer_id = c.customer_id
 AND c.record_ts BETWEEN o.record_ts - INTERVAL 10 SECOND AND o.record_ts + INTERVAL 10 SECOND
GROUP BY 1
"""


def enriched_orders(spark: SparkSession, data_dir: str, how: str = "left",
                    time: str = "record_ts", with_seq: bool = False) -> DataFrame:
    """Each order with the tier its customer held at the order's ``time`` (as-of)."""
    orders, changes = placed_orders(spark, data_dir), tier_updates(spark, data_dir)
    joiner = _with_seq if with_seq else customer_order
    out = table_join(orders, changes, "customer_id", how=how, lookup="as_of", time=time,
                     joiner=joiner, result_source="record_ts", tasks=tasks_for(orders, changes))
    cols = ENRICHED_COLUMNS + (["seq"] if with_seq else [])
    return out.select(*cols)


def asof_tier_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with the tier held at their record time; orders before any change dropped."""
    return enriched_orders(spark, data_dir, how="inner")


def asof_tier_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the tier held at its record time, or ``Unknown``."""
    return enriched_orders(spark, data_dir, how="left")


def asof_tier_join_by_payload_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the tier held at its own payload time, or ``Unknown``."""
    return enriched_orders(spark, data_dir, how="left", time="timestamp")


# As-of lookup in SQL: the last change at or before each order in (time, seq) order.
_ASOF_SQL = _RECORDS_SQL + """,
u AS (
  SELECT customer_id, {t} AS t, 0 AS side, seq AS cseq, tier, NULL::BIGINT AS oseq
  FROM c
  UNION ALL
  SELECT customer_id, {t}, 1, NULL, NULL, seq FROM o),
m AS (
  SELECT oseq, last_value(tier IGNORE NULLS) OVER (PARTITION BY customer_id
         ORDER BY t, side, cseq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tier, side
  FROM u)
"""

ASOF_TIER_JOIN_LEFT_SQL = _ASOF_SQL.format(t="record_ts") + """
SELECT o.order_id, o.customer_id, coalesce(m.tier, 'Unknown') AS customer_tier, o.product_id,
       o.amount, o.timestamp, o.record_ts
FROM o JOIN m ON m.side = 1 AND m.oseq = o.seq
"""

ASOF_TIER_JOIN_INNER_SQL = _ASOF_SQL.format(t="record_ts") + """
SELECT o.order_id, o.customer_id, m.tier AS customer_tier, o.product_id, o.amount,
       o.timestamp, o.record_ts
FROM o JOIN m ON m.side = 1 AND m.oseq = o.seq WHERE m.tier IS NOT NULL
"""

ASOF_TIER_JOIN_BY_PAYLOAD_TIME_SQL = _ASOF_SQL.format(t="timestamp") + """
SELECT o.order_id, o.customer_id, coalesce(m.tier, 'Unknown') AS customer_tier, o.product_id,
       o.amount, o.timestamp, o.record_ts
FROM o JOIN m ON m.side = 1 AND m.oseq = o.seq
"""


def current_tier_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its customer's last-arrived tier overall, or ``Unknown``."""
    orders, changes = placed_orders(spark, data_dir), tier_updates(spark, data_dir)
    out = table_join(orders, changes, "customer_id", how="left", lookup="current",
                     joiner=customer_order)
    return out.select(*ENRICHED_COLUMNS)


_LATEST_SQL = """
latest AS (SELECT customer_id, arg_max(tier, seq) AS tier FROM c GROUP BY customer_id)
"""

CURRENT_TIER_JOIN_LEFT_SQL = _RECORDS_SQL + "," + _LATEST_SQL + """
SELECT o.order_id, o.customer_id, coalesce(latest.tier, 'Unknown') AS customer_tier,
       o.product_id, o.amount, o.timestamp, o.record_ts
FROM o LEFT JOIN latest ON o.customer_id = latest.customer_id
"""


def window_join_custom_joiner(spark: SparkSession, data_dir: str,
                              window: str = DEFAULT_WINDOW) -> DataFrame:
    """Window left join shaped by a caller's joiner: order id, nearby tier and the
    distance of the change from the order in milliseconds."""
    orders, changes = placed_orders(spark, data_dir), tier_updates(spark, data_dir)

    def nearby(order: Column, change: Column) -> list[Column]:
        gap = (micros(change.getField("record_ts")) - micros(order.getField("record_ts")))
        return [order.getField("order_id").alias("order_id"),
                change.getField("tier").alias("tier"),
                (gap / F.lit(1000)).cast("bigint").alias("gap_ms")]

    out = window_join(orders, changes, "customer_id", window=window, how="left", joiner=nearby)
    return out.select("order_id", "tier", "gap_ms")


WINDOW_JOIN_CUSTOM_JOINER_SQL = _RECORDS_SQL + """
SELECT o.order_id, c.tier, (epoch_ms(c.record_ts) - epoch_ms(o.record_ts)) AS gap_ms
FROM o LEFT JOIN c ON o.customer_id = c.customer_id
 AND c.record_ts BETWEEN o.record_ts - INTERVAL 10 SECOND AND o.record_ts + INTERVAL 10 SECOND
"""


def join_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable audit line per window left join result."""
    rows = window_join_left(spark, data_dir)
    sec = epoch_second(F.col("timestamp"))
    return rows.select(sec.alias("epoch_second"), "customer_id", "order_id", "customer_tier",
                       join_trace_line(sec, F.col("customer_id"), F.col("order_id"),
                                       F.col("customer_tier")).alias("line"))


JOIN_TRACE_SQL = _RECORDS_SQL + """,
j AS (
  SELECT o.order_id, o.customer_id, coalesce(c.tier, 'Unknown') AS customer_tier,
         CAST(floor(epoch_us(o.timestamp) / 1000000) AS BIGINT) AS epoch_second
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id
   AND c.record_ts BETWEEN o.record_ts - INTERVAL 10 SECOND AND o.record_ts + INTERVAL 10 SECOND)
SELECT epoch_second, customer_id, order_id, customer_tier,
       '[consumer join][' || epoch_second || '] customerId: ' || customer_id || ', orderId: '
       || order_id || ', tier: ' || customer_tier AS line
FROM j
"""


def rekey_orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders keyed by customer id, ready to meet that customer's tier changes."""
    orders = placed_orders(spark, data_dir)
    return orders.select(F.col("customer_id").alias("key"), *orders.columns)


REKEY_ORDERS_BY_CUSTOMER_SQL = "SELECT customer_id AS key, * FROM placed_orders"


def encode_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched orders as JSON log records keyed by order id."""
    rows = asof_tier_join_left(spark, data_dir)
    return rows.select(F.col("order_id").alias("key"),
                       encode_value(CUSTOMER_ORDER_RECORD).alias("value"), "record_ts")


def encode_outer_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join results as nested JSON pairs keyed by customer id."""
    rows = window_join_full(spark, data_dir)
    return rows.select("key", encode_pair(ORDER_RECORD, "order", TIER_RECORD, "customer")
                       .alias("value"), "record_ts")


def tier_asof_vs_current_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose tier at order time differs from the customer's current tier."""
    at_order = enriched_orders(spark, data_dir, with_seq=True)
    latest = latest_by_key(tier_updates(spark, data_dir), "customer_id").select(
        F.col("customer_id").alias("__cid"), F.col("tier").alias("__now"))
    joined = at_order.join(latest, at_order["customer_id"] == latest["__cid"], "left")
    now = F.coalesce(F.col("__now"), F.lit(UNKNOWN_TIER))
    return (joined.where(F.col("customer_tier") != now)
            .select("seq", "order_id", "customer_id",
                    F.col("customer_tier").alias("tier_at_order"), now.alias("tier_now")))


TIER_ASOF_VS_CURRENT_MISMATCH_SQL = _ASOF_SQL.format(t="record_ts") + "," + _LATEST_SQL + """
SELECT o.seq, o.order_id, o.customer_id, coalesce(m.tier, 'Unknown') AS tier_at_order,
       coalesce(latest.tier, 'Unknown') AS tier_now
FROM o JOIN m ON m.side = 1 AND m.oseq = o.seq
LEFT JOIN latest ON o.customer_id = latest.customer_id
WHERE coalesce(m.tier, 'Unknown') <> coalesce(latest.tier, 'Unknown')
"""

# Unicode white space stripped before comparing ids loosely (U+00A0 included).
_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def loose_id(c: Column) -> Column:
    """An id with surrounding Unicode white space removed, upper-cased."""
    return F.upper(F.regexp_replace(c, rf"^{_SPACE}+|{_SPACE}+$", ""))


def unknown_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer id matches no known customer, flagging near misses that
    would match after trimming white space and upper-casing."""
    orders = placed_orders(spark, data_dir)
    known = (tier_updates(spark, data_dir).select("customer_id")
             .unionByName(customer_roster(spark, data_dir).select("customer_id"))
             .distinct())
    unknown = (orders.join(known, "customer_id", "left_anti")
               .dropDuplicates(["seq"]).select("seq", "order_id", "customer_id"))
    loose = known.select(loose_id(F.col("customer_id")).alias("__loose")).distinct()
    flagged = unknown.join(loose, loose_id(F.col("customer_id")) == F.col("__loose"), "left")
    return flagged.select("seq", "order_id", "customer_id",
                          F.col("__loose").isNotNull().alias("near_match"))


def order_fanout_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders match 0, 1, 2, ... tier changes in the 10 s window join.

    Counts come from a time-range window per customer and time bucket, so the pairs
    themselves are never built."""
    orders, changes = placed_orders(spark, data_dir), tier_updates(spark, data_dir)
    counts = window_match_counts(orders, changes, "customer_id", {"matches": DEFAULT_WINDOW})
    return counts.groupBy("matches").agg(F.count(F.lit(1)).alias("orders"))


ORDER_FANOUT_DISTRIBUTION_SQL = _RECORDS_SQL + """,
m AS (
  SELECT o.seq, count(c.seq) AS matches
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id
   AND c.record_ts BETWEEN o.record_ts - INTERVAL 10 SECOND AND o.record_ts + INTERVAL 10 SECOND
  GROUP BY o.seq)
SELECT matches, count(*) AS orders FROM m GROUP BY matches
"""

SENSITIVITY_WINDOWS = (1, 10, 60, 600, 3600)


def window_match_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and unmatched orders of the window join for windows of 1 s to 1 h.

    Each order's match count for every window comes from time-range windows in one
    pass; pairs are counted, never built, so a wide window over a busy customer costs
    no more than a narrow one.
    """
    orders, changes = placed_orders(spark, data_dir), tier_updates(spark, data_dir)
    counts = window_match_counts(orders, changes, "customer_id",
                                 {f"m{w}": w for w in SENSITIVITY_WINDOWS})
    totals = counts.agg(
        *[F.coalesce(F.sum(f"m{w}"), F.lit(0)).cast("bigint").alias(f"p{w}")
          for w in SENSITIVITY_WINDOWS],
        *[F.sum((F.col(f"m{w}") == 0).cast("bigint")).alias(f"u{w}") for w in SENSITIVITY_WINDOWS])
    stack = ", ".join(f"{w}L, p{w}, u{w}" for w in SENSITIVITY_WINDOWS)
    return totals.selectExpr(
        f"stack({len(SENSITIVITY_WINDOWS)}, {stack}) AS (window_seconds, pairs, unmatched_orders)")


WINDOW_MATCH_SENSITIVITY_SQL = _RECORDS_SQL + """,
w(window_seconds) AS (VALUES (1), (10), (60), (600), (3600)),
p AS (
  SELECT w.window_seconds, o.seq, count(c.seq) AS n
  FROM w CROSS JOIN o LEFT JOIN c ON o.customer_id = c.customer_id
   AND abs(epoch_us(c.record_ts) - epoch_us(o.record_ts)) <= w.window_seconds::BIGINT * 1000000
  GROUP BY w.window_seconds, o.seq)
SELECT CAST(window_seconds AS BIGINT) AS window_seconds, sum(n)::BIGINT AS pairs,
       count(*) FILTER (WHERE n = 0) AS unmatched_orders
FROM p GROUP BY window_seconds
"""


def unmatched_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier changes that no order of the same customer came within 10 s of."""
    orders, changes = placed_orders(spark, data_dir), tier_updates(spark, data_dir)
    lonely = window_anti_join(changes, orders, "customer_id", window=DEFAULT_WINDOW)
    return lonely.select("seq", "customer_id", "tier", "record_ts")


UNMATCHED_TIER_CHANGES_SQL = _RECORDS_SQL + """
SELECT c.seq, c.customer_id, c.tier, c.record_ts FROM c
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.customer_id = c.customer_id
  AND c.record_ts BETWEEN o.record_ts - INTERVAL 10 SECOND AND o.record_ts + INTERVAL 10 SECOND)
"""


def deferred_nonmatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window left join as a run without a final flush has emitted it: unmatched
    orders whose window is still open are held back."""
    orders, changes = placed_orders(spark, data_dir), tier_updates(spark, data_dir)
    out = window_join(orders, changes, "customer_id", window=DEFAULT_WINDOW, how="left",
                      grace="0 seconds", flush=False, joiner=customer_order)
    return out.select(*ENRICHED_COLUMNS)


DEFERRED_NONMATCHES_SQL = _RECORDS_SQL + """,
h AS (SELECT max(t) AS horizon FROM (SELECT record_ts AS t FROM o UNION ALL
                                     SELECT record_ts FROM c))
SELECT o.order_id, o.customer_id, coalesce(c.tier, 'Unknown') AS customer_tier, o.product_id,
       o.amount, o.timestamp, coalesce(greatest(o.record_ts, c.record_ts), o.record_ts) AS record_ts
FROM o LEFT JOIN c ON o.customer_id = c.customer_id
 AND c.record_ts BETWEEN o.record_ts - INTERVAL 10 SECOND AND o.record_ts + INTERVAL 10 SECOND
CROSS JOIN h
WHERE c.seq IS NOT NULL OR o.record_ts + INTERVAL 10 SECOND < h.horizon
"""


def result_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the record-time gap between consecutive enriched-order results."""
    # The join gives one result for each order record, so the orders alone tell the gaps.
    rows = placed_orders(spark, data_dir).select("customer_id", "order_id", "seq", "record_ts").distinct()
    rows = with_neighbor(rows, "customer_id", ["record_ts"], time="record_ts", order="seq")
    gap = ((micros("record_ts") - micros("prev_record_ts")) / F.lit(1000)).cast("bigint")
    return rows.select("customer_id", "order_id", "seq", "record_ts", gap.alias("gap_ms"))


RESULT_GAPS_SQL = """
WITH o AS (SELECT DISTINCT * FROM placed_orders)
SELECT customer_id, order_id, seq, record_ts,
       epoch_ms(record_ts) - epoch_ms(lag(record_ts) OVER (PARTITION BY customer_id
                                                           ORDER BY record_ts, seq)) AS gap_ms
FROM o
"""


def upsert_enriched_orders(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge enriched orders into ``table`` by order id: the latest version (greatest seq) wins.

    Without ``table``, a new one is started.
    """
    from tidejoin.operators.tables import upsert_into
    rows = enriched_orders(spark, data_dir, with_seq=True)
    rows = rows.repartition(tasks_for(placed_orders(spark, data_dir)), "order_id")
    return upsert_into(spark, table or scratch_root(spark, "enriched-orders"), rows, "order_id", order="seq")


UPSERT_ENRICHED_ORDERS_SQL = _ASOF_SQL.format(t="record_ts") + """,
e AS (SELECT o.order_id, o.customer_id, coalesce(m.tier, 'Unknown') AS customer_tier,
             o.product_id, o.amount, o.timestamp, o.record_ts, o.seq
      FROM o JOIN m ON m.side = 1 AND m.oseq = o.seq)
SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
"""


def tier_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order count and amount per tier held at order time, each order id once
    in its latest version."""
    from tidejoin.operators.tables import merge_latest
    rows = enriched_orders(spark, data_dir, with_seq=True)
    rows = merge_latest(None, rows.repartition(tasks_for(placed_orders(spark, data_dir)), "order_id"),
                        "order_id", order="seq")
    return (rows.groupBy(utc_day("record_ts").alias("day"), "customer_tier")
            .agg(F.count("order_id").alias("orders"), F.sum("amount").alias("amount")))


def approx_amount_quantiles_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate order-amount quantiles (0.5, 0.9, 0.99) per tier held at order time."""
    from tidejoin.operators.profiles import grouped_quantiles
    rows = asof_tier_join_left(spark, data_dir)
    return grouped_quantiles(rows, "customer_tier", "amount", (0.5, 0.9, 0.99),
                             accuracy=10_000).select("customer_tier", "q", "value")
