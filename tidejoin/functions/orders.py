"""Shaping joined order and tier-change rows.

The join operators hand a joiner two struct columns, the order side and the change
side, either of which may be null. A joiner returns the output columns. These are the
joiners the order jobs use, plus the small scalar steps around them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier given to an order that found no tier change.
UNKNOWN_TIER = "Unknown"

ORDER_FIELDS = ("order_id", "customer_id", "product_id", "amount", "timestamp")
CUSTOMER_FIELDS = ("customer_id", "tier", "timestamp")
CUSTOMER_ORDER_COLUMNS = ("order_id", "customer_id", "customer_tier", "product_id", "amount",
                          "timestamp", "record_ts")


def fill_unmatched(tier: Column) -> Column:
    """The tier, or ``Unknown`` when there is no tier change."""
    return F.coalesce(tier, F.lit(UNKNOWN_TIER))


def customer_order(order: Column, change: Column, fill: bool = True) -> list[Column]:
    """Flatten a pair into an enriched order: the tier from the change, all else from
    the order (its payload time included)."""
    tier = change.getField("tier")
    return [
        order.getField("order_id").alias("order_id"),
        order.getField("customer_id").alias("customer_id"),
        (fill_unmatched(tier) if fill else tier).alias("customer_tier"),
        order.getField("product_id").alias("product_id"),
        order.getField("amount").alias("amount"),
        order.getField("timestamp").alias("timestamp"),
    ]


def pair(order: Column, change: Column) -> list[Column]:
    """Keep both sides as nested records; an absent side stays null (not a struct of
    nulls). The key is the order's customer id, else the change's."""
    o = F.when(order.isNotNull(), F.struct(*[order.getField(c).alias(c) for c in ORDER_FIELDS]))
    c = F.when(change.isNotNull(),
               F.struct(*[change.getField(x).alias(x) for x in CUSTOMER_FIELDS]))
    return [coalesce_sides(order, change, "customer_id").alias("key"),
            o.alias("order"), c.alias("customer")]


def match_kind(order: Column, change: Column) -> Column:
    """``BOTH``, ``ORDER_ONLY`` or ``CUSTOMER_ONLY`` by which sides are present."""
    return (F.when(order.isNotNull() & change.isNotNull(), "BOTH")
            .when(order.isNotNull(), "ORDER_ONLY")
            .when(change.isNotNull(), "CUSTOMER_ONLY"))


def coalesce_sides(order: Column, change: Column, field: str) -> Column:
    """A field of the order if present, else of the change."""
    return F.coalesce(order.getField(field), change.getField(field))


def epoch_second(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down (also before 1970)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def join_trace_line(epoch_sec: Column, customer_id: Column, order_id: Column,
                    tier: Column) -> Column:
    """A readable audit line for one join result."""
    return F.concat(F.lit("[consumer join]["), epoch_sec.cast("string"),
                    F.lit("] customerId: "), customer_id, F.lit(", orderId: "), order_id,
                    F.lit(", tier: "), tier)


def rotate_tier(tier: Column) -> Column:
    """One step of the tier cycle: BRONZE to SILVER, SILVER to GOLD, anything else
    (GOLD, other words, other case, padded or empty text) to BRONZE."""
    return (F.when(tier == "BRONZE", "SILVER")
            .when(tier == "SILVER", "GOLD")
            .otherwise("BRONZE"))
