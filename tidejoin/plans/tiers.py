"""Customer tier tables folded from the tier-change table, and how tiers move."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.functions.orders import rotate_tier
from tidejoin.operators.joins import latest_by_key
from tidejoin.operators.profiles import stationary_mix, transitions
from tidejoin.operators.tables import history_intervals, merge_into_roster_table, snapshot_at
from tidejoin.plans.inputs import customer_roster, placed_orders, tier_updates
from tidejoin.session import scratch_root

SNAPSHOT_AT = dt.datetime(2024, 3, 7, 12, 0, 0, tzinfo=dt.timezone.utc)
ROTATE_AT = dt.datetime(2024, 3, 11, 0, 0, 0, tzinfo=dt.timezone.utc)


def latest_tier_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per customer: the last-arrived change wins, whatever its time."""
    return latest_by_key(tier_updates(spark, data_dir), "customer_id", "seq").select(
        "customer_id", "tier", "timestamp", "record_ts", "seq")


LATEST_TIER_BY_CUSTOMER_SQL = """
SELECT customer_id, arg_max(tier, seq) AS tier, arg_max(timestamp, seq) AS timestamp,
       arg_max(record_ts, seq) AS record_ts, max(seq) AS seq
FROM tier_updates GROUP BY customer_id
"""


def tier_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A versioned tier table: the record-time interval each change was in force."""
    return history_intervals(tier_updates(spark, data_dir))


TIER_HISTORY_INTERVALS_SQL = """
WITH c AS (SELECT DISTINCT * FROM tier_updates)
SELECT customer_id, seq, tier, record_ts AS valid_from,
       lead(record_ts) OVER (PARTITION BY customer_id ORDER BY record_ts, seq) AS valid_to
FROM c
"""


def tier_snapshot_at_time(spark: SparkSession, data_dir: str,
                          at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Every customer's tier as of a moment of record time."""
    return snapshot_at(tier_updates(spark, data_dir), F.lit(at)).select(
        "customer_id", "tier", "record_ts", "seq")


TIER_SNAPSHOT_AT_TIME_SQL = """
SELECT customer_id, arg_max(tier, (record_ts, seq)) AS tier,
       arg_max(record_ts, (record_ts, seq)) AS record_ts, arg_max(seq, (record_ts, seq)) AS seq
FROM tier_updates WHERE record_ts <= TIMESTAMPTZ '2024-03-07 12:00:00+00'
GROUP BY customer_id
"""


def merge_tier_changes_into_roster(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge each customer's last-arrived change into the customer table.

    Without ``table``, a new one is started from the roster.
    """
    return merge_into_roster_table(spark, table or scratch_root(spark, "customers"), tier_updates(spark, data_dir),
                                   roster=customer_roster(spark, data_dir))


MERGE_TIER_CHANGES_INTO_ROSTER_SQL = """
WITH l AS (SELECT customer_id, arg_max(tier, seq) AS tier, arg_max(timestamp, seq) AS ts
           FROM tier_updates GROUP BY customer_id)
SELECT coalesce(l.customer_id, r.customer_id) AS customer_id,
       CASE WHEN l.customer_id IS NOT NULL THEN l.tier ELSE r.tier END AS tier,
       CASE WHEN l.customer_id IS NOT NULL THEN l.ts ELSE r.timestamp END AS timestamp,
       CASE WHEN l.customer_id IS NOT NULL THEN 'change' ELSE 'roster' END AS source
FROM customer_roster r FULL JOIN l ON r.customer_id = l.customer_id
"""


def rotate_tier_feed(spark: SparkSession, data_dir: str, at: dt.datetime = ROTATE_AT) -> DataFrame:
    """One tier change per roster customer: its tier rotated one step, stamped ``at``."""
    roster = customer_roster(spark, data_dir)
    return roster.select("customer_id", rotate_tier(F.col("tier")).alias("tier"),
                         F.lit(at).cast("timestamp").alias("timestamp"))


ROTATE_TIER_FEED_SQL = """
SELECT customer_id,
       CASE tier WHEN 'BRONZE' THEN 'SILVER' WHEN 'SILVER' THEN 'GOLD' ELSE 'BRONZE' END AS tier,
       TIMESTAMPTZ '2024-03-11 00:00:00+00' AS timestamp
FROM customer_roster
"""


def tier_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers move between tiers from one change to the next."""
    return transitions(tier_updates(spark, data_dir)).select(
        "from_tier", "to_tier", "transitions", "share")


TIER_TRANSITION_MATRIX_SQL = """
WITH c AS (SELECT DISTINCT * FROM tier_updates),
m AS (SELECT lag(tier) OVER (PARTITION BY customer_id ORDER BY record_ts, seq) AS from_tier,
             tier AS to_tier,
             row_number() OVER (PARTITION BY customer_id ORDER BY record_ts, seq) AS rn
      FROM c),
t AS (SELECT from_tier, to_tier, count(*) AS transitions FROM m WHERE rn > 1
      GROUP BY from_tier, to_tier)
SELECT from_tier, to_tier, transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_tier) AS share
FROM t
"""


def tier_mix_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run share of customers per tier under the observed transitions."""
    return stationary_mix(tier_transition_matrix(spark, data_dir))


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: order and change counts, amount, first and last activity, tier."""
    orders = placed_orders(spark, data_dir).dropDuplicates(["seq"])
    changes = tier_updates(spark, data_dir).dropDuplicates(["seq"])
    per_order = (orders.groupBy("customer_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.max_by("amount", "seq").alias("amount"),
                      F.min("record_ts").alias("first"), F.max("record_ts").alias("last")))
    o = (per_order.groupBy("customer_id")
         .agg(F.sum("n").alias("order_records"), F.count(F.lit(1)).alias("orders"),
              F.sum("amount").alias("amount"), F.min("first").alias("o_first"),
              F.max("last").alias("o_last")))
    c = (changes.groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("tier_changes"), F.min("record_ts").alias("c_first"),
              F.max("record_ts").alias("c_last"), F.max_by("tier", "seq").alias("current_tier")))
    j = o.join(c, "customer_id", "full_outer")
    return j.select(
        "customer_id",
        F.coalesce("order_records", F.lit(0)).cast("bigint").alias("order_records"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "amount",
        F.coalesce("tier_changes", F.lit(0)).cast("bigint").alias("tier_changes"),
        F.least("o_first", "c_first").alias("first_seen"),
        F.greatest("o_last", "c_last").alias("last_seen"),
        "current_tier")


CUSTOMER_ACTIVITY_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM placed_orders), c AS (SELECT DISTINCT * FROM tier_updates),
po AS (SELECT customer_id, order_id, count(*) AS n, arg_max(amount, seq) AS amount,
              min(record_ts) AS f, max(record_ts) AS l FROM o GROUP BY customer_id, order_id),
a AS (SELECT customer_id, sum(n) AS order_records, count(*) AS orders, sum(amount) AS amount,
             min(f) AS o_first, max(l) AS o_last FROM po GROUP BY customer_id),
b AS (SELECT customer_id, count(*) AS tier_changes, min(record_ts) AS c_first,
             max(record_ts) AS c_last, arg_max(tier, seq) AS current_tier
      FROM c GROUP BY customer_id)
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
       coalesce(a.order_records, 0)::BIGINT AS order_records,
       coalesce(a.orders, 0)::BIGINT AS orders, a.amount,
       coalesce(b.tier_changes, 0)::BIGINT AS tier_changes,
       least(a.o_first, b.c_first) AS first_seen, greatest(a.o_last, b.c_last) AS last_seen,
       b.current_tier
FROM a FULL JOIN b ON a.customer_id = b.customer_id
"""
