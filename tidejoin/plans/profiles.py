"""Key profiles of the order stream, to plan for skew before a join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.operators.common import utc_hour
from tidejoin.operators.profiles import heavy_hitters, top_k
from tidejoin.plans.inputs import placed_orders


def approx_distinct_customers_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per hour of record time (HyperLogLog++,
    relative standard deviation 1%)."""
    orders = placed_orders(spark, data_dir)
    return (orders.groupBy(utc_hour("record_ts").alias("hour"))
            .agg(F.approx_count_distinct("customer_id", 0.01).alias("customers")))


def approx_heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least 1% of all order records, with their counts."""
    orders = placed_orders(spark, data_dir).dropDuplicates(["seq"])
    return heavy_hitters(orders, "customer_id", 0.01).select(
        "customer_id", F.col("n").alias("est_orders"))


APPROX_HEAVY_HITTER_CUSTOMERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM placed_orders),
c AS (SELECT customer_id, count(*) AS n FROM o GROUP BY customer_id)
SELECT customer_id, n AS est_orders FROM c WHERE n >= 0.01 * (SELECT count(*) FROM o)
"""


def hot_customer_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most order records, with their share."""
    orders = placed_orders(spark, data_dir).dropDuplicates(["seq"])
    return top_k(orders, "customer_id", k).select("rank", "customer_id", "orders", "share")


HOT_CUSTOMER_TOP_K_SQL = """
WITH o AS (SELECT DISTINCT * FROM placed_orders),
c AS (SELECT customer_id, count(*) AS orders FROM o GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_id) AS INTEGER) AS rank,
       customer_id, orders, orders / (SELECT count(*) FROM o) AS share
FROM c ORDER BY orders DESC, customer_id LIMIT 10
"""
