"""Stream time, lateness and grace periods over the order stream (arrival = ``seq``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidejoin.operators.event_time import (anchored_windows as anchored, is_late, lateness_ms,
                                           with_stream_time)
from tidejoin.operators.profiles import grouped_quantiles
from tidejoin.plans.inputs import placed_orders
from tidejoin.session import scratch_root
from tidejoin.sources.tables import split_table

GRACE_CHOICES = (0, 60, 600, 3600, 28800)


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = with_stream_time(placed_orders(spark, data_dir))
    return tagged.dropDuplicates(["__chunk", "seq"])


def stream_time_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order record with the stream time at its arrival and its lateness."""
    return _tagged(spark, data_dir).select("seq", "order_id", "record_ts", "stream_time",
                                           lateness_ms().alias("lateness_ms"))


STREAM_TIME_TAGS_SQL = """
WITH o AS (SELECT DISTINCT * FROM placed_orders),
t AS (SELECT seq, order_id, record_ts,
             max(record_ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS stream_time FROM o)
SELECT seq, order_id, record_ts, stream_time,
       CAST(floor((epoch_us(stream_time) - epoch_us(record_ts)) / 1000) AS BIGINT) AS lateness_ms
FROM t
"""


def drop_late_records(spark: SparkSession, data_dir: str, window: str = "10 seconds",
                      grace: str = "0 seconds", folder: str | None = None) -> DataFrame:
    """Order records that are not late. Late ones are set aside in table ``late=true`` of ``folder``."""
    orders = placed_orders(spark, data_dir)
    tagged = _tagged(spark, data_dir).select(*orders.columns, is_late(window, grace).alias("late"))
    written = split_table(tagged, "late", folder or scratch_root(spark, "order-lateness"))
    return written.where(~F.col("late")).select(*orders.columns)


DROP_LATE_RECORDS_SQL = """
WITH o AS (SELECT DISTINCT * FROM placed_orders),
t AS (SELECT *, max(record_ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS stream_time FROM o)
SELECT order_id, customer_id, product_id, amount, timestamp, record_ts, partition, seq
FROM t WHERE stream_time <= record_ts + INTERVAL 10 SECOND
"""


def late_order_records(spark: SparkSession, data_dir: str, window: str = "10 seconds",
                       grace: str = "0 seconds") -> DataFrame:
    """The side table of :func:`drop_late_records`: order records that arrived after
    stream time had passed their window end plus grace, with the stream time then."""
    tagged = _tagged(spark, data_dir)
    late = tagged.where(is_late(window, grace))
    return late.select("order_id", "customer_id", "product_id", "amount", "timestamp",
                       "record_ts", "partition", "seq", "stream_time",
                       lateness_ms().alias("lateness_ms"))


LATE_ORDER_RECORDS_SQL = """
WITH o AS (SELECT DISTINCT * FROM placed_orders),
t AS (SELECT *, max(record_ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS stream_time FROM o)
SELECT order_id, customer_id, product_id, amount, timestamp, record_ts, partition, seq,
       stream_time,
       CAST(floor((epoch_us(stream_time) - epoch_us(record_ts)) / 1000) AS BIGINT) AS lateness_ms
FROM t WHERE stream_time > record_ts + INTERVAL 10 SECOND
"""


def late_drop_by_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many order records each grace period would drop (window 10 s)."""
    tagged = _tagged(spark, data_dir)
    counts = tagged.agg(*[F.sum(is_late("10 seconds", g).cast("bigint")).alias(f"g{g}")
                          for g in GRACE_CHOICES])
    stack = ", ".join(f"{g}L, g{g}" for g in GRACE_CHOICES)
    return counts.selectExpr(f"stack({len(GRACE_CHOICES)}, {stack}) AS (grace_seconds, late_records)")


LATE_DROP_BY_GRACE_SQL = """
WITH o AS (SELECT DISTINCT * FROM placed_orders),
t AS (SELECT record_ts, max(record_ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS st FROM o),
g(grace_seconds) AS (VALUES (0), (60), (600), (3600), (28800))
SELECT CAST(grace_seconds AS BIGINT) AS grace_seconds,
       count(*) FILTER (WHERE epoch_us(st) > epoch_us(record_ts) + (10 + grace_seconds)::BIGINT * 1000000)
         AS late_records
FROM g CROSS JOIN t GROUP BY grace_seconds
"""


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate lateness quantiles of the order stream plus its exact maximum."""
    lat = stream_time_tags(spark, data_dir)
    qs = grouped_quantiles(lat, None, "lateness_ms", (0.5, 0.9, 0.99, 0.999), accuracy=100_000)
    top = lat.agg(F.lit(1.0).alias("q"), F.max("lateness_ms").alias("value"))
    return qs.select("q", F.col("value").cast("bigint")).unionByName(top)


def anchored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's orders grouped into windows opened by a first order (size 10 s,
    grace 0 s); out-of-order orders join until grace ends, later ones are dropped."""
    return anchored(placed_orders(spark, data_dir), on="customer_id", size="10 seconds",
                    grace="0 seconds").select("customer_id", "seq", "record_ts",
                                              "window_start", "dropped")
