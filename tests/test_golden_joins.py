"""Hand-made orders and tier changes with known join results.

``t`` is seconds after 2024-01-01 00:00 UTC and serves as record and payload time.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import utc
from tidejoin.functions.orders import customer_order, match_kind, pair
from tidejoin.operators import latest_by_key, table_join, window_join

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
CHANGE_DDL = "seq long, customer_id string, tier string, record_ts timestamp"
ORDER_DDL = ("order_id string, customer_id string, product_id string, amount double, "
             "record_ts timestamp, seq long")


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


CHANGES = [(1, "CUST001", "GOLD", 1), (2, "CUST002", "SILVER", 1), (3, "CUST001", "BRONZE", 6),
           (4, "CUST002", "GOLD", 16), (5, "CUST001", "BRONZE", 46)]
ORDERS = [("ORD000001", "CUST001", "PROD001", 10.0, 0, 1),
          ("ORD000002", "CUST003", "PROD002", 20.5, 2, 2),
          ("ORD000003", "CUST001", "PROD003", 99.99, 6, 3),
          ("ORD000004", "CUST002", "PROD001", 250.0, 11, 4),
          ("ORD000005", "CUST002", "PROD002", 499.0, 26, 5),
          ("ORD000006", "CUST002", "PROD003", 42.0, 26.001, 6)]


def frames(spark, orders=ORDERS, changes=CHANGES):
    c = spark.createDataFrame([(s, k, t, at(x)) for s, k, t, x in changes], CHANGE_DDL)
    o = spark.createDataFrame([(a, b, p, m, at(x), s) for a, b, p, m, x, s in orders], ORDER_DDL)
    return (o.withColumn("timestamp", F.col("record_ts")),
            c.withColumn("timestamp", F.col("record_ts")))


def pairs(df):
    return sorted((r["order_id"], r["customer_tier"]) for r in df.collect())


@pytest.fixture(scope="module")
def golden(spark):
    return frames(spark)


def test_window_inner_pairs_every_change_within_ten_seconds(golden):
    o, c = golden
    out = window_join(o, c, "customer_id", how="inner", joiner=customer_order)
    assert pairs(out) == [("ORD000001", "BRONZE"), ("ORD000001", "GOLD"),
                          ("ORD000003", "BRONZE"), ("ORD000003", "GOLD"),
                          ("ORD000004", "GOLD"), ("ORD000004", "SILVER"),
                          ("ORD000005", "GOLD")]


def test_window_left_adds_unknown_for_unmatched_orders(golden):
    o, c = golden
    out = window_join(o, c, "customer_id", how="left", joiner=customer_order)
    got = pairs(out)
    assert len(got) == 9
    assert ("ORD000002", "Unknown") in got and ("ORD000006", "Unknown") in got


def test_window_full_counts_by_kind(golden):
    o, c = golden
    out = window_join(o, c, "customer_id", how="full",
                      joiner=lambda a, b: pair(a, b) + [match_kind(a, b).alias("kind")])
    kinds = {r["kind"]: r["count"] for r in out.groupBy("kind").count().collect()}
    assert kinds == {"BOTH": 7, "ORDER_ONLY": 2, "CUSTOMER_ONLY": 1}
    lonely = out.where("kind = 'CUSTOMER_ONLY'").first()
    assert lonely["order"] is None and lonely["customer"]["tier"] == "BRONZE"
    assert lonely["key"] == "CUST001"


def test_result_time_is_the_later_of_the_pair(golden):
    o, c = golden
    out = window_join(o, c, "customer_id", how="inner", joiner=customer_order)
    row = out.where("order_id = 'ORD000001' AND customer_tier = 'BRONZE'").first()
    assert utc(row["record_ts"]) == at(6) and utc(row["timestamp"]) == at(0)


@pytest.mark.parametrize("bucket", ["1 hour", "5 seconds", None])
def test_asof_left_and_inner(golden, bucket):
    o, c = golden
    left = table_join(o, c, "customer_id", how="left", joiner=customer_order, bucket=bucket)
    assert pairs(left) == [("ORD000001", "Unknown"), ("ORD000002", "Unknown"),
                           ("ORD000003", "BRONZE"), ("ORD000004", "SILVER"),
                           ("ORD000005", "GOLD"), ("ORD000006", "GOLD")]
    inner = table_join(o, c, "customer_id", how="inner", joiner=customer_order, bucket=bucket)
    assert [p[0] for p in pairs(inner)] == ["ORD000003", "ORD000004", "ORD000005", "ORD000006"]


def test_latest_by_key_follows_arrival_not_time(spark):
    o, c = frames(spark, changes=CHANGES + [(6, "CUST002", "BRONZE", 3)])
    got = {r["customer_id"]: (r["seq"], r["tier"]) for r in latest_by_key(c, "customer_id").collect()}
    assert got == {"CUST001": (5, "BRONZE"), "CUST002": (6, "BRONZE")}


def test_upper_window_end_is_inclusive(spark):
    extra = [("ORD000007", "CUST001", "PROD001", 1.0, 36, 7),
             ("ORD000008", "CUST001", "PROD001", 1.0, 35.999, 8)]
    o, c = frames(spark, orders=extra)
    out = window_join(o, c, "customer_id", how="inner", joiner=customer_order)
    assert pairs(out) == [("ORD000007", "BRONZE")]


def test_copies_count_once_and_retries_again(spark):
    o, c = frames(spark)
    copies = o.unionByName(o.where("seq = 1"))
    retry = o.where("seq = 1").withColumn("seq", F.lit(99).cast("long"))
    out = window_join(copies.unionByName(retry), c.unionByName(c.where("seq = 1")),
                      "customer_id", how="inner", joiner=customer_order)
    assert pairs(out).count(("ORD000001", "GOLD")) == 2
    asof = table_join(copies, c, "customer_id", how="left", joiner=customer_order)
    assert asof.count() == 6


def test_current_lookup_ignores_time(golden):
    o, c = golden
    out = table_join(o, c, "customer_id", how="left", lookup="current", joiner=customer_order)
    assert pairs(out) == [("ORD000001", "BRONZE"), ("ORD000002", "Unknown"),
                          ("ORD000003", "BRONZE"), ("ORD000004", "GOLD"),
                          ("ORD000005", "GOLD"), ("ORD000006", "GOLD")]


def test_null_keys_never_match(spark):
    o, c = frames(spark, orders=[("ORDX", None, "P", 1.0, 1, 1)],
                  changes=[(1, None, "GOLD", 1)])
    assert pairs(window_join(o, c, "customer_id", how="left", joiner=customer_order)) == [
        ("ORDX", "Unknown")]
    assert pairs(table_join(o, c, "customer_id", how="left", joiner=customer_order)) == [
        ("ORDX", "Unknown")]


def test_deferred_nonmatches_hold_open_windows(golden):
    o, c = golden
    out = window_join(o, c, "customer_id", how="left", flush=False, joiner=customer_order)
    got = pairs(out)
    # The horizon is 46 s: ORD000002 (2 s) has closed, ORD000006 (26.001 s) too.
    assert ("ORD000002", "Unknown") in got and len(got) == 9
    late = window_join(o.where("seq <> 2"), c.where("seq < 5"), "customer_id", how="left",
                       flush=False, joiner=customer_order)
    # Horizon 26.001 s: ORD000006 still waits for its window to close.
    assert ("ORD000006", "Unknown") not in pairs(late)
