"""Laws that tie the queries together."""

from __future__ import annotations

import re
from collections import Counter
from functools import partial

import pytest

from conftest import data_dir
from tidejoin.plans import enrichment, event_time, tiers
from tidejoin.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def pairs(df):
    return Counter((r["order_id"], r["customer_tier"], r["record_ts"]) for r in df.collect())


def test_inner_within_left_within_full(spark, folder):
    inner = pairs(enrichment.window_join_inner(spark, folder))
    left = pairs(enrichment.window_join_left(spark, folder))
    assert not (inner - left)
    full = enrichment.window_join_full(spark, folder).where("`order` IS NOT NULL").collect()
    assert len(full) == sum(left.values())


def test_asof_left_has_one_row_per_order_record(spark, folder):
    n = read_table(spark, folder, "placed_orders").select("seq").distinct().count()
    assert enrichment.asof_tier_join_left(spark, folder).count() == n
    inner = pairs(enrichment.asof_tier_join_inner(spark, folder))
    left = pairs(enrichment.asof_tier_join_left(spark, folder))
    assert not (inner - left)


def test_fanout_sums_to_inner_rows(spark, folder):
    dist = enrichment.order_fanout_distribution(spark, folder).collect()
    inner = enrichment.window_join_inner(spark, folder).count()
    assert sum(r["matches"] * r["orders"] for r in dist) == inner


def test_wider_windows_never_lose_pairs(spark, folder):
    rows = sorted(enrichment.window_match_sensitivity(spark, folder).collect(),
                  key=lambda r: r["window_seconds"])
    assert [r["pairs"] for r in rows] == sorted(r["pairs"] for r in rows)
    assert [r["unmatched_orders"] for r in rows] == sorted(
        (r["unmatched_orders"] for r in rows), reverse=True)


def test_more_grace_never_drops_more(spark, folder):
    rows = sorted(event_time.late_drop_by_grace(spark, folder).collect(),
                  key=lambda r: r["grace_seconds"])
    assert [r["late_records"] for r in rows] == sorted(
        (r["late_records"] for r in rows), reverse=True)


def test_three_rotations_return_main_tiers(spark, folder):
    from pyspark.sql import functions as F
    from tidejoin.functions.orders import rotate_tier
    df = spark.createDataFrame([("BRONZE",), ("SILVER",), ("GOLD",)], "tier string")
    thrice = df.select(rotate_tier(rotate_tier(rotate_tier(F.col("tier")))).alias("t"))
    assert [r["t"] for r in thrice.collect()] == ["BRONZE", "SILVER", "GOLD"]


def test_history_intervals_reproduce_asof(spark, folder):
    hist = tiers.tier_history_intervals(spark, folder).collect()
    by_customer = {}
    for r in hist:
        by_customer.setdefault(r["customer_id"], []).append(r)
    orders = enrichment.enriched_orders(spark, folder, with_seq=True).collect()
    for o in orders[:2000]:
        tier = "Unknown"
        for r in by_customer.get(o["customer_id"], []):
            if r["valid_from"] <= o["record_ts"] and (r["valid_to"] is None
                                                     or o["record_ts"] < r["valid_to"]):
                tier = r["tier"]
        assert tier == o["customer_tier"], o


@pytest.mark.parametrize("query", [
    enrichment.tier_revenue_daily,
    enrichment.asof_tier_join_left,
    enrichment.asof_tier_join_by_payload_time,
    enrichment.approx_amount_quantiles_by_tier,
    enrichment.encode_customer_orders,
    partial(enrichment.enriched_orders, with_seq=True),
])
def test_as_of_join_holds_each_record_once_in_a_task(spark, query):
    # Copies go in the sorted window; an aggregate by whole records would keep a second set of them in memory.
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [" in plan and not re.search(r"Aggregate \[[^\]]*__l#", plan)


@pytest.mark.parametrize("query", [
    enrichment.asof_tier_join_left,
    partial(enrichment.enriched_orders, with_seq=True),
    enrichment.approx_amount_quantiles_by_tier,
    enrichment.asof_tier_join_by_payload_time,
    enrichment.encode_customer_orders,
])
def test_as_of_join_takes_more_tasks_for_more_records(spark, monkeypatch, query):
    monkeypatch.setattr("tidejoin.operators.common.ROWS_PER_TASK", 20)
    records = sum(read_table(spark, data_dir("sf0.001"), t).count() for t in ("placed_orders", "tier_updates"))
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [__k0#" in plan and f", {-(-records // 20)}\n" in plan


@pytest.mark.parametrize("query", [
    enrichment.encode_customer_orders,
    enrichment.asof_tier_join_by_payload_time,
    enrichment.approx_amount_quantiles_by_tier,
    partial(enrichment.enriched_orders, with_seq=True),
])
def test_changes_carried_over_hours_take_more_tasks_too(spark, monkeypatch, query):
    monkeypatch.setattr("tidejoin.operators.common.ROWS_PER_TASK", 20)
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"RepartitionByExpression \[__k0#", plan)) == 4
