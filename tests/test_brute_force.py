"""Queries without reference SQL, checked against plain-Python versions or their laws."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import data_dir, utc
from plain_rules import ORDER_FIELDS, check
from tidejoin.operators.profiles import cesaro_limit
from tidejoin.plans import enrichment, event_time, logs, profiles, tiers
from tidejoin.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


def _distinct(spark, folder, table, ids=("seq",)):
    rows = read_table(spark, folder, table).collect()
    seen = {}
    for r in rows:
        seen[tuple(r[i] for i in ids)] = r
    return list(seen.values())


def test_decode_keeps_exactly_the_valid_records(spark, folder):
    got = Counter((r["partition"], r["seq"]) for r in logs.decode_order_log(spark, folder).collect())
    want = Counter((r["partition"], r["offset"]) for r in
                   _distinct(spark, folder, "order_log", ("partition", "offset"))
                   if check(r["value"], ORDER_FIELDS)[0] is None)
    assert got == want


def test_validate_has_one_row_per_position(spark, folder):
    rows = logs.validate_tier_log(spark, folder).collect()
    assert len(rows) == len({(r["partition"], r["offset"]) for r in rows})


def test_unknown_customers(spark, folder):
    known = ({r["customer_id"] for r in read_table(spark, folder, "tier_updates").collect()}
             | {r["customer_id"] for r in read_table(spark, folder, "customer_roster").collect()})

    def loose(s):
        return s.strip().upper()

    loose_known = {loose(k) for k in known}
    want = {(r["seq"], r["customer_id"] not in known and loose(r["customer_id"]) in loose_known)
            for r in _distinct(spark, folder, "placed_orders") if r["customer_id"] not in known}
    got = {(r["seq"], r["near_match"]) for r in
           enrichment.unknown_customer_orders(spark, folder).collect()}
    assert got == want


def test_property_profile(spark, folder):
    want = Counter()
    for r in _distinct(spark, folder, "order_log", ("partition", "offset")):
        try:
            obj = json.loads(r["value"]) if r["value"] is not None else None
        except ValueError:
            obj = None
        want[tuple(sorted(obj)) if isinstance(obj, dict) else None] += 1
    got = {(tuple(r["properties"]) if r["properties"] is not None else None): r["records"]
           for r in logs.order_log_property_profile(spark, folder).collect()}
    assert got == dict(want)


def test_publish_orders_log(spark, folder):
    rows = logs.publish_orders_log(spark, folder).collect()
    part_of = {}
    offsets = set()
    for r in rows:
        assert part_of.setdefault(r["key"], r["partition"]) == r["partition"]
        assert (r["partition"], r["offset"]) not in offsets
        offsets.add((r["partition"], r["offset"]))
        value = json.loads(r["value"])
        assert set(value) == {"orderId", "customerId", "productId", "amount", "timestamp"}
        assert value["orderId"] == r["key"]
    assert len(rows) == len(_distinct(spark, folder, "placed_orders"))


def test_roster_log_is_keyed_once(spark, folder):
    rows = logs.publish_roster_log(spark, folder).collect()
    assert len(rows) == len({r["key"] for r in rows})
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows)


def test_stationary_mix_equals_long_run_average(spark, folder):
    matrix = tiers.tier_transition_matrix(spark, folder).collect()
    states = sorted({r["from_tier"] for r in matrix} | {r["to_tier"] for r in matrix})
    ix = {s: i for i, s in enumerate(states)}
    P = np.zeros((len(states), len(states)))
    for r in matrix:
        P[ix[r["from_tier"]], ix[r["to_tier"]]] = r["share"]
    for i in range(len(states)):
        if P[i].sum() == 0:
            P[i, i] = 1
    pi = np.full(len(states), 1 / len(states))
    total = np.zeros(len(states))
    steps = 200_000
    for _ in range(steps):  # the start would leave a trace of about 1 / steps in the average
        pi = pi @ P
    for _ in range(steps):
        total += pi
        pi = pi @ P
    want = total / steps
    got = {r["tier"]: r["share"] for r in tiers.tier_mix_stationary(spark, folder).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for s in states:
        assert got[s] == pytest.approx(want[ix[s]], rel=1e-4, abs=1e-9)


@pytest.mark.parametrize("leak", [1e-6, 1e-7, 1e-12])
def test_stationary_mix_of_a_chain_that_hardly_moves(leak):
    share = cesaro_limit(["a", "b"], np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1]),
                         np.array([1 - 3 * leak, 3 * leak, leak, 1 - leak]))
    assert share == pytest.approx([0.25, 0.75], rel=1e-4)


def _rank_ok(values, q, v, tol):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tol * n <= q * n <= hi + tol * n


def test_lateness_quantiles(spark, folder):
    lat = [r["lateness_ms"] for r in event_time.stream_time_tags(spark, folder).collect()]
    got = {r["q"]: r["value"] for r in event_time.approx_lateness_quantiles(spark, folder).collect()}
    assert got[1.0] == max(lat)
    for q in (0.5, 0.9, 0.99, 0.999):
        assert _rank_ok(lat, q, got[q], 0.001)


def test_amount_quantiles_by_tier(spark, folder):
    by_tier = defaultdict(list)
    for r in enrichment.asof_tier_join_left(spark, folder).collect():
        by_tier[r["customer_tier"]].append(r["amount"])
    got = enrichment.approx_amount_quantiles_by_tier(spark, folder).collect()
    assert {r["customer_tier"] for r in got} == set(by_tier)
    for r in got:
        assert _rank_ok(by_tier[r["customer_tier"]], r["q"], r["value"], 0.01)


def test_distinct_customers_hourly_within_five_percent(spark, folder):
    exact = defaultdict(set)
    for r in read_table(spark, folder, "placed_orders").collect():
        exact[utc(r["record_ts"]).replace(minute=0, second=0, microsecond=0)].add(r["customer_id"])
    got = {utc(r["hour"]): r["customers"] for r in
           profiles.approx_distinct_customers_hourly(spark, folder).collect()}
    assert set(got) == set(exact)
    for h, ids in exact.items():
        assert abs(got[h] - len(ids)) <= 0.05 * len(ids)


def test_tier_revenue_daily_counts_each_order_once(spark, folder):
    latest = {}
    for r in enrichment.enriched_orders(spark, folder, with_seq=True).collect():
        if r["order_id"] not in latest or r["seq"] > latest[r["order_id"]]["seq"]:
            latest[r["order_id"]] = r
    want = defaultdict(lambda: [0, 0.0])
    for r in latest.values():
        k = (utc(r["record_ts"]).date(), r["customer_tier"])
        want[k][0] += 1
        want[k][1] += r["amount"]
    got = {(r["day"], r["customer_tier"]): (r["orders"], r["amount"])
           for r in enrichment.tier_revenue_daily(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, amount) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(amount, rel=1e-9, abs=1e-6)


def test_encoded_orders_decode_to_the_join_rows(spark, folder):
    rows = enrichment.asof_tier_join_left(spark, folder).collect()
    enc = enrichment.encode_customer_orders(spark, folder).collect()
    assert len(enc) == len(rows)
    want = Counter((r["order_id"], r["customer_tier"], r["amount"]) for r in rows)
    got = Counter()
    for r in enc:
        v = json.loads(r["value"])
        assert r["key"] == v["orderId"]
        got[(v["orderId"], v["customerTier"], v["amount"])] += 1
    assert got == want


def test_outer_results_write_absent_sides_as_null(spark, folder):
    kinds = Counter()
    for r in enrichment.encode_outer_results(spark, folder).collect():
        v = json.loads(r["value"])
        assert set(v) == {"order", "customer"}
        kinds[(v["order"] is None, v["customer"] is None)] += 1
    assert (True, True) not in kinds and kinds[(True, False)] > 0
