"""Start-up from history, closed days and the balance of a job, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from conftest import data_dir, utc
from test_result_logs import by_customer, once
from tidejoin.operators.totals import totals_around
from tidejoin.plans import inputs, operations
from tidejoin.session import scratch_root
from tidejoin.sources.tables import read_table

UNKNOWN = (dt.datetime.min, -1, "Unknown")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def surge(spark, folder):
    return [once(read_table(spark, folder, name).collect(), "seq") for name in ("surge_orders", "surge_tiers")]


def held(order, changes):
    return max(((c["record_ts"], c["seq"], c["tier"]) for c in changes if c["record_ts"] <= order["record_ts"]),
               default=UNKNOWN)[2]


def revenue(orders, changes):
    last, own = {}, by_customer(changes)
    for o in sorted(orders, key=lambda o: o["seq"]):
        last[o["order_id"]] = o
    out = defaultdict(lambda: [0, 0.0])
    for o in last.values():
        figures = out[o["record_ts"].date(), held(o, own[o["customer_id"]])]
        figures[0] += 1
        figures[1] += o["amount"]
    return out


def published_and_final(orders, changes):
    """Both figures of every day and tier, by running each day's report on what had arrived when it closed."""
    final, want = revenue(orders, changes), {}
    for day in {o["record_ts"].date() for o in orders}:
        closing = min((r["seq"] for r in [*orders, *changes] if r["record_ts"].date() > day), default=None)
        then = {} if closing is None else revenue(*[[r for r in side if r["seq"] < closing] for side in (orders, changes)])
        for key in {k for k in [*final, *then] if k[0] == day}:
            was = (None, None) if closing is None else then.get(key, (0, 0.0))
            want[key] = (was[0], was[1] and pytest.approx(was[1]), final.get(key, (0, 0.0))[0],
                         pytest.approx(final.get(key, (0, 0.0))[1]))
    return want


def test_closed_days_keep_their_published_figures(spark, folder, surge):
    rows = operations.restate_daily_tier_revenue(spark, folder).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == published_and_final(*surge)
    assert any(r["published_orders"] not in (None, r["orders"]) for r in rows)


def test_a_later_run_publishes_only_new_days_and_corrects_old_ones(spark):
    # Made-up orders: the second comes after its day has closed.
    path = scratch_root(spark, "later-run")
    rows = [(f"O{i}", "C", "P", 1.0, None, dt.datetime(2024, 3, day, 12), 0, i) for i, day in enumerate((5, 6, 5, 7))]
    changes = read_table(spark, data_dir("sf0.001"), "surge_tiers").limit(0)
    frame = lambda n: spark.createDataFrame(rows[:n], read_table(spark, data_dir("sf0.001"), "surge_orders").schema)
    read = lambda name, v: [(r["day"].day, r["published_orders"]) for r in
                            spark.read.parquet(f"{path}/{name}/version={v:08d}").collect()]
    operations.publish_days(spark, frame(2), changes, path)
    assert (read("published", 1), read("corrections", 1)) == ([(5, 1)], [])
    out = operations.publish_days(spark, frame(4), changes, path).collect()
    assert (read("published", 2), read("corrections", 2)) == ([(6, 1)], [(5, 1)])
    assert {(r["day"].day, r["published_orders"], r["orders"]) for r in out} == {(5, 1, 2), (6, 1, 1), (7, None, 1)}


@pytest.mark.parametrize("cut", [operations.LIVE_FROM, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)])
def test_backfill_then_follow_live(spark, folder, surge, cut):
    orders, changes = surge
    roster = {r["customer_id"]: r["tier"] for r in inputs.customer_roster(spark, folder).collect()}
    first = min((r["seq"] for r in [*orders, *changes] if utc(r["record_ts"]) >= cut), default=float("inf"))
    own, want = by_customer(changes), {}
    for o in orders:
        mine = own[o["customer_id"]]
        if o["seq"] < first:
            tier = held(o, [c for c in mine if c["seq"] < first])
            known = any(c["seq"] < first and c["record_ts"] <= o["record_ts"] for c in mine)
        else:
            seen = [(c["seq"], c["tier"]) for c in mine if c["seq"] < o["seq"]]
            known, tier = bool(seen), max(seen, default=UNKNOWN)[1]
        if not known:
            tier = roster.get(o["customer_id"]) or "Unknown"
        want[o["seq"]] = ("history" if o["seq"] < first else "live", o["order_id"], o["customer_id"], tier)
    rows = operations.backfill_then_follow_live(spark, folder, cut).collect()
    assert {r["seq"]: tuple(r[1:5]) for r in rows} == want and len(rows) == len(want)


def test_every_hour_of_the_job_balances(spark, folder):
    rows = {r["hour"]: r for r in operations.balance_customer_orders_job(spark, folder).collect()}
    log = inputs.order_log(spark, folder).collect()
    hour = lambda r: r["record_ts"].replace(minute=0, second=0, microsecond=0)
    valid = once(inputs.decoded_orders(spark, folder).collect(), "partition", "seq")
    assert {h: r["records"] for h, r in rows.items()} == Counter(map(hour, log))
    assert {h: r["delivered"] for h, r in rows.items() if r["delivered"]} == Counter(map(hour, valid))
    assert sum(r["copies"] for r in rows.values()) == len(log) - len(once(log, "partition", "offset"))
    assert sum(r["amount"] for r in rows.values()) == pytest.approx(sum(r["amount"] for r in valid))


def test_a_lost_order_is_named_by_its_hour(spark):
    root = scratch_root(spark, "unbalanced")
    orders = spark.range(2).selectExpr("0 partition", "id offset", "timestamp'2024-03-05 07:10:00' record_ts", "1D amount")
    with pytest.raises(RuntimeError, match="2024-03-05 07:00"):
        operations.balance(orders, orders.limit(0), orders.where("offset = 0"), f"{root}/hours")


def test_totals_around_points_without_a_key_or_events(spark):
    events = spark.createDataFrame([("A", 0, 1.0), ("A", 3600, 2.0), ("A", 7200, 4.0), (None, 0, 8.0)], "k STRING, s INT, v DOUBLE")
    points = spark.createDataFrame([("A", 3600, 1), ("A", 7200, 2), ("B", 0, 3), (None, 0, 4)], "k STRING, s INT, id INT")
    at = lambda df: df.withColumn("t", df["s"].cast("timestamp"))
    for span, want in (("1 hour", {1: (1, 1.0, 1, 2.0), 2: (1, 2.0, 1, 4.0)}), ("3 hours", {1: (1, 1.0, 2, 6.0), 2: (2, 3.0, 1, 4.0)})):
        rows = totals_around(at(points), at(events), "k", "v", span, time="t", point_id="id").collect()
        assert {r["id"]: tuple(r[1:]) for r in rows} == want | {3: (0, 0, 0, 0), 4: (0, 0, 0, 0)}
