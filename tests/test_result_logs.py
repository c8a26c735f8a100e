"""Jobs around result logs, against plain-Python versions."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pytest

from conftest import data_dir, utc
from plain_rules import ORDER_FIELDS, check
from test_job_logs import order, tier
from test_jobs import micros
from tidejoin.functions.wire import ORDER_RECORD, quarantine
from tidejoin.plans import enrichment, inputs, logs, result_logs
from tidejoin.plans.jobs import JOBS
from tidejoin.session import scratch_root
from tidejoin.sources.logs import read_log
from tidejoin.sources.tables import read_table
from tidejoin.streaming.supervision import start_jobs

NEAR = 10_000_000  # microseconds


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def once(rows, *ids):
    return list({tuple(r[i] for i in ids): r for r in rows}.values())


def by_customer(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["customer_id"]].append(r)
    return out


@pytest.fixture(scope="module")
def decoded(spark, folder):
    """Valid orders, and valid changes by customer."""
    return (once(inputs.decoded_orders(spark, folder).collect(), "partition", "seq"),
            by_customer(once(inputs.decoded_tiers(spark, folder).collect(), "partition", "seq")))


def held(order, changes):
    past = [(c["record_ts"], c["seq"], c["partition"], c["tier"]) for c in changes if c["record_ts"] <= order["record_ts"]]
    return max(past)[3] if past else None


def test_log_round_trip_equals_the_tables_joined_directly(spark):
    out = result_logs.log_round_trip(spark, data_dir("sf0.001"))
    want = enrichment.asof_tier_join_left(spark, data_dir("sf0.001"))
    rows = out.collect()
    assert Counter(tuple(r) for r in out.select(*want.columns).collect()) == Counter(map(tuple, want.collect()))
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows)
    assert len({(r["order_id"], r["partition"]) for r in rows}) == len({r["order_id"] for r in rows})


def test_unknown_orders_get_the_first_later_tier(spark, folder, decoded):
    orders, changes = decoded
    want = Counter()
    for o in orders:
        if held(o, changes[o["customer_id"]]) in (None, "Unknown"):
            later = [(c["record_ts"], c["seq"], c["partition"], c["tier"])
                     for c in changes[o["customer_id"]] if c["record_ts"] > o["record_ts"]]
            at, _, _, name = min(later, default=(None,) * 4)
            want[o["order_id"], o["customer_id"], name, at, o["record_ts"]] += 1
    rows = result_logs.resolve_unknown_orders(spark, folder).collect()
    assert Counter((r["order_id"], r["customer_id"], r["customer_tier"], r["known_at"], r["record_ts"]) for r in rows) == want
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows)


def test_late_tier_corrections(spark, folder, monkeypatch):
    monkeypatch.setattr(result_logs, "ORDERS_AT_ONCE", 100)  # several ranges of arrival numbers
    changes = by_customer(once(read_table(spark, folder, "surge_tiers").collect(), "seq"))
    want = set()
    for o in once(read_table(spark, folder, "surge_orders").collect(), "seq"):
        own = changes[o["customer_id"]]
        given = max(((c["seq"], c["tier"]) for c in own if c["seq"] <= o["seq"]), default=(0, "Unknown"))[1]
        right = max(((c["record_ts"], c["seq"], c["tier"]) for c in own if c["record_ts"] <= o["record_ts"]),
                    default=(0, 0, "Unknown"))[2]
        if given != right:
            want.add((o["seq"], o["order_id"], o["customer_id"], given, right, o["record_ts"]))
    rows = result_logs.late_tier_corrections(spark, folder).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_compare_join_jobs(spark, folder, decoded):
    orders, changes = decoded
    want = {}
    for o in orders:
        own = changes[o["customer_id"]]
        near = [c["tier"] for c in own if abs(micros(c["record_ts"]) - micros(o["record_ts"])) <= NEAR]
        tiers = sorted(set(near), key=lambda t: t.encode())
        now = held(o, own)
        want[o["partition"], o["seq"]] = (o["order_id"], o["customer_id"], now, len(near), tiers, tiers == [now])
    rows = result_logs.compare_join_jobs(spark, folder).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)


def mend(text):
    """A record's value after repair, or None if it is beyond it."""
    def number(s):
        return isinstance(s, str) and re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", s)
    try:
        found = json.loads(text or "", parse_float=lambda s: ("number", s), parse_int=lambda s: ("number", s))
    except ValueError:
        return None
    if not isinstance(found, dict):
        return None
    parts = []
    for name in ("orderId", "customerId", "productId", "amount", "timestamp"):
        keys = [name] if name in found else [k for k in found if k.isascii() and k.lower() == name.lower()]
        if len(keys) > 1:
            return None
        for key in keys:
            value = found[key]
            if name == "timestamp" and value is None:
                continue
            if isinstance(value, tuple):
                value = value[1]
            elif not (name == "amount" and number(value)):
                value = json.dumps(value)
            parts.append(f'"{name}":{value}')
    return "{" + ",".join(parts) + "}"


def test_redriven_orders_are_those_that_can_be_mended(spark, folder, decoded):
    _, changes = decoded
    want = {}
    for r in once(logs.quarantine_order_log(spark, folder).collect(), "partition", "offset"):
        text = mend(r["value"])
        error, typed = check(text, ORDER_FIELDS) if text else ("broken", None)
        if error is None:
            name = held({"record_ts": r["record_ts"]}, changes[typed["customerId"]])
            want[r["partition"], r["offset"]] = (typed["orderId"], typed["customerId"],
                                                 "Unknown" if name is None else name, typed["amount"])
    rows = result_logs.redrive_quarantined_orders(spark, folder).collect()
    assert {(r[0], r[1]): (r["order_id"], r["customer_id"], r["customer_tier"], r["amount"]) for r in rows} == want
    assert len(rows) == len(want) > 0


def test_a_second_redrive_delivers_nothing_twice(spark):
    # Made-up records: one can be mended, one comes later, one names its customer in two wrong ways.
    root = scratch_root(spark, "redrive-twice")
    value = lambda i, name: f'{{"OrderId":"O{i}",{name},"productId":"P","amount":"5.0","more":1}}'
    rows = [(None, value(1, '"customerId":"C"'), 0, 1), (None, value(2, '"CustomerId":"C"'), 0, 2),
            (None, value(3, '"CustomerId":"C","customerID":"D"'), 0, 3)]
    schema = "key string, value string, partition int, offset long"
    frame = lambda n: quarantine(spark.createDataFrame(rows[:n], schema).selectExpr(
        "*", "timestamp'2024-03-05 00:00:00' record_ts"), ORDER_RECORD).drop("error")
    changes = spark.createDataFrame([], "customer_id string, tier string, timestamp timestamp, record_ts timestamp, "
                                        "partition int, seq long")
    for n, keys in ((1, ["O1"]), (1, ["O1"]), (3, ["O1", "O2"])):
        out = result_logs.redrive(spark, frame(n), changes, f"{root}/log", f"{root}/deliveries")
        assert sorted(r["order_id"] for r in out.collect()) == keys
        assert sorted(r["key"] for r in read_log(spark, f"{root}/log").collect()) == keys


def test_one_failing_job_leaves_four_running(spark):
    root = scratch_root(spark, "supervised")
    order(spark, root, 1, 1)
    tier(spark, root, 1, 1, "GOLD")
    good, bad = f"{root}/orders", f"{root}/bad"
    read_log(spark, good).write.partitionBy("partition").parquet(bad)
    spark.createDataFrame([(None, "{", 9, 0), (None, None, 7, 0)], "key string, value string, offset long, partition int").selectExpr(
        "*", "timestamp'2024-03-05 00:02:00' record_ts").write.mode("append").partitionBy("partition").parquet(bad)
    jobs = [*start_jobs(spark, JOBS[:4], good, f"{root}/tiers", f"{root}/jobs"),
            *start_jobs(spark, JOBS[4:], bad, f"{root}/tiers", f"{root}/jobs")]
    try:
        assert [j.catch_up() for j in jobs] == [True] * 4 + [False]
        assert [j.state for j in jobs] == ["RUNNING"] * 4 + ["FAILED"]
        why = jobs[4].failure(spark)
        assert (why.source, why.partition, why.offset, why.error) == ("orders", 0, 7, "null_value")
        order(spark, root, 2, 1)
        assert jobs[3].catch_up()
        assert {r["key"] for r in read_log(spark, jobs[3].output).collect()} == {"O1", "O2"}
    finally:
        for job in jobs:
            job.stop()
    assert [j.state for j in jobs] == ["STOPPED"] * 4 + ["FAILED"] and jobs[0].failure(spark) is None
