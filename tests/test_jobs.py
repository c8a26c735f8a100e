"""The customer-orders jobs over the raw logs, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from conftest import data_dir, utc
from plain_rules import ORDER_FIELDS, TIER_FIELDS, check
from tidejoin.plans import inputs, jobs, logs
from tidejoin.session import scratch_root
from tidejoin.sources.logs import read_log
from tidejoin.sources.tables import read_table

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(ts):
    return (utc(ts) - EPOCH) // dt.timedelta(microseconds=1)


def decoded(spark, folder, table, fields):
    seen = {}
    for r in read_table(spark, folder, table).collect():
        seen[(r["partition"], r["offset"])] = r
    out = []
    for (p, o), r in seen.items():
        error, typed = check(r["value"], fields)
        if error is None:
            if typed.get("timestamp") is None:
                typed["timestamp"] = micros(r["record_ts"])
            out.append({**typed, "partition": p, "offset": o, "t": micros(r["record_ts"])})
    return out


def parsed(rows):
    return Counter((r["key"], json.dumps(json.loads(r["value"], parse_float=Decimal),
                                         sort_keys=True, default=str), micros(r["record_ts"]))
                   for r in rows)


def wire_time(us):
    return str((Decimal(us) / Decimal(1_000_000)).quantize(Decimal("0.000000001")))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_stream_table_left_job(spark, folder):
    orders = decoded(spark, folder, "order_log", ORDER_FIELDS)
    changes = defaultdict(list)
    for c in decoded(spark, folder, "tier_log", TIER_FIELDS):
        changes[c["customerId"]].append((c["t"], c["offset"], c["partition"], c["tier"]))
    want = Counter()
    for o in orders:
        best = max((c for c in changes[o["customerId"]] if c[0] <= o["t"]), default=None)
        tier = best[3] if best else "Unknown"
        value = {"orderId": o["orderId"], "customerId": o["customerId"], "customerTier": tier,
                 "productId": o["productId"], "amount": o["amount"],
                 "timestamp": wire_time(o["timestamp"])}
        want[(o["orderId"], json.dumps(json.loads(json.dumps(value), parse_float=Decimal),
                                       sort_keys=True, default=str), o["t"])] += 1
    got = Counter()
    for r in jobs.customer_orders_stream_table_left(spark, folder).collect():
        v = json.loads(r["value"], parse_float=Decimal)
        v["timestamp"] = str(Decimal(v["timestamp"]).quantize(Decimal("0.000000001")))
        v["amount"] = float(v["amount"])
        got[(r["key"], json.dumps(json.loads(json.dumps(v, default=str), parse_float=Decimal),
                                  sort_keys=True, default=str), micros(r["record_ts"]))] += 1
    assert got == want


def test_stream_stream_jobs_nest(spark, folder):
    inner = jobs.customer_orders_stream_stream_inner(spark, folder).collect()
    left = jobs.customer_orders_stream_stream_left(spark, folder).collect()
    outer = jobs.customer_orders_stream_stream_outer(spark, folder).collect()
    assert not (parsed(inner) - parsed(left))
    with_order = [r for r in outer if json.loads(r["value"])["order"] is not None]
    assert len(with_order) == len(left)
    for r in outer:
        v = json.loads(r["value"])
        assert set(v) == {"order", "customer"}
        side = v["order"] or v["customer"]
        assert r["key"] == side["customerId"]


def test_a_batch_job_writes_its_result_log_and_quarantine(spark, folder):
    root = scratch_root(spark, "batch-job")
    logs_read = [inputs.order_log(spark, folder), inputs.tier_log(spark, folder)]
    paths = jobs.batch_job(spark, *logs_read, "stream-table-left", root)
    positions = defaultdict(list)
    for r in read_log(spark, paths["output"]).orderBy("partition", "offset").collect():
        positions[r["partition"]].append((r["offset"], r["record_ts"]))
    for rows in positions.values():
        assert [offset for offset, _ in rows] == list(range(len(rows)))
        assert [t for _, t in rows] == sorted(t for _, t in rows)
    bad = spark.read.parquet(paths["quarantine"])
    for topic, query in (("orders", logs.quarantine_order_log), ("customers", logs.quarantine_tier_log)):
        want = query(spark, folder).select("partition", "offset", "key", "value", "record_ts", "error").collect()
        got = bad.where(f"topic = '{topic}'").select("partition", "offset", "key", "value", "record_ts", "error").collect()
        assert Counter(got) == Counter(want) and want
    with pytest.raises(Exception, match="invalid record in orders"):
        jobs.batch_job(spark, *logs_read, "stream-table-left", f"{root}/strict", on_error="fail")
