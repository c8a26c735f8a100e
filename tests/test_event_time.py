"""Stream time, lateness and anchored windows against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, utc
from tidejoin.operators.event_time import (anchored_windows, assign_anchored, drop_late,
                                           with_stream_time)
from tidejoin.sources.tables import read_table

S = 1_000_000


@pytest.mark.parametrize("size, grace, expected", [
    (5, 0, [0, 0, 0, 0, 6, None]),
    (4, 1, [0, 0, 5, 0, 5, None]),
])
def test_window_against_grace_cases(size, grace, expected):
    times = np.array([0, 2, 5, 3, 6, 3], dtype=np.int64) * S
    start, dropped, _ = assign_anchored(times, size * S, grace * S)
    got = [None if d else int(s // S) for s, d in zip(start, dropped)]
    assert got == expected


def test_state_carries_over_between_calls():
    times = np.array([0, 2, 5, 3, 6, 3], dtype=np.int64) * S
    whole, _, _ = assign_anchored(times, 4 * S, 1 * S)
    a, _, state = assign_anchored(times[:3], 4 * S, 1 * S)
    b, _, _ = assign_anchored(times[3:], 4 * S, 1 * S, state)
    assert list(whole) == list(a) + list(b)


def test_late_boundary(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, base + dt.timedelta(seconds=30))] + [
        (i + 2, base + dt.timedelta(seconds=s)) for i, s in enumerate([19.999, 20, 25, 30])]
    df = spark.createDataFrame(rows, "seq long, record_ts timestamp")
    kept, late = drop_late(df, window="10 seconds", grace="0 seconds")
    assert sorted(r["seq"] for r in kept.collect()) == [1, 3, 4, 5]
    assert [r["seq"] for r in late.collect()] == [2]


def _orders(spark, folder="odd"):
    return read_table(spark, data_dir(folder), "placed_orders")


def test_stream_time_over_many_chunks_equals_running_max(spark):
    orders = _orders(spark)
    tagged = with_stream_time(orders, rows_per_chunk=97).dropDuplicates(["__chunk", "seq"])
    got = {r["seq"]: utc(r["stream_time"]) for r in tagged.select("seq", "stream_time").collect()}
    rows = sorted({(r["seq"], utc(r["record_ts"])) for r in orders.select("seq", "record_ts").collect()})
    top = None
    for seq, ts in rows:
        top = ts if top is None else max(top, ts)
        assert got[seq] == top


def test_more_grace_never_drops_more(spark):
    orders = _orders(spark)
    counts = [drop_late(orders, "10 seconds", f"{g} seconds")[1].count() for g in (0, 60, 3600)]
    assert counts == sorted(counts, reverse=True)


def test_anchored_windows_equal_plain_loop(spark):
    orders = _orders(spark)
    got = {r["seq"]: (r["window_start"], r["dropped"]) for r in
           anchored_windows(orders, size="10 seconds", grace="0 seconds").collect()}
    per_key = defaultdict(list)
    for seq, key, ts in sorted({(r["seq"], r["customer_id"], utc(r["record_ts"]))
                                for r in orders.collect()}):
        per_key[key].append((seq, ts))
    size = dt.timedelta(seconds=10)
    for key, events in per_key.items():
        anchors, stream_time = [], None
        for seq, t in events:
            stream_time = t if stream_time is None else max(stream_time, t)
            home = [a for a in anchors if a <= t <= a + size]
            if home:
                want = (None, True) if stream_time > home[0] + size else (home[0], False)
            elif not anchors or t > max(anchors):
                anchors.append(t)
                want = (t, False)
            else:
                want = (None, True)
            have = got[seq]
            assert (utc(have[0]), have[1]) == want, (key, seq)
