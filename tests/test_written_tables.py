"""Queries that keep a table or set records aside: what they write is read back."""

from __future__ import annotations

import pytest

from conftest import data_dir
from tidejoin.plans import event_time, logs


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("check, expected", [(logs.validate_order_log, logs.quarantine_order_log),
                                             (logs.validate_tier_log, logs.quarantine_tier_log)])
def test_invalid_records_are_set_aside_with_their_values(spark, tmp_path, check, expected):
    folder = str(tmp_path / "checks")
    verdicts = check(spark, data_dir("odd"), folder=folder)
    aside = spark.read.parquet(f"{folder}/invalid=true")
    columns = ["partition", "offset", "key", "value", "error"]
    assert rows(aside.select(columns)) == rows(expected(spark, data_dir("odd")).select(columns))
    assert verdicts.where("error is not null").count() == aside.count() > 0


def test_late_orders_are_set_aside(spark, tmp_path):
    folder = str(tmp_path / "orders")
    kept = event_time.drop_late_records(spark, data_dir("odd"), folder=folder)
    late = spark.read.parquet(f"{folder}/late=true").select(kept.columns)
    assert rows(late) == rows(event_time.late_order_records(spark, data_dir("odd")).select(kept.columns)) != []
    assert kept.join(late, "seq").count() == 0
