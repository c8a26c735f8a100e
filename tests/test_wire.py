"""The JSON wire format: decoding rules, errors, and encode/decode round trips."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, utc
from plain_rules import ORDER_FIELDS, TIER_FIELDS, check
from tidejoin.functions.wire import (CUSTOMER_ORDER_RECORD, ORDER_RECORD, TIER_RECORD, decode,
                                     encode_value, validate)
from tidejoin.sources.tables import read_table

RECORD_TS = dt.datetime(2024, 1, 1, 0, 0, 5, tzinfo=dt.timezone.utc)


def run(spark, values, record=ORDER_RECORD):
    log = spark.createDataFrame([(None, v, 0, i, RECORD_TS) for i, v in enumerate(values)],
                                "key string, value string, partition int, offset long, "
                                "record_ts timestamp")
    return validate(log, record).orderBy("offset").collect()


ORDER = '{"orderId":"ORD1","customerId":"CUST1","productId":"P1","amount":10.0%s}'


@pytest.mark.parametrize("ts, expected", [
    (',"timestamp":1704067200.123456789', dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
    (',"timestamp":1704067200', dt.datetime(2024, 1, 1)),
    (',"timestamp":"2024-01-01T00:00:00Z"', dt.datetime(2024, 1, 1)),
    (',"timestamp":"2024-01-01T00:00:00.5Z"', dt.datetime(2024, 1, 1, 0, 0, 0, 500000)),
    ('', dt.datetime(2024, 1, 1, 0, 0, 5)),
])
def test_wire_times(spark, ts, expected):
    row = run(spark, [ORDER % ts])[0]
    assert row["error"] is None
    assert utc(row["timestamp"]) == expected.replace(tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("value, error", [
    (None, "null_value"),
    ("", "malformed_json"),
    ('{"orderId":"ORD1","customerId":"CUST1"', "malformed_json"),
    ("[1, 2]", "malformed_json"),
    (ORDER % ',"couponCode":"X"', "unknown_property"),
    ('{"OrderId":"ORD1","customerId":"C","productId":"P","amount":1.0}', "unknown_property"),
    ('{"orderId":"ORD1","productId":"P","amount":1.0}', "missing_field"),
    ('{"orderId":"ORD1","customerId":"C","productId":"P"}', "missing_field"),
    ('{"orderId":"ORD1","customerId":null,"productId":"P","amount":1.0}', "null_field"),
    (ORDER % ',"timestamp":null', "null_field"),
    ('{"orderId":"ORD1","customerId":"C","productId":"P","amount":"1.0"}', "wrong_type"),
    ('{"orderId":1,"customerId":"C","productId":"P","amount":1.0}', "wrong_type"),
    (ORDER % ',"timestamp":true', "wrong_type"),
    (ORDER % ',"timestamp":"yesterday"', "bad_timestamp"),
    (ORDER % ',"timestamp":"2024-13-01T00:00:00Z"', "bad_timestamp"),
])
def test_order_errors(spark, value, error):
    assert run(spark, [value])[0]["error"] == error


def test_tier_accepts_any_text_and_keeps_it(spark):
    rows = run(spark, ['{"customerId":" cust1 ","tier":"PLATINUM"}',
                       '{"customerId":"C","tier":""}',
                       '{"CustomerId":"C","tier":"GOLD"}',
                       '{"customerId":"C","tier":null}'], TIER_RECORD)
    assert [r["error"] for r in rows] == [None, None, "unknown_property", "null_field"]
    assert rows[0]["customer_id"] == " cust1 " and rows[0]["tier"] == "PLATINUM"
    assert rows[1]["tier"] == ""


def test_exponent_amount_is_a_number(spark):
    row = run(spark, ['{\n "orderId" : "O", "customerId" : "C", "productId" : "P",'
                      ' "amount" : 4.111498E7\n}'])[0]
    assert row["error"] is None and row["amount"] == 41114980.0


def test_fail_mode_stops_at_an_invalid_record(spark):
    log = spark.createDataFrame([(None, "{", 0, 1, RECORD_TS)],
                                "key string, value string, partition int, offset long, "
                                "record_ts timestamp")
    with pytest.raises(Exception, match="invalid record"):
        decode(log, ORDER_RECORD, on_error="fail").collect()


def _micros(ts):
    if ts is None:
        return None
    return (utc(ts) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("table, record, fields", [
    ("order_log", ORDER_RECORD, ORDER_FIELDS), ("tier_log", TIER_RECORD, TIER_FIELDS)])
def test_validation_matches_plain_rules_on_every_record(spark, folder, table, record, fields):
    log = read_table(spark, data_dir(folder), table)
    got = {(r["partition"], r["offset"]): r for r in validate(log, record).collect()}
    for (p, o), r in got.items():
        error, typed = check(r["value"], fields)
        assert r["error"] == error, (r["value"], r["error"], error)
        if error is None:
            for f in record.fields:
                want = typed[f.json_name]
                have = r[f.column]
                if f.kind == "time":
                    want = want if want is not None else _micros(r["record_ts"])
                    assert _micros(have) == want, r["value"]
                else:
                    assert have == want, r["value"]


def test_encode_then_decode_gives_the_rows_back(spark):
    orders = read_table(spark, data_dir("odd"), "placed_orders")
    enc = orders.select(F.lit(None).cast("string").alias("key"),
                        encode_value(ORDER_RECORD).alias("value"), "partition",
                        F.col("seq").alias("offset"), "record_ts")
    back = decode(enc, ORDER_RECORD, on_error="fail")
    cols = ["order_id", "customer_id", "product_id", "amount", "timestamp", "record_ts",
            "partition", "seq"]
    assert sorted(back.select(*cols).collect()) == sorted(orders.select(*cols).collect())


def test_encoded_time_has_nine_fraction_digits(spark):
    df = spark.createDataFrame([("O", "C", "GOLD", "P", 1.5, RECORD_TS)],
                               "order_id string, customer_id string, customer_tier string, "
                               "product_id string, amount double, timestamp timestamp")
    text = df.select(encode_value(CUSTOMER_ORDER_RECORD).alias("v")).first()["v"]
    assert '"timestamp":1704067205.000000000' in text
    assert set(json.loads(text)) == {"orderId", "customerId", "customerTier", "productId",
                                     "amount", "timestamp"}


@pytest.mark.parametrize("value,error", [
    ('{"customerId":"C","tier":"GOLD"}', None),
    (' {"customerId":"C","tier":"GOLD"} ', None),
    ('{"customerId":"C","tier":"GOLD","tier":"BRONZE"}', None),
    ('{"customerId":"C","tier":"GOLD"} {"x":1}', "malformed_json"),
    ('{"customerId":"C","tier":"GOLD"}xyz', "malformed_json"),
    ('{"customerId":"C","tier":"GOLD"}] junk', "malformed_json"),
    ('{"customerId":"C","tier":"GOLD"},{"x":1}', "malformed_json"),
    ('{"customerId":"C","tier":"GOLD","timestamp":"2024-03-04T10:00:00Z\\n"}', "bad_timestamp"),
])
def test_a_value_is_one_json_object_and_nothing_more(spark, value, error):
    # Made-up log values, some of them broken on purpose.
    log = spark.createDataFrame([("k", value, 0, 1)], "key STRING, value STRING, partition INT, offset BIGINT") \
        .withColumn("record_ts", F.current_timestamp())
    row = validate(log, TIER_RECORD).first()
    assert row["error"] == error
    if "BRONZE" in value:
        assert row["tier"] == "BRONZE"


def test_a_property_is_taken_from_a_record_once(spark):
    log = spark.createDataFrame([], "key string, value string, partition int, offset long, record_ts timestamp")
    plan = validate(log, ORDER_RECORD)._jdf.queryExecution().analyzed().toString()
    assert len(re.findall(r"(?:variant_get\([^()]*\$\.|element_at\([^()]*, )amount\b", plan)) == 1
