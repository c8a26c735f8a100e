"""Plain-Python statements of the record rules, used to check the Spark code row by row."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_FLOOR, Decimal

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?Z$")

ORDER_FIELDS = {"orderId": "string", "customerId": "string", "productId": "string",
                "amount": "number", "timestamp": "time"}
TIER_FIELDS = {"customerId": "string", "tier": "string", "timestamp": "time"}


def _iso_micros(text: str) -> int | None:
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    micros = int((frac or "0").ljust(9, "0")[:6])
    return int((base - EPOCH).total_seconds()) * 1_000_000 + micros


def _is_number(v) -> bool:
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def check(value: str | None, fields: dict[str, str]) -> tuple[str | None, dict]:
    """(error, typed values) of one raw record; times are epoch microseconds."""
    if value is None:
        return "null_value", {}
    try:
        obj = json.loads(value, parse_float=Decimal, parse_int=int)
    except ValueError:
        return "malformed_json", {}
    if not isinstance(obj, dict):
        return "malformed_json", {}
    if any(k not in fields for k in obj):
        return "unknown_property", {}
    if any(k not in obj for k, kind in fields.items() if kind != "time"):
        return "missing_field", {}
    if any(v is None for v in obj.values()):
        return "null_field", {}
    for k, kind in fields.items():
        if k not in obj:
            continue
        v = obj[k]
        if kind == "string" and not isinstance(v, str):
            return "wrong_type", {}
        if kind == "number" and not _is_number(v):
            return "wrong_type", {}
        if kind == "time" and not (_is_number(v) or isinstance(v, str)):
            return "wrong_type", {}
    typed = {}
    for k, kind in fields.items():
        if k not in obj:
            typed[k] = None
            continue
        v = obj[k]
        if kind == "time":
            if isinstance(v, str):
                micros = _iso_micros(v)
                if micros is None:
                    return "bad_timestamp", {}
            else:
                micros = int((Decimal(v) * 1_000_000).to_integral_value(rounding=ROUND_FLOOR))
            typed[k] = micros
        elif kind == "number":
            typed[k] = float(v)
        else:
            typed[k] = v
    return None, typed
