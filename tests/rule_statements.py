"""Plain-Python statements of the decoding and validation rules.

They are deliberately written without Spark, row by row, so tests can compare
the distributed implementation with an independent brute-force version.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

SYMBOLS = ("BTC-USD", "ETH-USD", "SOL-USD", "DOGE-USD", "ADA-USD")
SIDES = ("buy", "sell")
_NUMBER = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
_NON_FINITE = re.compile(r"^\s*[+-]?(NaN|Infinity)\s*$")
_TIME = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))?(Z|([+-])(\d{2}):(\d{2}))?$"
)


def parse_object(text):
    """The dict when ``text`` is one JSON object, else None."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def text_of(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        if math.isnan(value):
            return '"NaN"'
        if math.isinf(value):
            return '"Infinity"' if value > 0 else '"-Infinity"'
        return repr(value)
    return json.dumps(value, separators=(",", ":"))


def number_of(value):
    """Double from a JSON value: numbers, NaN/Infinity tokens, or number text."""
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and (_NUMBER.match(value) or _NON_FINITE.match(value)):
        return float(value.strip())
    return None


def parse_time(text):
    """UTC datetime of ISO-8601 trade-time text, or None."""
    if not isinstance(text, str):
        return None
    m = _TIME.match(text)
    if not m:
        return None
    year, month, day, hour, minute, second = (int(m.group(i)) for i in range(1, 7))
    micros = int((m.group(8) or "0").ljust(9, "0")[:6])
    try:
        local = datetime(year, month, day, hour, minute, second, micros, tzinfo=timezone.utc)
    except ValueError:
        return None
    if m.group(10):
        sign = 1 if m.group(10) == "+" else -1
        local -= sign * timedelta(hours=int(m.group(11)), minutes=int(m.group(12)))
    return local


def epoch_micros(dt):
    return None if dt is None else (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def typed_record(line):
    obj = parse_object(line)
    if obj is None:
        return dict(symbol=None, price=None, volume=None, side=None, timestamp=None, ts=None)
    timestamp = text_of(obj.get("timestamp"))
    return dict(
        symbol=text_of(obj.get("symbol")),
        price=number_of(obj.get("price")),
        volume=number_of(obj.get("volume")),
        side=text_of(obj.get("side")),
        timestamp=timestamp,
        ts=parse_time(timestamp),
    )


def _finite_positive(x):
    return x is not None and not math.isnan(x) and not math.isinf(x) and x > 0


def reject_reason(rec):
    if rec["ts"] is None:
        return "time"
    if not _finite_positive(rec["price"]):
        return "price"
    if not _finite_positive(rec["volume"]):
        return "volume"
    if rec["side"] not in SIDES:
        return "side"
    if rec["symbol"] not in SYMBOLS:
        return "symbol"
    return None


def frame_reason(value):
    obj = parse_object(value)
    if obj is None:
        return "malformed"
    if obj.get("type") != "ticker":
        return "not_ticker"
    if text_of(obj.get("product_id")) not in SYMBOLS:
        return "product"
    for f in ("price", "last_size", "side", "time"):
        t = text_of(obj.get(f))
        if t is None or t == "":
            return "missing"
    if number_of(obj.get("price")) is None or number_of(obj.get("last_size")) is None:
        return "number"
    return "kept"
