"""Small hand-built candle tables for golden tests (made up for the tests)."""

import datetime as dt
import json
from decimal import Decimal

from candela import schemas

BASE = dt.datetime(2024, 1, 1)


def hour(h: float) -> dt.datetime:
    return BASE + dt.timedelta(hours=h)


def ms(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def d(x):
    return None if x is None else Decimal(str(x))


def raw_rows(rows, interval="1h"):
    """(symbol, hour, open, high, low, close, volume[, interval]) -> raw_klines tuples."""
    out = []
    for i, r in enumerate(rows, start=1):
        sym, h, o, hi, lo, c, v = r[:7]
        iv = r[7] if len(r) > 7 else interval
        step = {"1h": 1, "1d": 24, "15m": 0.25}.get(iv, 1)
        t = hour(h)
        out.append((i, sym, iv, t, d(o), d(hi), d(lo), d(c), d(v),
                    t + dt.timedelta(hours=step) - dt.timedelta(milliseconds=1), t + dt.timedelta(hours=step)))
    return out


def raw_df(spark, rows, interval="1h"):
    return spark.createDataFrame(raw_rows(rows, interval), schemas.RAW_KLINES)


# Golden candles: a rank tie between opposite signs, a zero open, a flat
# candle, a missing hour, a full five-row frame and rounding at a half.
GOLDEN = [
    ("AAA", 0, 100, 112, 99, 110, 10),
    ("AAA", 1, 110, 111, 98, 99, 20),
    ("AAA", 2, 99, 99, 99, 99, 0),
    ("AAA", 3, 99, 103, 99, 102, 15),
    ("AAA", 4, 102, 106, 101, 105, 5),
    ("AAA", 6, 105, 108, 104, 107, "10.03"),
    ("BBB", 0, 50, 51, 44, 45, "1.00"),
    ("BBB", 1, 45, 55, 45, 54, "1.01"),
    ("CCC", 0, 20, 21, 20, 21, 7),
    ("CCC", 1, 0, 2, 0, 2, 9),
]


def candle_payload(candles):
    """A status-200 body: positional arrays of 12 values, as the exchange sends them."""
    out = []
    for t, o, h, lo, c, v in candles:
        close_ms = ms(t) + 3600 * 1000 - 1
        out.append([ms(t), o, h, lo, c, v, close_ms, "0", 1, "0", "0", "0"])
    return json.dumps(out)


def response_rows(responses):
    """(response_id, symbol, fetched_at, status, payload[, start_ms, limit]) -> kline_responses tuples."""
    out = []
    for r in responses:
        rid, sym, fetched, status, payload = r[:5]
        start = r[5] if len(r) > 5 else None
        limit = r[6] if len(r) > 6 else 100
        out.append((rid, 1, sym, "1h", start, limit, fetched, status, payload))
    return out


def responses_df(spark, responses):
    return spark.createDataFrame(response_rows(responses), schemas.KLINE_RESPONSES)
