"""Decoding and validating landed responses."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.utils import CapturedException

from candela.sources.responses import decode_candles, with_verdict
from tests.fixtures import hour, responses_df

GOOD = '[[1704067200000, "100.0", "112.0", "99.0", "110.0", "10.0", 1704070799999, "ignored", 7]]'


def _decode(spark, payload, status=200):
    return decode_candles(responses_df(spark, [(1, "AAA", hour(1), status, payload)])).collect()


def test_decodes_positions_zero_to_six(spark):
    (row,) = _decode(spark, GOOD)
    assert row["open_time"] == dt.datetime(2024, 1, 1)
    assert row["close_time"] == dt.datetime(2024, 1, 1, 0, 59, 59, 999000)
    assert (row["open_price"], row["close_price"], row["volume"]) == (Decimal("100"), Decimal("110"), Decimal("10"))
    assert row["position"] == 0


def test_times_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        (row,) = _decode(spark, GOOD)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["open_time"] == dt.datetime(2024, 1, 1)


def test_empty_array_and_null_close(spark):
    assert _decode(spark, "[]") == []
    payload = json.dumps([[1704067200000, "1", "2", "0.5", None, "3", 1704070799999]])
    (row,) = _decode(spark, payload)
    assert row["close_price"] is None


def test_other_statuses_offer_nothing(spark):
    assert _decode(spark, '{"code": -1}', status=429) == []


@pytest.mark.parametrize("payload", [
    '[[1704067200000, "1", "2", "3", "4", "5"]]',
    '[[1704067200000, "abc", "2", "3", "4", "5", 1704070799999]]',
    '{"code": -1}',
    '[[1704067200000.5, "1", "2", "3", "4", "5", 1704070799999]]',
    '[[1704067200000, 1.5, "2", "3", "4", "5", 1704070799999]]',
])
def test_malformed_payload_fails_the_job(spark, payload):
    with pytest.raises((SparkRuntimeException, CapturedException, PythonException)):
        _decode(spark, payload)


def test_verdicts(spark):
    rows = [
        (1, "AAA", hour(1), 200, GOOD),
        (2, "AAA", hour(1), 200, "[]"),
        (3, "AAA", hour(1), 200, None),
        (4, "AAA", hour(1), 200, '[[1, "1"]]'),
        (5, "AAA", hour(1), 503, '{"code": -1}'),
        (6, "AAA", hour(1), 200, "<html>"),
    ]
    got = {r["response_id"]: (r["verdict"], r["candle_count"])
           for r in with_verdict(responses_df(spark, rows)).collect()}
    assert got == {1: ("ok", 1), 2: ("empty", 0), 3: ("malformed", None), 4: ("malformed", None),
                   5: ("error_status", None), 6: ("malformed", None)}
