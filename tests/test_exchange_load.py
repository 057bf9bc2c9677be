"""The whole run from planned requests to the marts, with a made-up exchange; gap repair; stages on their own."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from candela.plans import load
from candela.plans.warehouse import Warehouse
from tests.fixtures import GOLDEN, candle_payload, hour, ms, raw_df, responses_df

SETTINGS = ("setting_id bigint, symbols string, interval string, candle_limit int, as_of timestamp_ntz, "
            "updated_at timestamp_ntz")


def made_up_exchange(symbol, interval, limit, start, end):
    """Hourly candles for AAA and NEW from hour 0 to 1204; SLOW never answers, other names are unknown."""
    if symbol == "SLOW":
        raise TimeoutError("timed out")
    if symbol not in {"AAA", "NEW"}:
        return 400, json.dumps({"code": -1121})
    held = range(1205)
    if start is None:
        picked = held[-limit:]
    else:
        picked = [h for h in held if ms(hour(h)) >= start and (end is None or ms(hour(h)) <= end)][:limit]
    return 200, json.dumps([[ms(hour(h)), "1", "2", "0.5", "1.5", "3", ms(hour(h + 1)) - 1] for h in picked])


def _warehouse(spark, rows=GOLDEN):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="candela-exchange-"))
    wh.setup()
    load.import_raw(wh, raw_df(spark, rows))
    return wh


def _hours(wh, symbol, table="raw_klines"):
    rows = wh.read(table).where(F.col("symbol") == symbol).select("open_time").collect()
    return sorted(int((r[0] - hour(0)).total_seconds() // 3600) for r in rows)


def test_stages_alone_share_only_stored_tables(spark):
    wh = _warehouse(spark)
    offered = responses_df(spark, [(1, "DDD", hour(50), 200, candle_payload([(hour(0), "10", "16", "9", None, "1")]))])

    def stage(name, responses=None, run_id=1):
        return load.run_load(Warehouse(spark, wh.root), responses, run_id, stages=[name], raise_on_failed_checks=False)

    def counts():
        return [wh.read(t).count() for t in ("raw_klines", "fact_price_ohlcv", "mart_coin_hourly", "mart_top_movers")]

    assert stage("extract_raw", offered).raw_inserted_rows == 1 and counts() == [11, 0, 0, 0]
    stage("transform_fact")
    assert counts() == [11, 11, 0, 0]
    stage("build_marts")
    assert counts() == [11, 11, 11, 11]
    assert stage("quality_checks").failed_checks == ["null_close_price"]
    for name in load.STAGES:
        stage(name, offered)
        assert counts() == [11, 11, 11, 11]
    assert wh.read("quality_reports").count() == 5
    # Nothing is behind any more, so a further run reads no candles.
    assert load.Progress(wh).behind("build_marts") == [] == load.Progress(wh).behind("quality_checks")


def test_a_late_candle_rewrites_one_date_of_the_ranking_and_no_other_file(spark):
    wh = _warehouse(spark, GOLDEN + [("BBB", 30, 1, 2, 1, 1, 1)])
    load.rebuild(wh)
    files = lambda: {f for t in ("raw_klines", "fact_price_ohlcv", "mart_coin_hourly", "mart_top_movers")
                     for f in (x["f"] for x in wh.read(t).select(F.input_file_name().alias("f")).distinct().collect())}
    before = files()
    load.run_load(wh, responses_df(spark, [(1, "DDD", hour(50), 200, candle_payload([(hour(0), "10", "16", "9", "15", "1")]))]), run_id=1)
    gone = before - files()
    assert gone and all("mart_top_movers/open_date=2024-01-01" in f for f in gone)


def test_still_forming_candles_can_be_left_out(spark):
    wh = _warehouse(spark)
    forming = responses_df(spark, [(1, "DDD", hour(8.5), 200, candle_payload([(hour(h), "1", "2", "1", "1", "1") for h in (7, 8)]))])
    load.run_load(wh, forming, run_id=1, as_of=F.col("fetched_at"))
    assert _hours(wh, "DDD") == [7]
    load.run_load(wh, forming, run_id=2, as_of=hour(9) + dt.timedelta(microseconds=1))
    assert _hours(wh, "DDD") == [7, 8]
