"""The load stream: restart from its checkpoint, replays, and equality with the batch load."""

import datetime as dt
import tempfile

import pytest
from candela.plans import load
from candela.plans.warehouse import Warehouse
from candela.streaming import load_stream
from tests.fixtures import GOLDEN, candle_payload, hour, raw_df, responses_df

RUN_TIME = dt.datetime(2024, 2, 1)


def _warehouse(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="candela-stream-"))
    wh.setup()
    load.import_raw(wh, raw_df(spark, GOLDEN))
    load.rebuild(wh, RUN_TIME)
    load_stream.seed_latest_candles(wh)
    return wh


def _responses(spark, start_id, sym, hours, close="1.5"):
    payload = candle_payload([(hour(h), "1", "2", "0.5", close, "3") for h in hours])
    return responses_df(spark, [(start_id, sym, hour(30 + start_id), 200, payload)])


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _snapshot(wh, table):
    return sorted(tuple(r) for r in wh.read(table).drop("open_date", "created_at").collect())


def test_restart_resumes_and_equals_batch(spark):
    landing = tempfile.mkdtemp(prefix="candela-landing-")
    first = _responses(spark, 1, "EEE", [0, 1, 2])
    second = _responses(spark, 2, "EEE", [2, 3], close="9")  # hour 2 again: the first offer wins
    late = _responses(spark, 3, "FFF", [0])  # a late candle for hour 0 re-ranks it

    streamed = _warehouse(spark)
    checkpoint = f"{streamed.root}/_checkpoints/load"
    _land(first, landing)
    load_stream.run_load_stream(spark, streamed, landing, checkpoint, max_files_per_trigger=1)
    _land(second, landing)
    _land(late, landing)
    # Restart from the checkpoint: only the two new files are read.
    load_stream.run_load_stream(spark, streamed, landing, checkpoint, max_files_per_trigger=1)
    # And once more with nothing new: nothing changes.
    before = {t: _snapshot(streamed, t) for t in ["raw_klines", "fact_price_ohlcv", "mart_top_movers"]}
    load_stream.run_load_stream(spark, streamed, landing, checkpoint)
    assert {t: _snapshot(streamed, t) for t in before} == before

    batch = _warehouse(spark)
    load.run_load(batch, first.unionByName(second).unionByName(late), run_id=1, run_time=RUN_TIME)
    for t in ["raw_klines", "fact_price_ohlcv", "mart_coin_hourly", "mart_top_movers"]:
        assert _snapshot(streamed, t) == _snapshot(batch, t)

    cursors = {(r["symbol"], r["interval"]): r["last_open_time"] for r in streamed.read("series_cursors").collect()}
    assert cursors[("EEE", "1h")] == hour(3) and cursors[("AAA", "1h")] == hour(6)
    latest = {r["symbol"]: r["open_time"] for r in streamed.read("latest_candles").collect()}
    assert latest["FFF"] == hour(0) and latest["EEE"] == hour(3)
    runs = load.refresh_ledger(streamed).collect()
    assert len(runs) == 3 and all(r["status"] == "success" for r in runs)


def test_replayed_micro_batch_changes_nothing(spark):
    wh = _warehouse(spark)
    batch = _responses(spark, 1, "EEE", [0, 1])
    checkpoint = tempfile.mkdtemp(prefix="candela-checkpoint-")
    with open(f"{checkpoint}/metadata", "w") as file:  # as Spark writes it, with an id made up for the test
        file.write('{"id":"7b0b2b0e-8f0c-4d0a-9d0e-2f6f1f9a1c11"}')
    sink = load_stream.LoadStream(wh, checkpoint)
    sink(batch, 0)
    before = {t: _snapshot(wh, t) for t in ["raw_klines", "fact_price_ohlcv", "mart_top_movers", "series_cursors"]}
    sink(batch, 0)  # the same micro-batch again, as after a crash before its offset committed
    assert {t: _snapshot(wh, t) for t in before} == before
    assert load.refresh_ledger(wh).count() == 1
    assert wh.read("quality_reports").count() == 5


def test_a_new_checkpoint_gets_new_run_ids(spark):
    wh = _warehouse(spark)
    landing = tempfile.mkdtemp(prefix="candela-landing-")
    _land(_responses(spark, 1, "EEE", [0, 1]), landing)
    for name in ("first", "second"):
        load_stream.run_load_stream(spark, wh, landing, f"{wh.root}/_checkpoints/{name}")
    assert load.refresh_ledger(wh).count() == 2
