"""Writes: first write wins, keyed upserts, re-ranking, the ledger and recovery."""

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from candela.operators import ranking
from candela.plans import load, warehouse
from candela.plans.warehouse import Warehouse
from candela.schemas import KEY
from tests.fixtures import GOLDEN, candle_payload, hour, raw_df, responses_df

RUN_TIME = dt.datetime(2024, 2, 1)


def _warehouse(spark, rows=GOLDEN):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="candela-wh-"))
    wh.setup()
    load.import_raw(wh, raw_df(spark, rows))
    load.rebuild(wh, RUN_TIME)
    return wh


def _snapshot(wh, table):
    return sorted(tuple(r) for r in wh.read(table).drop("open_date").collect())


def _offer(spark, *payloads):
    return responses_df(spark, [(i + 1, sym, hour(20 + i), 200, candle_payload(c))
                                for i, (sym, c) in enumerate(payloads)])


def test_reload_with_full_refresh_changes_nothing(spark):
    wh = _warehouse(spark)
    before = {t: _snapshot(wh, t) for t in ["raw_klines", "fact_price_ohlcv", "mart_top_movers"]}
    golden = [(hour(h), str(o), str(hi), str(lo), str(c), str(v)) for s, h, o, hi, lo, c, v in GOLDEN if s == "AAA"]
    out = load.run_load(wh, _offer(spark, ("AAA", golden)), run_id=1, full_refresh=True,
                        run_time=dt.datetime(2024, 3, 1))
    assert out.raw_inserted_rows == 0
    assert out.fact_affected_rows == 10
    assert {t: _snapshot(wh, t) for t in before} == before


def test_first_write_wins(spark):
    wh = _warehouse(spark)
    offered = _offer(spark, ("AAA", [(hour(0), "100", "112", "99", "999", "10"),
                                     (hour(7), "107", "110", "106", "108", "1"),
                                     (hour(7), "107", "110", "106", "109", "1")]))
    out = load.run_load(wh, offered, run_id=1, run_time=RUN_TIME)
    assert out.raw_inserted_rows == 1
    closes = {r["open_time"]: r["close_price"] for r in wh.read("raw_klines").where("symbol = 'AAA'").collect()}
    assert closes[hour(0)] == Decimal("110") and closes[hour(7)] == Decimal("108")
    again = load.run_load(wh, offered, run_id=2, run_time=RUN_TIME)
    assert again.raw_inserted_rows == 0


def test_late_candle_reranks_its_open_time(spark):
    wh = _warehouse(spark)
    load.run_load(wh, _offer(spark, ("DDD", [(hour(0), "10", "16", "9", "15", "1")])), run_id=1, run_time=RUN_TIME)
    ranks = {r["symbol"]: r["rank_by_change"]
             for r in wh.read("mart_top_movers").where(F.col("open_time") == hour(0)).collect()}
    assert ranks == {"DDD": 1, "AAA": 2, "BBB": 2, "CCC": 4}


def test_null_key_fails_and_writes_nothing(spark):
    wh = _warehouse(spark)
    before = _snapshot(wh, "raw_klines")
    from pyspark.sql.types import StructField, StructType

    from candela import schemas
    from tests.fixtures import raw_rows
    loose = StructType([StructField(f.name, f.dataType, True) for f in schemas.RAW_KLINES.fields])
    bad = spark.createDataFrame(raw_rows([(None, 30, 1, 1, 1, 1, 1)]), loose)
    with pytest.raises(Exception):
        load.import_raw(wh, bad)
    assert _snapshot(wh, "raw_klines") == before


def test_chunks_equal_all_at_once(spark):
    candles = [(hour(10 + h), "1", "2", "0.5", str(1 + h), "1") for h in range(6)]
    one = _warehouse(spark)
    load.run_load(one, _offer(spark, ("EEE", candles)), run_id=1, run_time=RUN_TIME)
    two = _warehouse(spark)
    load.run_load(two, _offer(spark, ("EEE", candles[:3])), run_id=1, run_time=RUN_TIME)
    load.run_load(two, _offer(spark, ("EEE", candles[3:])), run_id=2, run_time=RUN_TIME)
    for t in ["raw_klines", "fact_price_ohlcv", "mart_coin_hourly", "mart_top_movers"]:
        assert _snapshot(one, t) == _snapshot(two, t)


def test_rerun_after_stop_repairs_marts(spark):
    offered = _offer(spark, ("DDD", [(hour(0), "10", "16", "9", "15", "1")]))
    clean = _warehouse(spark)
    load.run_load(clean, offered, run_id=1, run_time=RUN_TIME)
    stopped = _warehouse(spark)
    load.run_load(stopped, offered, run_id=1, run_time=RUN_TIME, stages=("extract_raw",))
    assert stopped.read("fact_price_ohlcv").where("symbol = 'DDD'").count() == 0
    load.run_load(stopped, offered, run_id=2, run_time=RUN_TIME)
    for t in ["raw_klines", "fact_price_ohlcv", "mart_coin_hourly", "mart_top_movers"]:
        assert _snapshot(stopped, t) == _snapshot(clean, t)


def test_load_records_run_and_report(spark):
    wh = _warehouse(spark)
    load.run_load(wh, _offer(spark, ("DDD", [(hour(0), "10", "16", "9", "15", "1")])), run_id=7, run_time=RUN_TIME)
    ledger = load.refresh_ledger(wh).collect()
    assert [(r["run_id"], r["status"], r["raw_inserted_rows"]) for r in ledger] == [(7, "success", 1)]
    assert wh.read("quality_reports").where("run_id = 7").count() == 5
    assert sorted(tuple(r) for r in wh.read("raw_klines").select(*KEY).collect()) == sorted(
        tuple(r) for r in wh.read("fact_price_ohlcv").select(*KEY).collect())


def test_tables_answer_free_form_sql(spark):
    from candela.sources.tables import register_views
    from tests.conftest import data_dir
    wh = _warehouse(spark)
    wh.register_views(prefix="wh_")
    got = spark.sql("SELECT count(*) AS n FROM wh_fact_price_ohlcv WHERE price_change_pct IS NULL").first()["n"]
    assert got == 1
    register_views(spark, data_dir("sf0.001"), prefix="stored_")
    assert spark.sql("SELECT count(*) FROM stored_raw_klines").first()[0] > 0


def test_touched_date_refresh_equals_full_refresh(spark):
    offered = _offer(spark, ("DDD", [(hour(0), "10", "16", "9", "15", "1"), (hour(30), "1", "2", "0.5", "2", "1")]),
                     ("AAA", [(hour(6), "105", "108", "104", "106", "10")]))
    touched = _warehouse(spark)
    load.run_load(touched, offered, run_id=1, run_time=RUN_TIME)
    full = _warehouse(spark)
    load.run_load(full, offered, run_id=1, run_time=RUN_TIME, full_refresh=True)
    for t in ["raw_klines", "fact_price_ohlcv", "mart_coin_hourly", "mart_top_movers"]:
        rows = _snapshot(touched, t)
        assert rows == _snapshot(full, t)
        keys = [r[:3] for r in rows]
        assert len(keys) == len(set(keys))


def test_repeated_repair_changes_nothing(spark):
    wh = _warehouse(spark)
    before = {t: _snapshot(wh, t) for t in ["fact_price_ohlcv", "mart_coin_hourly", "mart_top_movers"]}
    load.rebuild(wh, dt.datetime(2030, 1, 1))
    assert {t: _snapshot(wh, t) for t in before} == before


@pytest.mark.parametrize("rows", [7, ranking.SLICE_ROWS])
def test_ranks_of_rows_placed_by_date_equal_the_joined_ranks(spark, monkeypatch, rows):
    monkeypatch.setattr(ranking, "SLICE_ROWS", rows)
    moves = [None, 0, 0, 1, -1, 2, 3, -3, 5, 8, -13, None, 0, 21]
    made = [(f"S{i}", dt.datetime(2024, 1, 1 + i % 3, i % 2), dt.date(2024, 1, 1 + i % 3), moves[i * 5 % 14]) for i in range(60)]
    made.append(("S60", dt.datetime(2024, 1, 9), dt.date(2024, 1, 9), 4))
    df = spark.createDataFrame(made, "symbol string, open_time timestamp_ntz, open_date date, move int").withColumn("move", F.col("move").cast("decimal(28,4)"))
    placed = ranking.rank_in_place(df, "move", "place", "open_date")
    joined = ranking.rank_by_magnitude(df, "move", "place").select(placed.columns)
    assert sorted(map(str, placed.collect())) == sorted(map(str, joined.collect()))


def test_ranked_rows_move_once_before_they_are_written(spark):
    df = spark.createDataFrame([("A", dt.datetime(2024, 1, 1), dt.date(2024, 1, 1), 1)], "symbol string, open_time timestamp_ntz, open_date date, move int")
    plan = ranking.rank_in_place(df, "move", "place", "open_date")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(open_date" in plan


def test_candles_are_stored_compactly_and_in_order_of_their_keys(spark):
    rows = [(f"S{i * 7 % 10}", i // 10 % 24, 1, 2, 1, 1 + i % 3, i) for i in range(240)]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="candela-wh-"))
    wh.setup()
    load.import_raw(wh, raw_df(spark, rows).repartition(5))
    load.rebuild(wh, RUN_TIME)
    for table in ["raw_klines", "fact_price_ohlcv", "mart_coin_hourly", "mart_top_movers"]:
        files = list(Path(wh.path(table)).rglob("*.parquet"))
        assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
        assert wh.read(table).count() == 240
    for file in Path(wh.path("raw_klines")).rglob("*.parquet"):
        keys = [tuple(row.values()) for row in pq.ParquetFile(file).read(KEY).to_pylist()]
        assert keys == sorted(keys)


def test_landed_answers_are_stored_compactly(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="candela-wh-"))
    wh.setup()
    answers = responses_df(spark, [(1, "AAA", hour(1), 200, candle_payload([(hour(0), "1", "2", "1", "2", "5")]))])
    load.fetch_and_land(wh, answers, lambda planned: planned.withColumn("end_time_ms", F.lit(None)).withColumn("as_of", F.lit(None)), run_id=1)
    file, = Path(wh.path("kline_responses")).rglob("*.parquet")
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
