"""Physical plans keep the properties the design relies on."""

import datetime as dt
import tempfile

import pytest

from candela.jobs import analytics, ingest
from candela.plans import load
from candela.plans.warehouse import Warehouse
from tests.conftest import data_dir
from tests.fixtures import GOLDEN, raw_df


def _plan(df, mode="formatted"):
    return df._jdf.queryExecution().executedPlan().toString() if mode == "executed" else \
        df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def test_scans_read_only_needed_columns(spark):
    plan = _plan(analytics.max_price_by_symbol(spark, data_dir("sf0.001")), "simple")
    assert "ReadSchema: struct<symbol:string,high_price:decimal(20,8)>" in plan


def test_top_k_per_series_is_limited_before_the_shuffle(spark):
    plan = _plan(ingest.incremental_extract(spark, data_dir("sf0.001")), "simple")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_bucketed_lookback_reuses_its_exchange(spark):
    df = analytics.close_lag_diff(spark, data_dir("sf0.001"))
    df.collect()
    assert "ReusedExchange" in _plan(df, "simple")


def test_upserts_read_only_touched_dates(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="candela-plan-"))
    wh.setup()
    load.import_raw(wh, raw_df(spark, GOLDEN))
    plan = _plan(wh.read("raw_klines", [dt.date(2024, 1, 1), dt.date(2024, 1, 9)]), "simple")
    # Only the folder of a touched date that exists is listed, and the scan is pruned to it.
    assert "InMemoryFileIndex(1 paths)" in plan and "open_date=2024-01-01" in plan
    assert "PartitionFilters: [" in plan


def test_symbol_windows_split_a_symbol_by_day(spark):
    plan = _plan(analytics.moving_avg_5(spark, data_dir("sf0.001")), "simple")
    # Row-level windows hash-partition by symbol and day bucket; only the small
    # tail table is windowed per whole symbol.
    assert "Exchange hashpartitioning(symbol" in plan
    assert any("_bucket" in line for line in plan.splitlines() if "Exchange hashpartitioning(symbol" in line)
