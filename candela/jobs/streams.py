"""Streaming jobs over the landed responses and run events of a tables folder.

Each job builds a fresh warehouse with the tables that its result needs from
the stored candles, then runs its stream to the end of the landed data with an
``availableNow`` trigger and a checkpoint in the warehouse folder, and
returns the table the stream maintains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.plans import load, upserts
from candela.plans.warehouse import Warehouse, new_work_folder
from candela.schemas import KEY
from candela.sources.tables import read_raw_klines, table_path
from candela.streaming import load_stream


def _streamed(spark: SparkSession, tables_dir: str, purpose: str, stages=load.STAGES) -> Warehouse:
    """A warehouse of the stored candles after the load stream, which ran these ``stages`` for every micro-batch.

    A failed check is recorded per micro-batch in the ledger and ``quality_reports``.
    """
    wh = Warehouse(spark, new_work_folder(spark, purpose))
    wh.setup()
    load.import_raw(wh, read_raw_klines(spark, tables_dir))
    load_stream.seed_latest_candles(wh)
    load_stream.run_load_stream(spark, wh, table_path(tables_dir, "kline_responses"), f"{wh.root}/_checkpoints/load",
                                stages=stages, raise_on_failed_checks=False)
    return wh


def stream_load_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after streaming every landed response through the load."""
    return _streamed(spark, tables_dir, "stream-load").read("fact_price_ohlcv").select(*KEY, *upserts.FACT_VALUES)


def stream_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series latest stored open time, kept current by the load stream."""
    return _streamed(spark, tables_dir, "stream-cursors", ["extract_raw"]).read("series_cursors")


def stream_latest_candle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored candle per symbol, kept current by the load stream."""
    return _streamed(spark, tables_dir, "stream-latest", ["extract_raw"]).read("latest_candles")


def stream_mart_top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-movers mart after streaming, late candles re-ranking their open times."""
    wh = _streamed(spark, tables_dir, "stream-movers", ["extract_raw", "transform_fact", "build_marts"])
    return wh.read("mart_top_movers").select(*KEY, *upserts.TOP_MOVERS_VALUES)


def stream_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report of the last streamed micro-batch."""
    wh = _streamed(spark, tables_dir, "stream-quality", ["extract_raw", "transform_fact", "quality_checks"])
    reports = wh.read("quality_reports")
    last = reports.select(F.max("run_id")).scalar()
    return reports.where(F.col("run_id") == last).select("ordinal", "check", "status")


def stream_run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run ledger maintained from run events read as a stream."""
    wh = Warehouse(spark, new_work_folder(spark, "stream-ledger"))
    wh.setup()
    load_stream.run_ledger_stream(spark, wh, table_path(tables_dir, "run_events"),
                                  f"{wh.root}/_checkpoints/ledger")
    return wh.read("pipeline_runs")


def stream_response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses without usable candles, routed to quarantine as they stream in."""
    wh = Warehouse(spark, new_work_folder(spark, "stream-quarantine"))
    wh.setup()
    load_stream.run_quarantine_stream(spark, wh, table_path(tables_dir, "kline_responses"),
                                      f"{wh.root}/_checkpoints/quarantine")
    return wh.read("response_quarantine")
