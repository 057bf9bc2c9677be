"""Load planning: cursors, symbol universes, next requests and extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import ingest
from candela.plans.warehouse import Warehouse, new_work_folder
from candela.sources import responses as resp
from candela.sources.tables import read_kline_responses, read_load_settings, read_raw_klines


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored open time per stored or requested series."""
    return ingest.high_water_mark(read_raw_klines(spark, tables_dir), read_load_settings(spark, tables_dir))


def resume_cursor_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored series, the cursor in epoch ms and the next start bound."""
    return ingest.resume_cursor_ms(read_raw_klines(spark, tables_dir))


def symbol_universe_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored candles limited to each setting's symbol list and interval."""
    return ingest.symbol_universe_filter(read_raw_klines(spark, tables_dir),
                                         read_load_settings(spark, tables_dir))


def next_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next exchange request per setting and listed symbol."""
    return ingest.next_requests(read_raw_klines(spark, tables_dir), read_load_settings(spark, tables_dir))


def incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candles one hourly load takes per series (100 after the cursor)."""
    return ingest.incremental_extract(read_raw_klines(spark, tables_dir),
                                      read_kline_responses(spark, tables_dir))


def uncapped_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed candle after each series' cursor, without a cap."""
    return ingest.uncapped_backfill(read_raw_klines(spark, tables_dir),
                                    read_kline_responses(spark, tables_dir))


def catch_up_run_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of 100 candles needed per series to take the whole feed."""
    return ingest.catch_up_run_count(read_raw_klines(spark, tables_dir),
                                     read_kline_responses(spark, tables_dir))


def response_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed response with its verdict: ok, empty, malformed or error_status.

    The scan is staged in a fresh work folder, and responses whose verdict is
    not ``ok`` are set aside in its ``response_quarantine`` table with the
    verdict as the reason.
    """
    scanned = resp.with_verdict(resp.distinct_responses(read_kline_responses(spark, tables_dir))).select(
        "response_id", "run_id", "symbol", "interval", "start_time_ms", "candle_limit",
        "fetched_at", "http_status", "verdict", "candle_count")
    wh = Warehouse(spark, new_work_folder(spark, "scan"))
    wh.setup()
    staged = wh.stage(scanned, "scan")
    wh.append("response_quarantine", staged.where(F.col("verdict") != "ok").withColumnRenamed("verdict", "reason"))
    return staged


def candle_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle rows decoded from every status-200 payload; a malformed one fails the job."""
    decoded = resp.offers(read_kline_responses(spark, tables_dir), strict=True)
    return decoded.select("response_id", "position", "symbol", "interval", "open_time",
                          *resp.MEASURES, "close_time")
