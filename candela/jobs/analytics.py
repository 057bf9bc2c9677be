"""Analytical reports over stored candles.

The fact rows are the stored raw candles with their price change; each report
derives them from ``raw_klines`` so it always reflects what is stored.
"""

from pyspark.sql import DataFrame, SparkSession

from candela.operators import aggregates, diagnostics, movers, series, sketches
from candela.operators.facts import fact_rows
from candela.sources.tables import read_raw_klines


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_rows(read_raw_klines(spark, tables_dir))


def candle_count_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact candles per symbol, largest first."""
    return aggregates.candle_count_by_symbol(_fact(spark, tables_dir))


def last_loaded_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored open time per symbol over all intervals."""
    return aggregates.last_loaded_by_symbol(read_raw_klines(spark, tables_dir))


def avg_volume_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean volume per symbol, two places."""
    return aggregates.avg_volume_by_symbol(_fact(spark, tables_dir))


def max_price_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest high price per symbol."""
    return aggregates.max_price_by_symbol(_fact(spark, tables_dir))


def raw_count_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per symbol, for inspection after a load."""
    return aggregates.raw_count_by_symbol(read_raw_klines(spark, tables_dir))


def symbol_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, latest time, mean volume, highest price and latest close per symbol."""
    return aggregates.symbol_summary(_fact(spark, tables_dir))


def latest_candle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest candle per symbol."""
    return aggregates.latest_candle(_fact(spark, tables_dir))


def blended_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols stored under several intervals, whose per-symbol reports blend series."""
    return aggregates.blended_symbols(read_raw_klines(spark, tables_dir))


def movement_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candle ranked within its open time by absolute percent change."""
    return movers.movement_rank(_fact(spark, tables_dir))


def top_price_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty largest absolute percent moves."""
    return movers.top_price_movements(_fact(spark, tables_dir))


def latest_top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest top-mover rows."""
    return movers.latest_top_movers(_fact(spark, tables_dir))


def top_movers_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top three movers of each open time, ties included."""
    return movers.top_movers_per_hour(_fact(spark, tables_dir))


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advancing, declining, unchanged and unknown candles per hourly open time."""
    return diagnostics.market_breadth(_fact(spark, tables_dir))


def close_lag_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous close per symbol and the difference from it."""
    return series.close_lag_diff(_fact(spark, tables_dir))


def moving_avg_5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-row moving average of close per symbol."""
    return series.moving_avg_5(_fact(spark, tables_dir))


def candle_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous close, change, moving average and movement rank per candle."""
    return series.candle_indicators(_fact(spark, tables_dir))


def close_to_close_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close percent return within each series."""
    return series.close_to_close_return(read_raw_klines(spark, tables_dir))


def approx_move_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of absolute percent change per symbol."""
    return sketches.approx_move_quantiles(_fact(spark, tables_dir))


def approx_active_symbols_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct symbols and series per day, with exact row counts."""
    return sketches.approx_active_symbols_daily(read_raw_klines(spark, tables_dir))


def daily_vwap(spark: SparkSession, tables_dir: str, interval: str = "1h") -> DataFrame:
    """Volume-weighted average close and total volume per symbol and UTC day."""
    return aggregates.daily_vwap(read_raw_klines(spark, tables_dir), interval)


def market_beta(spark: SparkSession, tables_dir: str, interval: str = "1h") -> DataFrame:
    """How strongly each symbol moves with the whole market."""
    return aggregates.market_beta(_fact(spark, tables_dir), interval)


def rolling_24h_ticker(spark: SparkSession, tables_dir: str, interval: str = "1h") -> DataFrame:
    """Change, high, low and volume of the 24 hours up to every candle."""
    return series.rolling_24h_ticker(read_raw_klines(spark, tables_dir), interval)


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest fall of each series from an earlier high."""
    return series.max_drawdown(read_raw_klines(spark, tables_dir))
