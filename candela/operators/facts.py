"""Fact rows: stored candles with their per-candle price change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.prices import percent_change, price_change
from candela.schemas import KEY

MEASURES = ["open_price", "high_price", "low_price", "close_price", "volume"]
FACT_COLUMNS = KEY + ["close_time"] + MEASURES + ["price_change", "price_change_pct"]


def with_price_change(candles: DataFrame) -> DataFrame:
    """Add ``price_change`` (close - open) and ``price_change_pct`` (exact, 4 places)."""
    return candles.withColumns({
        "price_change": price_change(F.col("open_price"), F.col("close_price")),
        "price_change_pct": percent_change(F.col("close_price"), F.col("open_price")),
    })


def fact_rows(raw: DataFrame) -> DataFrame:
    """One fact row per stored candle, in the fact table's column order."""
    return with_price_change(raw).select(*FACT_COLUMNS)
