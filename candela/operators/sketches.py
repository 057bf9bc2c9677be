"""Approximate aggregates for dashboards: quantiles and distinct counts.

Both are mergeable sketches (Greenwald-Khanna summaries for
``percentile_approx``, HyperLogLog++ for ``approx_count_distinct``), so they
run as partial aggregates and a heavy symbol or day is summarised map-side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.5, 0.9, 0.99]


def approx_move_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol: exact count and approximate p50/p90/p99 of |percent change|.

    ``accuracy`` 10000 bounds the rank error by n / 10000.
    """
    mag = F.abs(F.col("price_change_pct"))
    qs = F.percentile_approx(mag, QUANTILES, accuracy)
    return (fact.where(F.col("price_change_pct").isNotNull())
            .groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
            .select("symbol", "n", *[F.col("q")[i].cast("decimal(28,4)").alias(name)
                                     for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_active_symbols_daily(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC open date: approximate distinct symbols and series, exact row count."""
    return raw.groupBy(F.to_date("open_time").alias("open_date")).agg(
        F.approx_count_distinct("symbol", rsd).alias("symbols"),
        # A struct key hashes poorly in the sketch (the same series pairs collide
        # every day); a 64-bit hash of both fields keeps them apart.
        F.approx_count_distinct(F.xxhash64("symbol", "interval"), rsd).alias("series"),
        F.count(F.lit(1)).alias("rows"))
