"""Top movers: candles ranked within their open time by absolute percent change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.ranking import magnitude_order, rank_by_magnitude
from candela.schemas import KEY

TOP_MOVERS_COLUMNS = KEY + ["close_price", "price_change_pct", "volume", "rank_by_change"]


def mart_top_movers(fact: DataFrame) -> DataFrame:
    """Every fact row with ``rank_by_change`` within its open time (ties share, next skips)."""
    return rank_by_magnitude(fact, "price_change_pct", "rank_by_change").select(*TOP_MOVERS_COLUMNS)


def movement_rank(fact: DataFrame) -> DataFrame:
    """The same rank as a report, newest open times first, then by rank."""
    ranked = rank_by_magnitude(fact, "price_change_pct", "movement_rank")
    return (ranked.select("open_time", "symbol", "interval", "close_price", "price_change_pct",
                          "movement_rank")
            .orderBy(F.col("open_time").desc(), "movement_rank", "symbol", "interval"))


def top_price_movements(fact: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` largest absolute moves, sign kept; plans as a per-partition top-k."""
    return (fact.orderBy(*magnitude_order("price_change_pct"), *KEY).limit(limit)
            .select(*KEY, "price_change_pct"))


def latest_top_movers(fact: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` newest top-mover rows: latest open times first, then rank.

    They come from at most ``limit`` open times, so only those are ranked: the
    latest open times are a top-k over distinct times, and a semi-join with
    that bounded list (broadcast, at most ``limit`` rows) prunes the rest.
    """
    latest_times = (fact.select("open_time").distinct().orderBy(F.col("open_time").desc())
                    .limit(limit))
    recent = fact.join(F.broadcast(latest_times), on="open_time", how="left_semi")
    return (mart_top_movers(recent)
            .orderBy(F.col("open_time").desc(), "rank_by_change", "symbol", "interval")
            .limit(limit))


def top_movers_per_hour(fact: DataFrame, k: int = 3) -> DataFrame:
    """Rows ranked in the top ``k`` of their open time; ties may give more than ``k``."""
    ranked = rank_by_magnitude(fact, "price_change_pct", "rank_by_change")
    return ranked.where(F.col("rank_by_change") <= k).select(
        *KEY, "price_change_pct", "rank_by_change")
