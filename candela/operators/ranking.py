"""Ranking candles that share an open time by absolute percent change.

``rank()`` over ``PARTITION BY open_time`` would send every candle of one open
time to one task.  At the top of each day every series has a candle, so that
group grows with the number of series.  Instead the rank is computed in two
stages that stay balanced under skew:

1. count candles per (open_time, |change|) -- a partial aggregate, so a hot
   open time collapses map-side to its distinct magnitudes;
2. a window over those (much smaller) counts gives, per magnitude, one plus
   the number of candles ranked strictly ahead;
3. an equi-join on (open_time, magnitude) hands the rank back to each candle.
   The join key is finer than open_time, so hash partitioning spreads a hot
   open time over many tasks.

Ties share a rank and the next rank skips (1, 1, 3); NULL sorts first.

``rank_in_place`` gives the same ranks to rows that are written by date.  Joining the
ranks back would move every row twice, for the join and for the write.  Here rows move
once, to the task that writes their date; a heavy date is cut by magnitude into slices.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MISSING = -1  # join stand-in for a NULL magnitude; real magnitudes are >= 0
SLICE_ROWS = 1_000_000


def rank_by_magnitude(df: DataFrame, value: str, rank_col: str,
                      group_cols=("open_time",)) -> DataFrame:
    """Add ``rank_col``: rank within ``group_cols`` by ``abs(value)`` descending, NULL first."""
    group_cols = list(group_cols)
    keyed = df.withColumn("_mag", F.coalesce(F.abs(F.col(value)), F.lit(_MISSING)))
    counts = keyed.groupBy(*group_cols, "_mag").agg(F.count(F.lit(1)).alias("_n"))
    ahead = (Window.partitionBy(*group_cols)
             .orderBy((F.col("_mag") == _MISSING).desc(), F.col("_mag").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(
        *group_cols, "_mag",
        (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    return keyed.join(ranks, on=group_cols + ["_mag"], how="inner").drop("_mag")


def rank_in_place(df: DataFrame, value: str, rank_col: str, place: str, group_cols=("open_time",)) -> DataFrame:
    """The ranks of ``rank_by_magnitude``, with the rows of each ``place`` brought together.

    Every group lies within one ``place``.  A place of more than ``SLICE_ROWS`` rows is cut into slices of
    similar magnitudes, one task each; ranks continue from slice to slice.
    """
    magnitude, rows = F.abs(F.col(value)), F.count(F.lit(1))
    most = df.groupBy(place).agg(rows.alias("n")).agg(F.max("n")).first()[0] or 0
    slices = ceil(most / SLICE_ROWS)
    same, order = Window.partitionBy(place, *group_cols), magnitude.desc_nulls_first()
    if slices <= 1:
        return df.repartition(place).withColumn(rank_col, F.rank().over(same.orderBy(order)))

    shares = [i / slices for i in range(1, slices)]
    cuts = df.groupBy(place).agg(F.when(rows > SLICE_ROWS, F.percentile_approx(magnitude, shares, 1000)).alias("_cuts"))
    above = F.when(F.col("_cuts").isNotNull(), F.size(F.filter("_cuts", lambda cut: cut > magnitude))).otherwise(0)
    sliced = df.join(F.broadcast(cuts), on=place).withColumn("_slice", above).drop("_cuts")
    # One more row per group and slice tells how many rows of the group are in the slices before.
    ahead = F.sum("_n").over(same.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    marks = (sliced.groupBy(place, *group_cols, "_slice").agg(rows.alias("_n"))
             .select(place, *group_cols, "_slice", F.coalesce(ahead, F.lit(0)).alias("_ahead")))
    same = Window.partitionBy(place, *group_cols, "_slice")
    rank = F.rank().over(same.orderBy(F.col("_ahead").isNotNull(), order)) + F.max("_ahead").over(same)
    return (sliced.unionByName(marks, allowMissingColumns=True).repartition(place, "_slice")
            .withColumn(rank_col, rank.cast("int")).where(F.col("_ahead").isNull()).drop("_slice", "_ahead"))


def magnitude_order(value: str) -> list[Column]:
    """Sort order matching the rank: absolute value descending, NULL first."""
    return [F.abs(F.col(value)).desc_nulls_first()]
