"""Per-symbol and per-series row windows: previous close, moving average, returns.

Per-symbol reports order a symbol's rows by (open_time, interval) across all
its intervals and ignore time gaps.  The look-back uses the bucketed windows
of ``candela.operators.sequences`` so a heavy symbol is spread over many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.prices import percent_change
from candela.functions.timeconv import timestamp_to_epoch_us, utc_date
from candela.operators.ranking import rank_by_magnitude
from candela.operators.sequences import with_previous_values
from candela.schemas import CHANGE, KEY, PERCENT, SERIES

SYMBOL_ORDER = ["open_time", "interval"]
WINDOW_ROWS = 5


def _day() -> F.Column:
    return utc_date(F.col("open_time"))


def _moving_average(prev, current, scale: int = 12):
    """Mean of the non-NULL values among ``prev`` and ``current``, exact, rounded."""
    values = [prev[i] for i in range(WINDOW_ROWS - 1)] + [current]
    total = None
    count = None
    for v in values:
        t = F.coalesce(v, F.lit(0).cast("decimal(20,8)"))
        c = v.isNotNull().cast("int")
        total = t if total is None else total + t
        count = c if count is None else count + c
    return F.when(count > 0, F.round(total / count, scale)).cast(f"decimal({12 + scale},{scale})")


def with_symbol_history(fact: DataFrame) -> DataFrame:
    """Add ``previous_close_price`` and ``moving_avg_5`` per symbol in (open_time, interval) order."""
    hist = with_previous_values(fact, ["symbol"], SYMBOL_ORDER, ["close_price"], WINDOW_ROWS - 1, _day())
    prev = F.col("_prev_close_price")
    return hist.withColumns({
        "previous_close_price": prev[WINDOW_ROWS - 2],
        "moving_avg_5": _moving_average(prev, F.col("close_price")),
    }).drop("_prev_close_price")


def close_lag_diff(fact: DataFrame) -> DataFrame:
    hist = with_symbol_history(fact.select(*KEY, "close_price"))
    return hist.select(*KEY, "close_price", "previous_close_price",
                       (F.col("close_price") - F.col("previous_close_price")).cast(CHANGE)
                       .alias("close_price_diff"))


def moving_avg_5(fact: DataFrame) -> DataFrame:
    hist = with_symbol_history(fact.select(*KEY, "close_price"))
    return hist.select(*KEY, "close_price", "moving_avg_5")


def candle_indicators(fact: DataFrame) -> DataFrame:
    """Previous close, change from it, five-row average and movement rank per candle."""
    ranked = rank_by_magnitude(fact.select(*KEY, "close_price", "price_change_pct"),
                               "price_change_pct", "movement_rank")
    hist = with_symbol_history(ranked)
    return hist.select(*KEY, "close_price", "previous_close_price",
                       (F.col("close_price") - F.col("previous_close_price")).cast(CHANGE)
                       .alias("price_diff_from_previous"),
                       "moving_avg_5", "movement_rank")


def close_to_close_return(raw: DataFrame) -> DataFrame:
    """Percent change of each close from the previous close of the same series."""
    hist = with_previous_values(raw.select(*KEY, "close_price"), SERIES, ["open_time"],
                                ["close_price"], 1, _day())
    prev = F.col("_prev_close_price")[0]
    return hist.select(*KEY, "close_price", prev.alias("previous_close_price"),
                       percent_change(F.col("close_price"), prev).alias("return_pct"))


def rolling_24h_ticker(raw: DataFrame, interval: str = "1h") -> DataFrame:
    """Change, high, low and volume of each symbol over the 24 hours up to every candle of one interval.

    The window goes by time, not by rows, so missing candles are not made up for
    by older ones.  It always covers the start of the candle's own day and the end
    of the day before.  Every candle is therefore copied into the next day, moved
    by 24 hours, and two running aggregates per (symbol, day) give both parts: one
    forwards over the day's own candles, one backwards over the copies.  A busy
    symbol spreads over its days, and the cost doesn't depend on the interval.
    """
    rows = raw.where(F.col("interval") == interval)
    day = F.expr("INTERVAL 24 HOURS")
    own = rows.select("symbol", "open_time", F.col("open_time").alias("at"), F.lit(0).alias("copy"),
                      "open_price", "high_price", "low_price", "close_price", "volume")
    copies = own.withColumn("at", F.col("open_time") + day).withColumn("copy", F.lit(1))
    both = own.unionByName(copies).withColumn("day", utc_date(F.col("at")))
    part = Window.partitionBy("symbol", "day")
    so_far = Window.unboundedPreceding, Window.currentRow
    forwards = part.orderBy("at", "copy").rowsBetween(*so_far)
    # Backwards, a copy at exactly the candle's time is 24 hours old: it comes after the candle and doesn't count.
    backwards = part.orderBy(F.col("at").desc(), "copy").rowsBetween(*so_far)

    def parts(copy, window, earliest):
        of = lambda value: F.when(F.col("copy") == copy, value)
        return [earliest(of(F.struct("open_price")), ignorenulls=True).over(window), F.max(of(F.col("high_price"))).over(window),
                F.min(of(F.col("low_price"))).over(window), F.sum(of(F.col("volume"))).over(window),
                F.count(of(F.lit(1))).over(window)]

    names = ["open", "high", "low", "volume", "n"]
    found = both.select("*", *[c.alias(f"own_{n}") for n, c in zip(names, parts(0, forwards, F.first))],
                        *[c.alias(f"old_{n}") for n, c in zip(names, parts(1, backwards, F.last))]).where("copy = 0")
    first = F.coalesce("old_open", "own_open")["open_price"]
    # One digit less than the most, so that their sum keeps all 8 places.
    own_volume, old_volume = (F.coalesce(c, F.lit(0)).cast("decimal(37,8)") for c in ("own_volume", "old_volume"))
    volume = F.when(F.coalesce("own_volume", "old_volume").isNotNull(), own_volume + old_volume)
    return found.select("symbol", "open_time", "close_price", percent_change(F.col("close_price"), first).alias("change_pct_24h"),
                        F.greatest("own_high", "old_high").alias("high_24h"), F.least("own_low", "old_low").alias("low_24h"),
                        volume.cast("decimal(38,8)").alias("volume_24h"), (F.col("own_n") + F.col("old_n")).alias("candle_count"))


def max_drawdown(raw: DataFrame) -> DataFrame:
    """The largest percentage fall of each series' close from an earlier high, with its peak and trough.

    The running maximum is taken within days.  The highest close before a day
    comes from a table of one row per series and day, so only that is windowed
    per whole series.
    """
    rows = raw.where(F.col("close_price") > 0).select(*SERIES, "open_time", "close_price", _day().alias("day"))
    # The larger of two such structs has the higher close, or the earlier time of equal ones.
    high = F.struct(F.col("close_price").alias("close"), (-timestamp_to_epoch_us(F.col("open_time"))).alias("before"),
                    F.col("open_time").alias("at"))
    earlier = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*SERIES, "day").agg(F.max(high).alias("high"))
               .select(*SERIES, "day", F.max("high").over(earlier).alias("carried")))
    within = Window.partitionBy(*SERIES, "day").orderBy("open_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = rows.withColumn("peak", F.max(high).over(within)).join(carried, [*SERIES, "day"])
    peaks = peaks.withColumn("peak", F.greatest("peak", "carried"))
    fall = (-percent_change(F.col("close_price"), F.col("peak.close"))).cast(PERCENT)
    worst = F.max(F.struct(fall.alias("fall"), (-timestamp_to_epoch_us(F.col("open_time"))).alias("before"), "open_time",
                           "close_price", "peak")).alias("w")
    return peaks.groupBy(*SERIES).agg(worst).select(
        *SERIES, F.col("w.fall").alias("drawdown_pct"), F.col("w.peak.at").alias("peak_open_time"),
        F.col("w.peak.close").alias("peak_close"), F.col("w.open_time").alias("trough_open_time"),
        F.col("w.close_price").alias("trough_close"))
