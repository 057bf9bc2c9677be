"""Per-symbol and per-series aggregates over stored candles.

All of these are hash aggregates with a map-side partial step, so a symbol
holding a large share of the rows is reduced locally before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.timeconv import timestamp_to_epoch_us


def exact_mean(total: Column, count: Column, scale: int) -> Column:
    """Mean ``total / count`` rounded to ``scale`` places, halves away from zero.

    Whole part and places come from divisions without remainder, and the last
    remainder decides the rounding, so the result is exact at every size.
    ``scale`` is 9 at most.
    """
    n, size = count.cast("decimal(20,0)"), F.abs(total).cast("decimal(38,8)")
    rest = size % n
    scaled = rest * F.lit(10**scale)
    last = scaled % n
    places = ((scaled - last) / n).cast("decimal(38,0)") + F.when(2 * last >= n, 1).otherwise(0)
    # One digit less than the most, so that the sum keeps all places.
    kind = f"decimal(37,{scale})"
    mean = ((size - rest) / n).cast(kind) + (places.cast("decimal(10,0)") / F.lit(10**scale)).cast(kind)
    return F.when(count > 0, F.when(total < 0, -mean).otherwise(mean)).cast(f"decimal(38,{scale})")


def latest_first_key(open_time: str = "open_time", tie: str = "interval") -> Column:
    """Ordering key whose minimum is the latest open time, smallest tie label on a tie."""
    return F.struct((-timestamp_to_epoch_us(F.col(open_time))).alias("t"), F.col(tie).alias("i"))


def candle_count_by_symbol(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("symbol").agg(F.count(F.lit(1)).alias("candle_count"))
            .orderBy(F.col("candle_count").desc(), F.col("symbol")))


def last_loaded_by_symbol(raw: DataFrame) -> DataFrame:
    return raw.groupBy("symbol").agg(F.max("open_time").alias("last_loaded"))


def avg_volume_by_symbol(fact: DataFrame) -> DataFrame:
    return fact.groupBy("symbol").agg(
        exact_mean(F.sum("volume"), F.count("volume"), 2).cast("decimal(31,2)").alias("avg_volume"))


def max_price_by_symbol(fact: DataFrame) -> DataFrame:
    return fact.groupBy("symbol").agg(F.max("high_price").alias("max_price"))


def raw_count_by_symbol(raw: DataFrame) -> DataFrame:
    return raw.groupBy("symbol").agg(F.count(F.lit(1)).alias("count"))


def symbol_summary(fact: DataFrame) -> DataFrame:
    """Candle count, latest open time, mean volume, highest price and latest close per symbol."""
    latest = F.min_by(F.col("close_price"), latest_first_key())
    return fact.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("candle_count"),
        F.max("open_time").alias("last_open_time"),
        exact_mean(F.sum("volume"), F.count("volume"), 2).cast("decimal(31,2)").alias("avg_volume"),
        F.max("high_price").alias("max_price"),
        latest.alias("latest_close"),
    )


def latest_candle(fact: DataFrame) -> DataFrame:
    """Newest candle per symbol over all intervals; the smallest interval label wins a tie."""
    row = F.min_by(F.struct("interval", "open_time", "close_price", "volume"), latest_first_key())
    return fact.groupBy("symbol").agg(row.alias("r")).select(
        "symbol", "r.interval", "r.open_time", "r.close_price", "r.volume")


def blended_symbols(raw: DataFrame) -> DataFrame:
    """Symbols stored under two or more interval labels."""
    per_series = raw.groupBy("symbol", "interval").agg(F.count(F.lit(1)).alias("n"))
    return (per_series.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("int").alias("interval_count"),
        F.array_sort(F.collect_list("interval")).alias("intervals"),
        F.sum("n").alias("candle_count"))
        .where(F.col("interval_count") >= 2))


def daily_vwap(raw: DataFrame, interval: str = "1h") -> DataFrame:
    """Volume-weighted average close and total volume per symbol and UTC day, over the candles of one interval.

    Candles without a close or a positive volume have no weight; the total counts every volume.
    """
    traded = F.col("close_price").isNotNull() & (F.col("volume") > 0)
    weight = F.when(traded, F.col("volume").cast("double"))
    return (raw.where(F.col("interval") == interval).groupBy("symbol", F.to_date("open_time").alias("open_date"))
            .agg((F.sum(F.col("close_price").cast("double") * weight) / F.sum(weight)).alias("vwap"),
                 F.sum("volume").cast("decimal(38,8)").alias("total_volume")))


def market_beta(fact: DataFrame, interval: str = "1h") -> DataFrame:
    """Slope and correlation of each symbol's percent changes against the market's mean change at the same open time.

    Both are NULL where the market's change never varies; the correlation also where the symbol's own never does.
    """
    moves = (fact.where((F.col("interval") == interval) & F.col("price_change_pct").isNotNull())
             .select("symbol", "open_time", F.col("price_change_pct").alias("own")))
    market = moves.groupBy("open_time").agg(exact_mean(F.sum("own"), F.count("own"), 8).alias("market"))
    x, y = F.col("market").cast("double"), F.col("own").cast("double")
    varies = lambda name: F.min(name) < F.max(name)
    return (moves.join(market, "open_time").groupBy("symbol")
            .agg(F.count("*").alias("candle_count"),
                 F.when(varies("market"), F.try_divide(F.covar_pop(y, x), F.var_pop(x))).alias("beta"),
                 F.when(varies("market") & varies("own"), F.try_divide(F.covar_pop(y, x), F.stddev_pop(y) * F.stddev_pop(x))).alias("correlation")))
