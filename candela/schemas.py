"""Fixed schemas of the stored tables, landed responses and warehouse tables.

Tables are always read with one of these schemas; nothing is inferred.
Times are UTC wall-clock values without zone (``timestamp_ntz``).
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(20, 8)
VOLUME = DecimalType(28, 8)
CHANGE = DecimalType(21, 8)
PERCENT = DecimalType(28, 4)

KEY = ["symbol", "interval", "open_time"]
SERIES = ["symbol", "interval"]


def _f(name, dtype, nullable=True):
    return StructField(name, dtype, nullable)


RAW_KLINES = StructType([
    _f("id", LongType(), False),
    _f("symbol", StringType(), False),
    _f("interval", StringType(), False),
    _f("open_time", TimestampNTZType(), False),
    _f("open_price", PRICE),
    _f("high_price", PRICE),
    _f("low_price", PRICE),
    _f("close_price", PRICE),
    _f("volume", VOLUME),
    _f("close_time", TimestampNTZType()),
    _f("created_at", TimestampNTZType()),
])

KLINE_RESPONSES = StructType([
    _f("response_id", LongType(), False),
    _f("run_id", LongType()),
    _f("symbol", StringType(), False),
    _f("interval", StringType(), False),
    _f("start_time_ms", LongType()),
    _f("candle_limit", IntegerType(), False),
    _f("fetched_at", TimestampNTZType(), False),
    _f("http_status", IntegerType(), False),
    _f("payload", StringType()),
])

# Answers as a load run lands them: with the bounds that the request carried besides its start.
LANDED_RESPONSES = StructType(KLINE_RESPONSES.fields + [
    _f("end_time_ms", LongType()),
    _f("as_of", TimestampNTZType()),
])

RUN_EVENTS = StructType([
    _f("event_id", LongType(), False),
    _f("run_id", LongType(), False),
    _f("kind", StringType(), False),
    _f("event_time", TimestampNTZType(), False),
    _f("status", StringType(), False),
    _f("raw_inserted_rows", LongType()),
    _f("fact_affected_rows", LongType()),
    _f("mart_hourly_rows", LongType()),
    _f("mart_top_movers_rows", LongType()),
    _f("error_message", StringType()),
])

LOAD_SETTINGS = StructType([
    _f("setting_id", LongType(), False),
    _f("symbols", StringType(), False),
    _f("interval", StringType(), False),
    _f("candle_limit", IntegerType()),
    _f("as_of", TimestampNTZType()),
    _f("updated_at", TimestampNTZType(), False),
])

# Warehouse tables.  The four candle tables are partitioned by the UTC date of
# open_time, so that every open_time (the ranking group of the top-movers mart)
# lies inside one partition and a load rewrites only the dates it touches.
_CANDLE_KEY = [
    _f("symbol", StringType(), False),
    _f("interval", StringType(), False),
    _f("open_time", TimestampNTZType(), False),
]

WAREHOUSE_RAW = StructType(_CANDLE_KEY + [
    _f("open_price", PRICE),
    _f("high_price", PRICE),
    _f("low_price", PRICE),
    _f("close_price", PRICE),
    _f("volume", VOLUME),
    _f("close_time", TimestampNTZType()),
    _f("created_at", TimestampNTZType()),
    _f("open_date", DateType(), False),
])

WAREHOUSE_FACT = StructType(_CANDLE_KEY + [
    _f("close_time", TimestampNTZType()),
    _f("open_price", PRICE),
    _f("high_price", PRICE),
    _f("low_price", PRICE),
    _f("close_price", PRICE),
    _f("volume", VOLUME),
    _f("price_change", CHANGE),
    _f("price_change_pct", PERCENT),
    _f("created_at", TimestampNTZType()),
    _f("open_date", DateType(), False),
])

WAREHOUSE_MART_HOURLY = StructType(_CANDLE_KEY + [
    _f("close_price", PRICE),
    _f("volume", VOLUME),
    _f("price_change_pct", PERCENT),
    _f("created_at", TimestampNTZType()),
    _f("open_date", DateType(), False),
])

WAREHOUSE_MART_TOP_MOVERS = StructType(_CANDLE_KEY + [
    _f("close_price", PRICE),
    _f("price_change_pct", PERCENT),
    _f("volume", VOLUME),
    _f("rank_by_change", IntegerType()),
    _f("created_at", TimestampNTZType()),
    _f("open_date", DateType(), False),
])

PIPELINE_RUNS = StructType([
    _f("run_id", LongType(), False),
    _f("started_at", TimestampNTZType()),
    _f("finished_at", TimestampNTZType()),
    _f("status", StringType()),
    _f("raw_inserted_rows", LongType()),
    _f("fact_affected_rows", LongType()),
    _f("mart_hourly_rows", LongType()),
    _f("mart_top_movers_rows", LongType()),
    _f("error_message", StringType()),
])

QUALITY_REPORT = StructType([
    _f("ordinal", IntegerType(), False),
    _f("check", StringType(), False),
    _f("status", StringType(), False),
])
