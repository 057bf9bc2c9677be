"""Landed exchange responses: validation, decoding and candle offers.

A status-200 body is a JSON array of candles; each candle is a positional
array whose positions 0-6 are open time (epoch ms), open, high, low, close,
volume (decimal strings, close may be null) and close time (epoch ms).

The body is parsed once into ``array<array<variant>>``.  Variant keeps JSON
types, so validation can tell a decimal *string* from a number and an integer
time from a float, entirely in JVM expressions (no Python per row).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.timeconv import epoch_ms_to_timestamp
from candela.schemas import KEY, PRICE, VOLUME

OK_STATUS = 200
MIN_POSITIONS = 7
MEASURES = ["open_price", "high_price", "low_price", "close_price", "volume"]
_DECIMAL_TEXT = r"^-?[0-9]+([.][0-9]+)?$"


def candle_array(payload: Column) -> Column:
    """The body as ``array<array<variant>>``; NULL unless it is a JSON array.

    Elements that are not arrays become NULL elements.
    """
    return F.try_parse_json(payload).try_cast("array<array<variant>>")


def _kind(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v), F.lit("VOID"))


def element_is_valid(e: Column) -> Column:
    """True when a candle element has 7+ positions, integer times and decimal-string measures."""
    time_ok = (_kind(e[0]) == "BIGINT") & (_kind(e[6]) == "BIGINT")
    measures_ok = F.lit(True)
    for i in range(1, 6):
        kind = _kind(e[i])
        text = F.try_variant_get(e[i], "$", "string")
        measures_ok = measures_ok & ((kind == "VOID") | ((kind == "STRING") & text.rlike(_DECIMAL_TEXT)))
    return e.isNotNull() & (F.size(e) >= MIN_POSITIONS) & time_ok & measures_ok


def payload_is_valid(arr: Column) -> Column:
    """True when the parsed body is an array whose elements are all valid candles."""
    return arr.isNotNull() & F.forall(arr, element_is_valid)


def with_verdict(responses: DataFrame) -> DataFrame:
    """Add ``verdict`` (ok, empty, malformed, error_status) and ``candle_count``."""
    arr = candle_array(F.col("payload"))
    valid = payload_is_valid(arr)
    verdict = (
        F.when(F.col("http_status") != OK_STATUS, F.lit("error_status"))
        .when(~F.coalesce(valid, F.lit(False)), F.lit("malformed"))
        .when(F.size(arr) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return (
        responses.withColumn("verdict", verdict)
        .withColumn("candle_count",
                    F.when(F.col("verdict").isin("ok", "empty"), F.size(arr)).cast("int"))
    )


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id.  Rows sharing an id are identical landing copies,
    so any one of them stands for all; the partial aggregate collapses copies
    on the map side before the shuffle."""
    return responses.dropDuplicates(["response_id"])


def decode_candles(responses: DataFrame, strict: bool = True) -> DataFrame:
    """One row per element of every status-200 payload, with exact values.

    Keeps the response's columns and adds ``position`` (0-based), open/close
    times as UTC ``timestamp_ntz`` and the five measures as decimals.  With
    ``strict`` a malformed status-200 payload fails the job (``raise_error``);
    otherwise such responses give no rows.
    """
    ok = responses.where(F.col("http_status") == OK_STATUS)
    arr = candle_array(F.col("payload"))
    valid = payload_is_valid(arr)
    if strict:
        message = F.concat(F.lit("malformed candle payload in response "), F.col("response_id").cast("string"))
        checked = F.when(~F.coalesce(valid, F.lit(False)), F.raise_error(message)).otherwise(arr)
    else:
        checked = F.when(F.coalesce(valid, F.lit(False)), arr)
    exploded = ok.select("*", F.posexplode(checked).alias("position", "e"))
    values = [
        epoch_ms_to_timestamp(F.variant_get(F.col("e")[0], "$", "bigint")).alias("open_time"),
        epoch_ms_to_timestamp(F.variant_get(F.col("e")[6], "$", "bigint")).alias("close_time"),
    ]
    for i, name in enumerate(MEASURES, start=1):
        dtype = VOLUME if name == "volume" else PRICE
        values.append(F.variant_get(F.col("e")[i], "$", "string").cast(dtype).alias(name))
    keep = [c for c in responses.columns if c != "payload"]
    return exploded.select(*keep, F.col("position").cast("int").alias("position"), *values)


def offers(responses: DataFrame, strict: bool = True, copies: bool = False) -> DataFrame:
    """Candle offers: every element of a status-200 payload.

    ``copies=False`` counts landing copies of a response once.
    """
    src = responses if copies else distinct_responses(responses)
    return decode_candles(src, strict=strict)


def first_offers(offered: DataFrame) -> DataFrame:
    """The winning offer per candle key: earliest by fetched_at, response_id, position.

    ``min`` over a struct is a partial aggregate, so a key offered many times
    is reduced map-side before the shuffle.
    """
    order = ["fetched_at", "response_id", "position"]
    w = F.min(F.struct(*order, *MEASURES, "close_time")).alias("w")
    return offered.groupBy(*KEY).agg(w).select(
        *KEY, *[F.col("w")[c].alias(c) for c in order + MEASURES + ["close_time"]]
    )
