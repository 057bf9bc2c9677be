"""Column expressions shared by the operators; all are built-in Spark expressions."""
from candela.functions.prices import percent_change, price_change
from candela.functions.symbols import parse_symbol_list
from candela.functions.timeconv import epoch_ms_to_timestamp, timestamp_to_epoch_ms, utc_date

__all__ = [
    "epoch_ms_to_timestamp",
    "parse_symbol_list",
    "percent_change",
    "price_change",
    "timestamp_to_epoch_ms",
    "utc_date",
]
