"""Parsing of comma-separated symbol lists typed into load settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_symbol_list(text: Column) -> Column:
    """Split on commas, strip spaces and tabs, drop blanks, keep case, dedupe.

    Returns ``array<string>`` in first-seen order.
    """
    pieces = F.transform(F.split(text, ","), lambda p: F.regexp_replace(p, r"^[ \t]+|[ \t]+$", ""))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))
