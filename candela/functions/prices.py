"""Exact decimal price arithmetic.

Percent change is computed in decimals, never in floating point.  Both operands
are widened to decimal(38,18); Spark then divides with a 38-digit context and
rounds the ratio half-up (away from zero) to 6 places, which is exactly a
percentage rounded to 4 places.  Multiplying by 100 is then an exact shift.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.schemas import CHANGE, PERCENT

_WIDE = "decimal(38,18)"


def price_change(open_price: Column, close_price: Column) -> Column:
    """Close minus open; NULL when either is NULL."""
    return (close_price - open_price).cast(CHANGE)


def percent_change(new: Column, base: Column) -> Column:
    """(new - base) / base * 100, exact, rounded to 4 places half away from zero.

    NULL when base is 0 or either operand is NULL.
    """
    b = base.cast(_WIDE)
    n = new.cast(_WIDE)
    ratio = (n - b) / b
    return F.when(b != 0, F.round(ratio * F.lit(100), 4)).cast(PERCENT)

