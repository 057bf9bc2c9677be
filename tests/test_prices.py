"""Percent change is exact: it equals 80-digit decimal arithmetic rounded half away from zero."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from candela.functions.prices import percent_change, price_change

EDGE_CASES = [
    ("3", "4", "33.3333"),
    ("200000", "200000.1", "0.0001"),
    ("200000", "199999.9", "-0.0001"),
    ("200000", "200000.09999999", "0.0000"),
    ("0.00000001", "1", "9999999900.0000"),
    ("1.28", "1.29", "0.7813"),
    ("999999999999.99999999", "999999499999.99999999", "-0.0001"),
    ("100000000000.00000001", "100000050000.00000001", "0.0000"),
    ("0", "5", None),
    (None, "5", None),
    ("5", None, None),
]


def _exact(o, c):
    with localcontext() as ctx:
        ctx.prec = 80
        return ((Decimal(c) - Decimal(o)) / Decimal(o) * 100).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def _frame(spark, pairs):
    return spark.createDataFrame(
        [(None if o is None else Decimal(o), None if c is None else Decimal(c)) for o, c in pairs],
        "o decimal(20,8), c decimal(20,8)")


def test_edge_cases(spark):
    df = _frame(spark, [(o, c) for o, c, _ in EDGE_CASES])
    got = [r[0] for r in df.select(percent_change(F.col("c"), F.col("o"))).collect()]
    assert got == [None if e is None else Decimal(e) for _, _, e in EDGE_CASES]


def test_random_pairs_match_exact_arithmetic(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(3000):
        o = Decimal(rng.randint(1, 10 ** 14)) / Decimal(10 ** 8)
        c = Decimal(rng.randint(1, 10 ** 14)) / Decimal(10 ** 8)
        pairs.append((str(o), str(c)))
    got = _frame(spark, pairs).select(percent_change(F.col("c"), F.col("o"))).collect()
    assert [r[0] for r in got] == [_exact(o, c) for o, c in pairs]


@pytest.mark.parametrize(("o", "c", "want"), [("100", "110", "10"), (None, "1", None), ("1.5", "1", "-0.5")])
def test_price_change(spark, o, c, want):
    row = _frame(spark, [(o, c)]).select(price_change(F.col("o"), F.col("c"))).first()
    assert row[0] == (None if want is None else Decimal(want))
