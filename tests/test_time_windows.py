"""Reports over spans of time, against small hand-made rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from candela.operators.aggregates import exact_mean, market_beta
from candela.operators.facts import fact_rows
from candela.operators.series import max_drawdown, rolling_24h_ticker
from tests.fixtures import hour, raw_df


def test_ticker_covers_24_hours_across_midnight_and_gaps(spark):
    rows = raw_df(spark, [
        ("AAA", 3, 100, 130, 90, 110, 1),
        ("AAA", 20, 110, 150, 100, 120, 2),
        ("AAA", 27, 120, 125, None, 60, None),   # hour 3 is 24 hours old: out
        ("AAA", 44, 0, None, None, None, -1),    # hour 20 is out, hour 27 in
        ("AAA", 92, 0, 2, 1, 1, None),           # alone, with a zero open
        ("BBB", 20, 5, 6, 4, 5, 9),
    ])
    got = {(r["symbol"], r["open_time"]): tuple(r)[3:] for r in rolling_24h_ticker(rows).collect()}
    d = Decimal
    assert got == {
        ("AAA", hour(3)): (d(10), d(130), d(90), d(1), 1),
        ("AAA", hour(20)): (d(20), d(150), d(90), d(3), 2),
        ("AAA", hour(27)): (d("-45.4545"), d(150), d(100), d(2), 2),
        ("AAA", hour(44)): (None, d(125), None, d(-1), 2),
        ("AAA", hour(92)): (None, d(2), d(1), None, 1),
        ("BBB", hour(20)): (d(0), d(6), d(4), d(9), 1),
    }


def test_drawdown_spans_days_and_takes_the_earliest_of_ties(spark):
    closes = {0: 50, 5: 100, 7: 100, 30: 80, 60: 60, 61: 90, 90: 60, 200: 99}
    rows = raw_df(spark, [("AAA", h, 1, 1, 1, c, 1) for h, c in closes.items()]
                  + [("UP", h, 1, 1, 1, 1 + h, 1) for h in (0, 40)] + [("NIL", 0, 1, 1, 1, 0, 1), ("NIL", 1, 1, 1, 1, None, 1)])
    got = {r["symbol"]: tuple(r)[2:] for r in max_drawdown(rows).collect()}
    assert got == {"AAA": (Decimal(40), hour(5), Decimal(100), hour(60), Decimal(60)),
                   "UP": (Decimal(0), hour(0), Decimal(1), hour(0), Decimal(1))}


def test_mean_change_keeps_eight_places(spark):
    sums = spark.sql("SELECT CAST(3.00020001 AS DECIMAL(38,8)) AS total, 3L AS n")
    row = sums.select(exact_mean(F.col("total"), F.col("n"), 8).alias("m")).first()
    assert row["m"] == Decimal("1.00006667")
    rows = [("AAA", 0, 3, 3, 3, 4, 1), ("BBB", 0, 7, 7, 7, 8, 1), ("AAA", 1, 3, 3, 3, 5, 1)]
    beta = {r["symbol"]: r["beta"] for r in market_beta(fact_rows(raw_df(spark, rows))).collect()}
    market = [(33.3333 + 14.2857) / 2, 66.6667]
    assert abs(beta["AAA"] - (66.6667 - 33.3333) / (market[1] - market[0])) < 1e-12 and beta["BBB"] is None
