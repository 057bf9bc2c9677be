"""Reports over hand-built candles with known answers."""

from decimal import Decimal

from pyspark.sql import functions as F

from candela.operators import aggregates, movers, series
from candela.operators.facts import fact_rows
from tests.fixtures import GOLDEN, hour, raw_df

# symbol, hour -> (change, pct, rank, prev, diff, avg5 rounded to 6 places)
EXPECTED = {
    ("AAA", 0): ("10", "10.0000", 1, None, None, "110"),
    ("AAA", 1): ("-11", "-10.0000", 3, "110", "-11", "104.5"),
    ("AAA", 2): ("0", "0.0000", 1, "99", "0", "102.666667"),
    ("AAA", 3): ("3", "3.0303", 1, "99", "3", "102.5"),
    ("AAA", 4): ("3", "2.9412", 1, "102", "3", "103"),
    ("AAA", 6): ("2", "1.9048", 1, "105", "2", "102.4"),
    ("BBB", 0): ("-5", "-10.0000", 1, None, None, "45"),
    ("BBB", 1): ("9", "20.0000", 2, "45", "9", "49.5"),
    ("CCC", 0): ("1", "5.0000", 3, None, None, "21"),
    ("CCC", 1): ("2", None, 1, "21", "-19", "11.5"),
}


def _key(r):
    return (r["symbol"], int((r["open_time"] - hour(0)).total_seconds() // 3600))


def _dec(x):
    return None if x is None else Decimal(x)


def test_fact_and_rank(spark):
    fact = fact_rows(raw_df(spark, GOLDEN))
    rows = movers.mart_top_movers(fact).join(fact.select("symbol", "open_time", "price_change"),
                                             on=["symbol", "open_time"]).collect()
    assert len(rows) == 10
    for r in rows:
        change, pct, rank, *_ = EXPECTED[_key(r)]
        assert r["price_change"] == _dec(change)
        assert r["price_change_pct"] == _dec(pct)
        assert r["rank_by_change"] == rank


def test_lag_and_moving_average(spark):
    rows = series.candle_indicators(fact_rows(raw_df(spark, GOLDEN))).collect()
    assert len(rows) == 10
    for r in rows:
        _, _, rank, prev, diff, avg = EXPECTED[_key(r)]
        assert r["previous_close_price"] == _dec(prev)
        assert r["price_diff_from_previous"] == _dec(diff)
        assert round(r["moving_avg_5"], 6) == _dec(avg)
        assert r["movement_rank"] == rank


def test_symbol_aggregates(spark):
    fact = fact_rows(raw_df(spark, GOLDEN))
    summary = {r["symbol"]: r for r in aggregates.symbol_summary(fact).collect()}
    assert {s: r["candle_count"] for s, r in summary.items()} == {"AAA": 6, "BBB": 2, "CCC": 2}
    assert {s: r["avg_volume"] for s, r in summary.items()} == {
        "AAA": Decimal("10.01"), "BBB": Decimal("1.01"), "CCC": Decimal("8.00")}
    assert {s: r["max_price"] for s, r in summary.items()} == {
        "AAA": Decimal("112"), "BBB": Decimal("55"), "CCC": Decimal("21")}
    assert {s: r["latest_close"] for s, r in summary.items()} == {
        "AAA": Decimal("107"), "BBB": Decimal("54"), "CCC": Decimal("2")}
    counts = [r["symbol"] for r in aggregates.candle_count_by_symbol(fact).collect()]
    assert counts[0] == "AAA"


def test_top_price_movements_and_latest_top_movers(spark):
    fact = fact_rows(raw_df(spark, GOLDEN))
    top = [_key(r) for r in movers.top_price_movements(fact, limit=4).collect()]
    assert top == [("CCC", 1), ("BBB", 1), ("AAA", 0), ("AAA", 1)]
    latest = [_key(r) for r in movers.latest_top_movers(fact, limit=6).collect()]
    assert latest == [("AAA", 6), ("AAA", 4), ("AAA", 3), ("AAA", 2), ("CCC", 1), ("BBB", 1)]


def test_top_movers_per_hour_keeps_ties(spark):
    rows = [("A", 0, 10, 11, 9, 11, 1), ("B", 0, 10, 11, 9, 9, 1), ("C", 0, 10, 11, 9, 10, 1)]
    ranked = movers.top_movers_per_hour(fact_rows(raw_df(spark, rows)), k=1).collect()
    assert sorted(r["symbol"] for r in ranked) == ["A", "B"]
    assert {r["rank_by_change"] for r in ranked} == {1}


def test_mixed_intervals_blend_in_symbol_order(spark):
    rows = GOLDEN + [("AAA", 0, 100, 160, 100, 150, 1, "1d")]
    fact = fact_rows(raw_df(spark, rows))
    ranked = {(r["symbol"], r["interval"]): r["rank_by_change"]
              for r in movers.mart_top_movers(fact).where(F.col("open_time") == hour(0)).collect()}
    assert ranked[("AAA", "1d")] == 1
    hist = series.close_lag_diff(fact).where((F.col("symbol") == "AAA") & (F.col("open_time") == hour(0)))
    prev = {r["interval"]: r["previous_close_price"] for r in hist.collect()}
    # Within a symbol, rows are ordered by open time, then interval label ("1d" < "1h").
    assert prev == {"1d": None, "1h": Decimal("150")}


def test_daily_vwap_weighs_closes_by_traded_volume(spark):
    raw = raw_df(spark, [("AAA", 0, 1, 1, 1, 10, 1), ("AAA", 1, 1, 1, 1, 20, 3), ("AAA", 2, 1, 1, 1, None, 5),
                         ("AAA", 3, 1, 1, 1, 99, -2), ("AAA", 4, 1, 1, 1, 99, None), ("AAA", 48, 1, 1, 1, 7, 0),
                         ("BBB", 0, 1, 1, 1, 5, None), ("BBB", 0, 1, 1, 1, 8, 4, "1d")])
    found = {(r["symbol"], r["open_date"]): (r["vwap"], r["total_volume"]) for r in aggregates.daily_vwap(raw).collect()}
    assert found == {("AAA", hour(0).date()): (17.5, Decimal(7)), ("AAA", hour(48).date()): (None, Decimal(0)),
                     ("BBB", hour(0).date()): (None, None)}


def test_market_beta_of_symbols_that_move_twice_as_much_or_not_at_all(spark):
    raw = raw_df(spark, [(sym, h, 100, 200, 1, 100 + k * move, 1) for h, move in enumerate([1, -2, 4]) for sym, k in [("AAA", 2), ("BBB", 1), ("CCC", 0)]]
                 + [("DDD", 9, 100, 101, 99, 101, 1)])
    found = {r["symbol"]: (r["candle_count"], *(None if x is None else round(x, 6) for x in (r["beta"], r["correlation"])))
             for r in aggregates.market_beta(fact_rows(raw)).collect()}
    assert found == {"AAA": (3, 2.0, 1.0), "BBB": (3, 1.0, 1.0), "CCC": (3, 0.0, None), "DDD": (1, None, None)}
