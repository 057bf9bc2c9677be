"""Approximate quantiles and distinct counts stay within their stated error."""

import math

from pyspark.sql import functions as F

from candela.jobs import analytics
from candela.operators.facts import fact_rows
from candela.sources.tables import read_raw_klines
from tests.conftest import data_dir


def test_quantile_ranks_within_one_percent(spark):
    folder = data_dir("sf0.01")
    got = {r["symbol"]: r for r in analytics.approx_move_quantiles(spark, folder).collect()}
    fact = fact_rows(read_raw_klines(spark, folder)).where(F.col("price_change_pct").isNotNull())
    values = {}
    for r in fact.select("symbol", F.abs("price_change_pct").alias("m")).collect():
        values.setdefault(r["symbol"], []).append(r["m"])
    assert set(got) == set(values)
    for sym, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[sym]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[sym][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_counts_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r["open_date"]: r for r in analytics.approx_active_symbols_daily(spark, folder).collect()}
    raw = read_raw_klines(spark, folder).withColumn("d", F.to_date("open_time"))
    exact = {r["d"]: r for r in raw.groupBy("d").agg(
        F.countDistinct("symbol").alias("s"), F.countDistinct("symbol", "interval").alias("p"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    good = sum(1 for d, e in exact.items()
               if abs(got[d]["symbols"] - e["s"]) <= 0.05 * e["s"] and abs(got[d]["series"] - e["p"]) <= 0.05 * e["p"])
    assert good >= 0.95 * len(exact)
    assert all(got[d]["rows"] == e["n"] for d, e in exact.items())
