SELECT symbol, interval, open_time, close_price, price_change_pct, volume, rank_by_change FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY open_time ORDER BY abs(price_change_pct) DESC NULLS FIRST) AS INTEGER) AS rank_by_change
  FROM (SELECT *, CASE WHEN open_price <> 0 THEN CAST(CAST(sign(CAST(close_price * 100000000 AS HUGEINT) - CAST(open_price * 100000000 AS HUGEINT)) * sign(CAST(open_price * 100000000 AS HUGEINT)) * ((2 * abs(CAST(close_price * 100000000 AS HUGEINT) - CAST(open_price * 100000000 AS HUGEINT)) * 1000000 + abs(CAST(open_price * 100000000 AS HUGEINT))) // (2 * abs(CAST(open_price * 100000000 AS HUGEINT)))) AS DECIMAL(24,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(28,4)) END AS price_change_pct FROM raw_klines))
ORDER BY open_time DESC, rank_by_change, symbol, interval LIMIT 10
