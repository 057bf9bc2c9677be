SELECT symbol, interval, open_time, close_price, previous_close_price,
  CASE WHEN previous_close_price <> 0 THEN CAST(CAST(sign(CAST(close_price * 100000000 AS HUGEINT) - CAST(previous_close_price * 100000000 AS HUGEINT)) * sign(CAST(previous_close_price * 100000000 AS HUGEINT)) * ((2 * abs(CAST(close_price * 100000000 AS HUGEINT) - CAST(previous_close_price * 100000000 AS HUGEINT)) * 1000000 + abs(CAST(previous_close_price * 100000000 AS HUGEINT))) // (2 * abs(CAST(previous_close_price * 100000000 AS HUGEINT)))) AS DECIMAL(24,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(28,4)) END AS return_pct
FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol, interval ORDER BY open_time) AS previous_close_price FROM raw_klines)
