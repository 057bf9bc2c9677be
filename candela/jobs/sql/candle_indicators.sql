SELECT symbol, interval, open_time, close_price,
  lag(close_price) OVER w AS previous_close_price,
  CAST(close_price - lag(close_price) OVER w AS DECIMAL(21,8)) AS price_diff_from_previous,
  CASE WHEN count(close_price) OVER w5 > 0 THEN CAST(CAST(sign(sum(CAST(close_price * 100000000 AS HUGEINT)) OVER w5) * ((2 * abs(sum(CAST(close_price * 100000000 AS HUGEINT)) OVER w5) * 10000 + count(close_price) OVER w5) // (2 * count(close_price) OVER w5)) AS DECIMAL(30,0)) * CAST(0.000000000001 AS DECIMAL(13,12)) AS DECIMAL(24,12)) END AS moving_avg_5,
  CAST(rank() OVER (PARTITION BY open_time ORDER BY abs(price_change_pct) DESC NULLS FIRST) AS INTEGER) AS movement_rank
FROM (SELECT *, CASE WHEN open_price <> 0 THEN CAST(CAST(sign(CAST(close_price * 100000000 AS HUGEINT) - CAST(open_price * 100000000 AS HUGEINT)) * sign(CAST(open_price * 100000000 AS HUGEINT)) * ((2 * abs(CAST(close_price * 100000000 AS HUGEINT) - CAST(open_price * 100000000 AS HUGEINT)) * 1000000 + abs(CAST(open_price * 100000000 AS HUGEINT))) // (2 * abs(CAST(open_price * 100000000 AS HUGEINT)))) AS DECIMAL(24,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(28,4)) END AS price_change_pct FROM raw_klines)
WINDOW w AS (PARTITION BY symbol ORDER BY open_time, interval),
       w5 AS (PARTITION BY symbol ORDER BY open_time, interval ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
