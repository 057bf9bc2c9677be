SELECT open_time, count(*) FILTER (WHERE p > 0) AS advancing, count(*) FILTER (WHERE p < 0) AS declining,
  count(*) FILTER (WHERE p = 0) AS unchanged, count(*) FILTER (WHERE p IS NULL) AS unknown
FROM (SELECT open_time, CASE WHEN open_price <> 0 THEN CAST(CAST(sign(CAST(close_price * 100000000 AS HUGEINT) - CAST(open_price * 100000000 AS HUGEINT)) * sign(CAST(open_price * 100000000 AS HUGEINT)) * ((2 * abs(CAST(close_price * 100000000 AS HUGEINT) - CAST(open_price * 100000000 AS HUGEINT)) * 1000000 + abs(CAST(open_price * 100000000 AS HUGEINT))) // (2 * abs(CAST(open_price * 100000000 AS HUGEINT)))) AS DECIMAL(24,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(28,4)) END AS p FROM raw_klines WHERE interval = '1h') GROUP BY open_time
