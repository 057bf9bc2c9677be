SELECT symbol, interval, open_time, close_price, CASE WHEN count(close_price) OVER w5 > 0 THEN CAST(CAST(sign(sum(CAST(close_price * 100000000 AS HUGEINT)) OVER w5) * ((2 * abs(sum(CAST(close_price * 100000000 AS HUGEINT)) OVER w5) * 10000 + count(close_price) OVER w5) // (2 * count(close_price) OVER w5)) AS DECIMAL(30,0)) * CAST(0.000000000001 AS DECIMAL(13,12)) AS DECIMAL(24,12)) END AS moving_avg_5
FROM raw_klines WINDOW w5 AS (PARTITION BY symbol ORDER BY open_time, interval ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
