SELECT symbol, interval, open_time, close_time, open_price, high_price, low_price, close_price, volume, CAST(close_price - open_price AS DECIMAL(21,8)) AS price_change, CASE WHEN open_price <> 0 THEN CAST(CAST(sign(CAST(close_price * 100000000 AS HUGEINT) - CAST(open_price * 100000000 AS HUGEINT)) * sign(CAST(open_price * 100000000 AS HUGEINT)) * ((2 * abs(CAST(close_price * 100000000 AS HUGEINT) - CAST(open_price * 100000000 AS HUGEINT)) * 1000000 + abs(CAST(open_price * 100000000 AS HUGEINT))) // (2 * abs(CAST(open_price * 100000000 AS HUGEINT)))) AS DECIMAL(24,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(28,4)) END AS price_change_pct FROM raw_klines
