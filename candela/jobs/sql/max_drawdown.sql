WITH peaks AS (SELECT symbol, interval, open_time, close_price, max(close_price) OVER (PARTITION BY symbol, interval ORDER BY open_time) AS peak
  FROM raw_klines WHERE close_price > 0),
falls AS (SELECT *, -CASE WHEN CAST(peak * 100000000 AS HUGEINT) <> 0 THEN CAST(CAST(sign(CAST(close_price * 100000000 AS HUGEINT) - CAST(peak * 100000000 AS HUGEINT)) * sign(CAST(peak * 100000000 AS HUGEINT)) * ((2 * abs(CAST(close_price * 100000000 AS HUGEINT) - CAST(peak * 100000000 AS HUGEINT)) * 1000000 + abs(CAST(peak * 100000000 AS HUGEINT))) // (2 * abs(CAST(peak * 100000000 AS HUGEINT)))) AS DECIMAL(24,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(28,4)) END AS fall FROM peaks),
worst AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol, interval ORDER BY fall DESC, open_time) = 1)
SELECT w.symbol, w.interval, w.fall AS drawdown_pct, (SELECT min(r.open_time) FROM raw_klines r WHERE r.symbol = w.symbol AND r.interval = w.interval AND r.close_price = w.peak) AS peak_open_time,
  w.peak AS peak_close, w.open_time AS trough_open_time, w.close_price AS trough_close FROM worst w
