WITH hourly AS (SELECT * FROM raw_klines WHERE interval = '1h'),
spans AS (SELECT a.symbol, a.open_time, a.close_price, min_by(struct_pack(p := b.open_price), b.open_time).p AS first_open, max(b.high_price) AS high_24h,
  min(b.low_price) AS low_24h, CAST(sum(b.volume) AS DECIMAL(38,8)) AS volume_24h, count(*) AS candle_count
  FROM hourly a JOIN hourly b ON b.symbol = a.symbol AND b.open_time > a.open_time - INTERVAL 24 HOUR AND b.open_time <= a.open_time
  GROUP BY ALL)
SELECT symbol, open_time, close_price, CASE WHEN CAST(first_open * 100000000 AS HUGEINT) <> 0 THEN CAST(CAST(sign(CAST(close_price * 100000000 AS HUGEINT) - CAST(first_open * 100000000 AS HUGEINT)) * sign(CAST(first_open * 100000000 AS HUGEINT)) * ((2 * abs(CAST(close_price * 100000000 AS HUGEINT) - CAST(first_open * 100000000 AS HUGEINT)) * 1000000 + abs(CAST(first_open * 100000000 AS HUGEINT))) // (2 * abs(CAST(first_open * 100000000 AS HUGEINT)))) AS DECIMAL(24,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(28,4)) END AS change_pct_24h, high_24h, low_24h, volume_24h, candle_count FROM spans
