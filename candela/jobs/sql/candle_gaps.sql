SELECT symbol, interval, prev_open_time, open_time AS next_open_time,
  CAST(floor((epoch_us(open_time) - epoch_us(prev_open_time)) / (len * 1000000::BIGINT)) - 1 AS BIGINT) AS missing_candles
FROM (SELECT symbol, interval, open_time, CASE interval WHEN '1s' THEN 1 WHEN '1m' THEN 60 WHEN '15m' THEN 900 WHEN '1h' THEN 3600 WHEN '4h' THEN 14400 WHEN '1d' THEN 86400 END AS len,
  lag(open_time) OVER (PARTITION BY symbol, interval ORDER BY open_time) AS prev_open_time FROM raw_klines)
WHERE len IS NOT NULL AND prev_open_time IS NOT NULL AND epoch_us(open_time) - epoch_us(prev_open_time) > len * 1000000::BIGINT::BIGINT
