SELECT symbol, interval, first_open_time, last_open_time, candle_count,
  CAST(floor((epoch_us(last_open_time) - epoch_us(first_open_time)) / (len * 1000000::BIGINT)) + 1 AS BIGINT) AS expected_count,
  CAST(floor((epoch_us(last_open_time) - epoch_us(first_open_time)) / (len * 1000000::BIGINT)) + 1 - candle_count AS BIGINT) AS missing_count
FROM (SELECT symbol, interval, min(open_time) AS first_open_time, max(open_time) AS last_open_time, count(*) AS candle_count,
  CASE interval WHEN '1s' THEN 1 WHEN '1m' THEN 60 WHEN '15m' THEN 900 WHEN '1h' THEN 3600 WHEN '4h' THEN 14400 WHEN '1d' THEN 86400 END AS len FROM raw_klines GROUP BY symbol, interval)
