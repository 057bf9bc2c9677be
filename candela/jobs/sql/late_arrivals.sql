SELECT symbol, interval, open_time, close_time, created_at,
  CAST(floor((epoch_us(created_at) - epoch_us(close_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM raw_klines WHERE created_at > close_time + INTERVAL 24 HOUR
