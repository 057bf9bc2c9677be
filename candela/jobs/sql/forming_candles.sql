SELECT symbol, interval, open_time, created_at, close_time,
  CAST(floor((epoch_us(close_time) + 1000 - epoch_us(created_at)) / 1000) AS BIGINT) AS early_ms
FROM raw_klines WHERE created_at < close_time + INTERVAL 1 MILLISECOND
