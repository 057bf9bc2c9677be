SELECT symbol, interval, count(*) AS candle_count,
  CAST(floor(max(epoch_us(created_at) - epoch_us(close_time)) / 1000000) AS BIGINT) AS max_delay_seconds,
  count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(close_time) > 3600000000) AS late_rows,
  count(*) FILTER (WHERE created_at < close_time + INTERVAL 1 MILLISECOND) AS forming_rows
FROM raw_klines GROUP BY symbol, interval
