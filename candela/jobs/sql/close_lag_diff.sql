SELECT symbol, interval, open_time, close_price,
  lag(close_price) OVER w AS previous_close_price,
  CAST(close_price - lag(close_price) OVER w AS DECIMAL(21,8)) AS close_price_diff
FROM raw_klines WINDOW w AS (PARTITION BY symbol ORDER BY open_time, interval)
