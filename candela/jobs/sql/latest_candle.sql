SELECT symbol, interval, open_time, close_price, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC, interval) AS rn FROM raw_klines)
WHERE rn = 1
