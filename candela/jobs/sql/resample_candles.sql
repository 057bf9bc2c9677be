SELECT symbol, '1d' AS interval, make_timestamp(b * 86400000000) AS open_time,
  first(open_price ORDER BY open_time) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
  last(close_price ORDER BY open_time) AS close_price, CAST(sum(volume) AS DECIMAL(38,8)) AS volume, count(*) AS candle_count
FROM (SELECT *, floor(epoch_us(open_time) / 86400000000)::BIGINT AS b FROM raw_klines WHERE interval = '1h')
GROUP BY symbol, b
