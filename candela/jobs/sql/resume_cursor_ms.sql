SELECT symbol, interval, epoch_ms(max(open_time)) AS last_open_time_ms, epoch_ms(max(open_time)) + 1 AS start_time_ms
FROM raw_klines GROUP BY symbol, interval
