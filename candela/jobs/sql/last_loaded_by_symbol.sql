SELECT symbol, max(open_time) AS last_loaded FROM raw_klines GROUP BY symbol
