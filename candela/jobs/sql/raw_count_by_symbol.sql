SELECT symbol, count(*) AS count FROM raw_klines GROUP BY symbol
