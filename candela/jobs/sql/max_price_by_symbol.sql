SELECT symbol, max(high_price) AS max_price FROM raw_klines GROUP BY symbol
