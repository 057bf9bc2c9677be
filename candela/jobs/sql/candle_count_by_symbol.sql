SELECT symbol, count(*) AS candle_count FROM raw_klines GROUP BY symbol ORDER BY candle_count DESC, symbol
