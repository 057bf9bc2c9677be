SELECT symbol, CAST(count(DISTINCT interval) AS INTEGER) AS interval_count, list_sort(list(DISTINCT interval)) AS intervals,
  count(*) AS candle_count FROM raw_klines GROUP BY symbol HAVING count(DISTINCT interval) >= 2
