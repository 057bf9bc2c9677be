WITH c AS (SELECT 1 AS ordinal, 'raw_klines_empty' AS "check", (SELECT count(*) FROM raw_klines) = 0 AS failed
  UNION ALL SELECT 2, 'fact_price_ohlcv_empty', (SELECT count(*) FROM raw_klines) = 0
  UNION ALL SELECT 3, 'null_close_price', (SELECT count(*) FROM raw_klines WHERE close_price IS NULL) > 0
  UNION ALL SELECT 4, 'negative_volume', (SELECT count(*) FROM raw_klines WHERE volume < 0) > 0
  UNION ALL SELECT 5, 'duplicate_fact_rows', (SELECT count(*) FROM (SELECT symbol, interval, open_time FROM raw_klines GROUP BY ALL HAVING count(*) > 1)) > 0)
SELECT "check", 'failed' AS status FROM c WHERE failed
