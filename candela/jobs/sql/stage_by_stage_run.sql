WITH elems AS (SELECT symbol, interval, unnest(CAST(payload AS JSON[])) AS elem FROM kline_responses WHERE http_status = 200),
offers AS (SELECT symbol, interval, make_timestamp(CAST(json_extract(elem, '$[0]') AS BIGINT) * 1000) AS open_time, CAST(json_extract_string(elem, '$[4]') AS DECIMAL(20,8)) AS close_price,
  CAST(json_extract_string(elem, '$[5]') AS DECIMAL(28,8)) AS volume FROM elems),
stored AS (SELECT symbol, interval, open_time, close_price, volume FROM raw_klines
  UNION ALL (SELECT DISTINCT ON (symbol, interval, open_time) * FROM offers ANTI JOIN raw_klines USING (symbol, interval, open_time))),
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE close_price IS NULL OR volume < 0) AS bad FROM stored)
SELECT CAST(ordinal AS INTEGER) AS ordinal, stage, CASE WHEN ordinal = 4 AND (bad > 0 OR n = 0) THEN 'failed' ELSE 'success' END AS status, n AS raw_rows,
  CASE WHEN ordinal >= 2 THEN n ELSE 0 END AS fact_rows, CASE WHEN ordinal >= 3 THEN n ELSE 0 END AS mart_hourly_rows, CASE WHEN ordinal >= 3 THEN n ELSE 0 END AS mart_top_movers_rows
FROM totals, (VALUES (1, 'extract_raw'), (2, 'transform_fact'), (3, 'build_marts'), (4, 'quality_checks')) AS s(ordinal, stage)
