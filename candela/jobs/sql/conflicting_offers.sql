WITH elems AS (SELECT symbol, interval, unnest(CAST(payload AS JSON[])) AS elem FROM kline_responses WHERE http_status = 200),
o AS (SELECT symbol, interval, make_timestamp(CAST(json_extract(elem, '$[0]') AS BIGINT) * 1000) AS open_time, CAST(json_extract_string(elem, '$[1]') AS DECIMAL(20,8)) AS open_price, CAST(json_extract_string(elem, '$[2]') AS DECIMAL(20,8)) AS high_price, CAST(json_extract_string(elem, '$[3]') AS DECIMAL(20,8)) AS low_price, CAST(json_extract_string(elem, '$[4]') AS DECIMAL(20,8)) AS close_price, CAST(json_extract_string(elem, '$[5]') AS DECIMAL(28,8)) AS volume, make_timestamp(CAST(json_extract(elem, '$[6]') AS BIGINT) * 1000) AS close_time FROM elems),
k AS (SELECT symbol, interval, open_time, count(DISTINCT (open_price, high_price, low_price, close_price, volume, close_time)) AS versions, count(*) AS offers,
  min((open_price, high_price, low_price, close_price, volume, close_time)) AS v FROM o GROUP BY ALL),
j AS (SELECT k.*, r.symbol IS NOT NULL AS stored,
  r.open_price IS NOT DISTINCT FROM v[1] AND r.high_price IS NOT DISTINCT FROM v[2] AND r.low_price IS NOT DISTINCT FROM v[3]
  AND r.close_price IS NOT DISTINCT FROM v[4] AND r.volume IS NOT DISTINCT FROM v[5] AND r.close_time IS NOT DISTINCT FROM v[6] AS same
  FROM k LEFT JOIN raw_klines r USING (symbol, interval, open_time))
SELECT symbol, interval, open_time, versions, offers, CASE WHEN stored THEN NOT (versions = 1 AND same) END AS stored_differs
FROM j WHERE versions >= 2 OR (stored AND NOT (versions = 1 AND same))
