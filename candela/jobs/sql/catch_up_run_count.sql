WITH elems AS (SELECT response_id, symbol, interval, fetched_at, pos - 1 AS position, elem FROM (SELECT response_id, symbol, interval, fetched_at, unnest(CAST(payload AS JSON[])) AS elem, generate_subscripts(CAST(payload AS JSON[]), 1) AS pos FROM (SELECT DISTINCT ON (response_id) * FROM kline_responses WHERE http_status = 200 ORDER BY response_id))), offers AS (SELECT response_id, symbol, interval, fetched_at, position, make_timestamp(CAST(json_extract(elem, '$[0]') AS BIGINT) * 1000) AS open_time, CAST(json_extract_string(elem, '$[1]') AS DECIMAL(20,8)) AS open_price, CAST(json_extract_string(elem, '$[2]') AS DECIMAL(20,8)) AS high_price, CAST(json_extract_string(elem, '$[3]') AS DECIMAL(20,8)) AS low_price, CAST(json_extract_string(elem, '$[4]') AS DECIMAL(20,8)) AS close_price, CAST(json_extract_string(elem, '$[5]') AS DECIMAL(28,8)) AS volume, make_timestamp(CAST(json_extract(elem, '$[6]') AS BIGINT) * 1000) AS close_time FROM elems), feed AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval, open_time ORDER BY fetched_at, response_id, position) AS rn FROM offers) WHERE rn = 1),
cur AS (SELECT symbol, interval, max(open_time) AS cursor FROM raw_klines GROUP BY ALL),
s AS (SELECT f.symbol, f.interval, count(*) AS n, count(*) FILTER (WHERE c.cursor IS NULL OR f.open_time > c.cursor) AS m,
  bool_or(c.cursor IS NOT NULL) AS has_cursor FROM feed f LEFT JOIN cur c USING (symbol, interval) GROUP BY ALL)
SELECT symbol, interval,
  CAST(CASE WHEN has_cursor THEN ceil(m / 100) ELSE CASE WHEN n > 0 THEN 1 ELSE 0 END END AS INTEGER) AS runs_needed,
  CAST(CASE WHEN has_cursor THEN m ELSE least(n, 100) END AS BIGINT) AS taken,
  CAST(n - CASE WHEN has_cursor THEN m ELSE least(n, 100) END AS BIGINT) AS never_taken
FROM s
