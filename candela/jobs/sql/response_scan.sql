WITH r AS (SELECT DISTINCT ON (response_id) * FROM kline_responses ORDER BY response_id),
p AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'ARRAY' THEN CAST(payload AS JSON[]) END AS arr FROM r),
v AS (SELECT *, arr IS NOT NULL AND coalesce(list_bool_and(list_transform(arr, lambda e:
    json_type(e) = 'ARRAY' AND json_array_length(e) >= 7
    AND json_type(e, '$[0]') IN ('BIGINT', 'UBIGINT') AND json_type(e, '$[6]') IN ('BIGINT', 'UBIGINT')
    AND list_bool_and(list_transform([1, 2, 3, 4, 5], lambda i: json_type(e, '$[' || i || ']') = 'NULL'
        OR (json_type(e, '$[' || i || ']') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$[' || i || ']'), '-?[0-9]+([.][0-9]+)?'))))
  )), true) AS valid FROM p)
SELECT response_id, run_id, symbol, interval, start_time_ms, candle_limit, fetched_at, http_status,
  CASE WHEN http_status <> 200 THEN 'error_status' WHEN NOT valid THEN 'malformed' WHEN len(arr) = 0 THEN 'empty' ELSE 'ok' END AS verdict,
  CAST(CASE WHEN http_status = 200 AND valid THEN len(arr) END AS INTEGER) AS candle_count
FROM v
