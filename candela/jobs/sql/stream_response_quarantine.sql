SELECT response_id, symbol, interval, fetched_at, http_status,
  CASE WHEN http_status <> 200 THEN 'error_status' ELSE 'malformed' END AS reason
FROM (SELECT DISTINCT ON (response_id) * FROM kline_responses ORDER BY response_id)
WHERE http_status <> 200 OR payload IS NULL OR NOT coalesce(try_cast(payload AS JSON) IS NOT NULL AND json_type(try_cast(payload AS JSON)) = 'ARRAY', false)
