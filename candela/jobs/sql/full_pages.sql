SELECT response_id, symbol, interval, CAST(json_array_length(payload) AS INTEGER) AS candle_count,
  make_timestamp(CAST(json_extract(payload, '$[' || (json_array_length(payload) - 1) || '][0]') AS BIGINT) * 1000) AS last_open_time
FROM (SELECT DISTINCT ON (response_id) * FROM kline_responses WHERE http_status = 200 ORDER BY response_id)
WHERE json_array_length(payload) = candle_limit
