WITH elems AS (SELECT response_id, symbol, interval, fetched_at, pos - 1 AS position, elem FROM (SELECT response_id, symbol, interval, fetched_at, unnest(CAST(payload AS JSON[])) AS elem, generate_subscripts(CAST(payload AS JSON[]), 1) AS pos FROM (SELECT DISTINCT ON (response_id) * FROM kline_responses WHERE http_status = 200 ORDER BY response_id))), o AS (SELECT response_id, symbol, interval, fetched_at, position, make_timestamp(CAST(json_extract(elem, '$[0]') AS BIGINT) * 1000) AS open_time, CAST(json_extract_string(elem, '$[1]') AS DECIMAL(20,8)) AS open_price, CAST(json_extract_string(elem, '$[2]') AS DECIMAL(20,8)) AS high_price, CAST(json_extract_string(elem, '$[3]') AS DECIMAL(20,8)) AS low_price, CAST(json_extract_string(elem, '$[4]') AS DECIMAL(20,8)) AS close_price, CAST(json_extract_string(elem, '$[5]') AS DECIMAL(28,8)) AS volume, make_timestamp(CAST(json_extract(elem, '$[6]') AS BIGINT) * 1000) AS close_time FROM elems),
fin AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval, open_time ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn
  FROM o WHERE fetched_at >= close_time + INTERVAL 1 MILLISECOND) WHERE rn = 1)
SELECT r.symbol, r.interval, r.open_time, r.close_price AS stored_close_price, f.close_price AS final_close_price,
  r.volume AS stored_volume, f.volume AS final_volume, f.fetched_at AS final_fetched_at, f.response_id AS final_response_id
FROM raw_klines r JOIN fin f USING (symbol, interval, open_time)
WHERE r.created_at < r.close_time + INTERVAL 1 MILLISECOND
  AND NOT (r.open_price IS NOT DISTINCT FROM f.open_price AND r.high_price IS NOT DISTINCT FROM f.high_price
    AND r.low_price IS NOT DISTINCT FROM f.low_price AND r.close_price IS NOT DISTINCT FROM f.close_price
    AND r.volume IS NOT DISTINCT FROM f.volume AND r.close_time IS NOT DISTINCT FROM f.close_time)
