WITH elems AS (SELECT response_id, symbol, interval, fetched_at, pos - 1 AS position, elem FROM (SELECT response_id, symbol, interval, fetched_at, unnest(CAST(payload AS JSON[])) AS elem, generate_subscripts(CAST(payload AS JSON[]), 1) AS pos FROM (SELECT DISTINCT ON (response_id) * FROM kline_responses WHERE http_status = 200 ORDER BY response_id)))
SELECT response_id, CAST(position AS INTEGER) AS position, symbol, interval, make_timestamp(CAST(json_extract(elem, '$[0]') AS BIGINT) * 1000) AS open_time, CAST(json_extract_string(elem, '$[1]') AS DECIMAL(20,8)) AS open_price, CAST(json_extract_string(elem, '$[2]') AS DECIMAL(20,8)) AS high_price, CAST(json_extract_string(elem, '$[3]') AS DECIMAL(20,8)) AS low_price, CAST(json_extract_string(elem, '$[4]') AS DECIMAL(20,8)) AS close_price, CAST(json_extract_string(elem, '$[5]') AS DECIMAL(28,8)) AS volume, make_timestamp(CAST(json_extract(elem, '$[6]') AS BIGINT) * 1000) AS close_time FROM elems
