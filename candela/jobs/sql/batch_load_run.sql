WITH elems AS (SELECT response_id, symbol, interval, fetched_at, pos - 1 AS position, elem FROM (SELECT response_id, symbol, interval, fetched_at, unnest(CAST(payload AS JSON[])) AS elem, generate_subscripts(CAST(payload AS JSON[]), 1) AS pos FROM (SELECT DISTINCT ON (response_id) * FROM kline_responses WHERE http_status = 200 ORDER BY response_id))), offers AS (SELECT response_id, symbol, interval, fetched_at, position, make_timestamp(CAST(json_extract(elem, '$[0]') AS BIGINT) * 1000) AS open_time, CAST(json_extract_string(elem, '$[1]') AS DECIMAL(20,8)) AS open_price, CAST(json_extract_string(elem, '$[2]') AS DECIMAL(20,8)) AS high_price, CAST(json_extract_string(elem, '$[3]') AS DECIMAL(20,8)) AS low_price, CAST(json_extract_string(elem, '$[4]') AS DECIMAL(20,8)) AS close_price, CAST(json_extract_string(elem, '$[5]') AS DECIMAL(28,8)) AS volume, make_timestamp(CAST(json_extract(elem, '$[6]') AS BIGINT) * 1000) AS close_time FROM elems), feed AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY symbol, interval, open_time ORDER BY fetched_at, response_id, position) AS rn FROM offers) WHERE rn = 1), raw_after AS (
  SELECT symbol, interval, open_time, open_price, high_price, low_price, close_price, volume, close_time FROM raw_klines
  UNION ALL
  SELECT f.symbol, f.interval, f.open_time, f.open_price, f.high_price, f.low_price, f.close_price, f.volume, f.close_time
  FROM feed f ANTI JOIN raw_klines r USING (symbol, interval, open_time))
SELECT symbol, interval, open_time, close_time, open_price, high_price, low_price, close_price, volume, CAST(close_price - open_price AS DECIMAL(21,8)) AS price_change, CASE WHEN open_price <> 0 THEN CAST(CAST(sign(CAST(close_price * 100000000 AS HUGEINT) - CAST(open_price * 100000000 AS HUGEINT)) * sign(CAST(open_price * 100000000 AS HUGEINT)) * ((2 * abs(CAST(close_price * 100000000 AS HUGEINT) - CAST(open_price * 100000000 AS HUGEINT)) * 1000000 + abs(CAST(open_price * 100000000 AS HUGEINT))) // (2 * abs(CAST(open_price * 100000000 AS HUGEINT)))) AS DECIMAL(24,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(28,4)) END AS price_change_pct FROM raw_after
