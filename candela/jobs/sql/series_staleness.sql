WITH s AS (SELECT symbol, interval, max(open_time) AS last_open_time FROM raw_klines GROUP BY ALL),
f AS (SELECT symbol, interval, max(fetched_at) AS latest_fetched_at
  FROM (SELECT DISTINCT ON (response_id) * FROM kline_responses ORDER BY response_id) WHERE http_status = 200 GROUP BY ALL)
SELECT s.symbol, s.interval, s.last_open_time, f.latest_fetched_at,
  CAST(CASE WHEN f.latest_fetched_at IS NOT NULL AND s.interval IN ('1s', '1m', '15m', '1h', '4h', '1d') THEN greatest(floor((epoch_us(f.latest_fetched_at) - epoch_us(s.last_open_time)) /
    (CASE s.interval WHEN '1s' THEN 1 WHEN '1m' THEN 60 WHEN '15m' THEN 900 WHEN '1h' THEN 3600 WHEN '4h' THEN 14400 WHEN '1d' THEN 86400 END * 1000000::BIGINT)) - 1, 0) END AS BIGINT) AS missing_closed_candles
FROM s LEFT JOIN f USING (symbol, interval)
