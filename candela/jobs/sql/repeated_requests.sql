SELECT symbol, interval, start_time_ms, candle_limit, count(*) AS responses,
  count(*) FILTER (WHERE http_status = 200) AS ok_responses, count(DISTINCT coalesce(payload, chr(0))) AS distinct_payloads
FROM (SELECT DISTINCT ON (response_id) * FROM kline_responses ORDER BY response_id)
GROUP BY symbol, interval, start_time_ms, candle_limit HAVING count(*) >= 2
