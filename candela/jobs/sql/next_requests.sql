WITH names AS (SELECT DISTINCT setting_id, trim(n, ' '||chr(9)) AS symbol, interval, candle_limit, as_of FROM (SELECT setting_id, unnest(string_split(symbols, ',')) AS n, interval, candle_limit, as_of FROM load_settings) WHERE trim(n, ' '||chr(9)) <> ''), cur AS (SELECT symbol, interval, max(open_time) AS cursor FROM raw_klines GROUP BY ALL)
SELECT n.setting_id, n.symbol, n.interval, epoch_ms(c.cursor) + 1 AS start_time_ms, n.candle_limit, n.as_of
FROM names n LEFT JOIN cur c USING (symbol, interval)
