WITH names AS (SELECT DISTINCT setting_id, trim(n, ' '||chr(9)) AS symbol, interval, candle_limit, as_of FROM (SELECT setting_id, unnest(string_split(symbols, ',')) AS n, interval, candle_limit, as_of FROM load_settings) WHERE trim(n, ' '||chr(9)) <> ''), cur AS (SELECT symbol, interval, max(open_time) AS cursor FROM raw_klines GROUP BY ALL),
s AS (SELECT symbol, interval FROM cur UNION SELECT symbol, interval FROM names)
SELECT s.symbol, s.interval, c.cursor AS last_open_time FROM s LEFT JOIN cur c USING (symbol, interval)
