WITH names AS (SELECT DISTINCT setting_id, trim(n, ' '||chr(9)) AS symbol, interval, candle_limit, as_of FROM (SELECT setting_id, unnest(string_split(symbols, ',')) AS n, interval, candle_limit, as_of FROM load_settings) WHERE trim(n, ' '||chr(9)) <> '')
SELECT n.setting_id, r.symbol, r.interval, r.open_time FROM names n JOIN raw_klines r ON r.symbol = n.symbol AND r.interval = n.interval
