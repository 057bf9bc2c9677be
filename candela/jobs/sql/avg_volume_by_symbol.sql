SELECT symbol, CASE WHEN count(volume) > 0 THEN CAST(CAST(sign(sum(CAST(volume * 100000000 AS HUGEINT))) * ((2 * abs(sum(CAST(volume * 100000000 AS HUGEINT))) + count(volume) * 1000000) // (2 * count(volume) * 1000000)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(31,2)) END AS avg_volume FROM raw_klines GROUP BY symbol
