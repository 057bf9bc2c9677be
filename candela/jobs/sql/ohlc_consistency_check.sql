SELECT symbol, interval, open_time, rule FROM (
  SELECT symbol, interval, open_time, unnest([
    CASE WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL OR volume IS NULL THEN 'null_measure' END,
    CASE WHEN coalesce(open_price = 0, false) THEN 'zero_open' END,
    CASE WHEN coalesce(open_price < 0, false) OR coalesce(high_price < 0, false) OR coalesce(low_price < 0, false) OR coalesce(close_price < 0, false) OR coalesce(volume < 0, false) THEN 'negative_value' END,
    CASE WHEN coalesce(high_price < low_price, false) THEN 'high_below_low' END,
    CASE WHEN coalesce(high_price < open_price, false) OR coalesce(high_price < close_price, false) THEN 'high_below_body' END,
    CASE WHEN coalesce(low_price > open_price, false) OR coalesce(low_price > close_price, false) THEN 'low_above_body' END
  ]) AS rule FROM raw_klines) WHERE rule IS NOT NULL
