WITH t AS (
  SELECT lower(symbol) AS symbol, msg_id, price_usd,
         to_timestamp(floor(epoch_us(event_timestamp) / 60000000) * 60)::TIMESTAMP AS window_start
  FROM ({{_valid_ticks}}) WHERE reason IS NULL
),
both_kinds AS (
  SELECT symbol, arg_max(price_usd, msg_id) AS price_usd, round(avg(price_usd) * 1e6) / 1e6 AS avg_price,
         round(min(price_usd) * 1e6) / 1e6 AS min_price, round(max(price_usd) * 1e6) / 1e6 AS max_price,
         round(stddev_pop(price_usd) * 1e6) / 1e6 AS price_stddev,
         round(arg_min(price_usd, msg_id) * 1e6) / 1e6 AS open_price,
         round(arg_max(price_usd, msg_id) * 1e6) / 1e6 AS close_price, count(*) AS record_count,
         window_start, window_start + INTERVAL 1 MINUTE AS window_end, window_start + INTERVAL 1 MINUTE AS event_timestamp,
         'ticks' AS source
  FROM t GROUP BY symbol, window_start
  UNION ALL
  SELECT lower(symbol), price_usd, avg_price, min_price, max_price, price_stddev, open_price, close_price,
         record_count, window_start::TIMESTAMP, window_end::TIMESTAMP, event_timestamp::TIMESTAMP, 'stored'
  FROM minute_bars
)
SELECT * FROM both_kinds
WHERE price_usd > 0 AND NOT (price_usd::VARCHAR ILIKE '%nan')
QUALIFY row_number() OVER (PARTITION BY symbol, event_timestamp ORDER BY record_count DESC NULLS LAST, source DESC,
    price_usd DESC, avg_price DESC NULLS LAST, min_price DESC NULLS LAST, max_price DESC NULLS LAST,
    price_stddev DESC NULLS LAST, open_price DESC NULLS LAST, close_price DESC NULLS LAST,
    window_start DESC NULLS LAST, window_end DESC NULLS LAST) = 1
