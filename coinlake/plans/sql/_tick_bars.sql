WITH t AS (
  SELECT msg_id, symbol, price_usd, event_timestamp,
         to_timestamp(floor(epoch_us(event_timestamp) / (60000000::BIGINT * {{_bar_minutes}})) * 60 * {{_bar_minutes}})::TIMESTAMP
           AS window_start
  FROM ({{_valid_ticks}}) WHERE reason IS NULL
)
SELECT symbol, arg_max(price_usd, msg_id) AS price_usd,
       round(avg(price_usd) * 1e6) / 1e6 AS avg_price,
       round(min(price_usd) * 1e6) / 1e6 AS min_price,
       round(max(price_usd) * 1e6) / 1e6 AS max_price,
       round(stddev_pop(price_usd) * 1e6) / 1e6 AS price_stddev,
       round(arg_min(price_usd, msg_id) * 1e6) / 1e6 AS open_price,
       round(arg_max(price_usd, msg_id) * 1e6) / 1e6 AS close_price,
       count(*) AS record_count, window_start,
       window_start + INTERVAL ({{_bar_minutes}}) MINUTE AS window_end,
       window_start + INTERVAL ({{_bar_minutes}}) MINUTE AS event_timestamp
FROM t GROUP BY symbol, window_start
