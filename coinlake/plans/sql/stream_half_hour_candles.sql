WITH t AS (
  SELECT msg_id, symbol, price_usd, event_timestamp,
         to_timestamp(floor(epoch_us(event_timestamp) / 1800000000) * 1800)::TIMESTAMP AS window_start
  FROM ({{_valid_ticks}}) WHERE reason IS NULL
),
c AS (
  SELECT symbol, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
         arg_min(price_usd, msg_id) AS open, max(price_usd) AS high, min(price_usd) AS low,
         arg_max(price_usd, msg_id) AS close, count(*) AS tick_count
  FROM t GROUP BY symbol, window_start
)
SELECT * FROM c WHERE window_end <= (SELECT max(event_timestamp) FROM t) - INTERVAL 10 SECOND
