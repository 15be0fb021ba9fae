WITH t AS (
  SELECT msg_id, symbol, event_timestamp,
         max(event_timestamp) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM ({{_valid_ticks}}) WHERE reason IS NULL
),
f AS (
  SELECT symbol, event_timestamp, prior_max,
         coalesce(to_timestamp(floor(epoch_us(event_timestamp) / 60000000) * 60 + 60)::TIMESTAMP
                  <= prior_max - INTERVAL 10 SECOND, false) AS late
  FROM t
)
SELECT symbol, count(*) AS total_ticks, count_if(late) AS late_ticks,
       max(CASE WHEN late THEN (epoch_us(prior_max) - epoch_us(event_timestamp)) / 1e6 END) AS max_delay_seconds
FROM f GROUP BY symbol
