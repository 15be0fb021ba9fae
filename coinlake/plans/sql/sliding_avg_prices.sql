WITH t AS (
  SELECT symbol, price_usd, event_timestamp,
         to_timestamp(floor(epoch_us(event_timestamp) / 60000000) * 60)::TIMESTAMP AS minute
  FROM ({{_valid_ticks}}) WHERE reason IS NULL
),
w AS (
  SELECT symbol, price_usd, minute - INTERVAL (k) MINUTE AS window_start
  FROM t, range(0, 5) AS r(k)
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, avg(price_usd) AS avg_price,
       count(*) AS tick_count
FROM w GROUP BY symbol, window_start
HAVING window_start + INTERVAL 5 MINUTE <= (SELECT max(event_timestamp) FROM t) - INTERVAL 10 SECOND
