WITH rep AS (
  SELECT symbol, event_timestamp, arg_max(price_usd, (record_count, price_usd)) AS price_usd
  FROM ({{stg_stream_prices}}) GROUP BY symbol, event_timestamp
),
ranked AS (
  SELECT *, lag(price_usd) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS previous_price,
         row_number() OVER (PARTITION BY symbol ORDER BY event_timestamp DESC) AS rn
  FROM rep
)
SELECT symbol, event_timestamp, price_usd, previous_price,
       CASE WHEN previous_price IS NULL THEN NULL WHEN price_usd > previous_price THEN 'up'
            WHEN price_usd < previous_price THEN 'down' ELSE 'flat' END AS direction
FROM ranked WHERE rn = 1
