WITH closes AS (
  SELECT symbol, date_trunc('hour', event_timestamp) AS window_hour,
         arg_max(price_usd, (event_timestamp, coalesce(record_count, -9223372036854775808), price_usd)) AS close_price
  FROM ({{stg_stream_prices}}) GROUP BY ALL
)
SELECT symbol, window_hour, close_price,
       CASE WHEN lag(window_hour) OVER w = window_hour - INTERVAL 1 HOUR
            THEN ln(close_price / lag(close_price) OVER w) END AS log_return
FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY window_hour)
