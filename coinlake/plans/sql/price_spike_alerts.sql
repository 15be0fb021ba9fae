WITH rep AS (
  SELECT symbol, event_timestamp, arg_max(price_usd, (record_count, price_usd)) AS price_usd
  FROM ({{stg_stream_prices}}) GROUP BY symbol, event_timestamp
),
p AS (SELECT *, lag(price_usd) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS prev_price FROM rep)
SELECT symbol, event_timestamp, price_usd, prev_price, price_usd / prev_price - 1 AS change
FROM p WHERE prev_price IS NOT NULL AND abs(price_usd / prev_price - 1) > 0.05
