WITH b AS (
  SELECT symbol, event_timestamp, price_usd AS price,
         max(price_usd) OVER (PARTITION BY symbol ORDER BY event_timestamp
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM ({{stg_stream_prices}})
),
d AS (SELECT *, price / peak - 1 AS dd FROM b),
w AS (
  SELECT symbol, min(dd) AS max_drawdown, arg_min(event_timestamp, (dd, event_timestamp, price)) AS trough_time,
         arg_min(price, (dd, event_timestamp, price)) AS trough_price, arg_min(peak, (dd, event_timestamp, price)) AS peak_price
  FROM d GROUP BY symbol
)
SELECT w.symbol, w.max_drawdown,
       (SELECT max(b.event_timestamp) FROM b WHERE b.symbol = w.symbol AND b.event_timestamp <= w.trough_time
          AND b.price = w.peak_price) AS peak_time,
       w.peak_price, w.trough_time, w.trough_price
FROM w
