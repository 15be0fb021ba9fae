WITH p AS (
  SELECT symbol, event_date, (epoch_us(event_timestamp) - epoch_us(event_date::TIMESTAMP)) / 3.6e9 AS x,
         ln(price_usd) AS y
  FROM ({{stg_stream_prices}})
)
SELECT symbol, event_date, count(*) AS bars, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM p GROUP BY ALL HAVING count(*) >= 10
