SELECT symbol, window_hour, close_price, log_return,
       CAST(count(log_return) OVER w AS INTEGER) AS n_returns,
       CASE WHEN count(log_return) OVER w >= 12 THEN stddev_pop(log_return) OVER w END AS vol_24h
FROM ({{_hourly_returns}})
WINDOW w AS (PARTITION BY symbol ORDER BY window_hour RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)
