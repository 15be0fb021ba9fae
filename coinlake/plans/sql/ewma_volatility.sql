WITH RECURSIVE r AS (
  SELECT symbol, window_hour, log_return, row_number() OVER (PARTITION BY symbol ORDER BY window_hour) AS n
  FROM ({{_hourly_returns}}) x WHERE log_return IS NOT NULL
),
e AS (
  SELECT symbol, window_hour, log_return, n, log_return * log_return AS v FROM r WHERE n = 1
  UNION ALL
  SELECT r.symbol, r.window_hour, r.log_return, r.n, 0.94 * e.v + 0.06 * r.log_return * r.log_return
  FROM e JOIN r ON r.symbol = e.symbol AND r.n = e.n + 1
)
SELECT symbol, window_hour, log_return, sqrt(v) AS ewma_vol FROM e
