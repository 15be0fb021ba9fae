WITH v AS (
  SELECT symbol, snapshot_date, name, CASE WHEN rank <> 0 THEN rank END AS rank,
         CASE WHEN market_cap >= 1e10 THEN 'large_cap' WHEN market_cap >= 1e9 THEN 'mid_cap'
              WHEN market_cap >= 1e8 THEN 'small_cap' ELSE 'micro_cap' END AS market_cap_category
  FROM ({{_daily_prices}})
),
f AS (
  SELECT *, lag(snapshot_date) OVER w IS NULL
            OR lag(name) OVER w IS DISTINCT FROM name
            OR lag(rank) OVER w IS DISTINCT FROM rank
            OR lag(market_cap_category) OVER w IS DISTINCT FROM market_cap_category AS is_new
  FROM v WINDOW w AS (PARTITION BY symbol ORDER BY snapshot_date)
)
SELECT symbol, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS valid_to,
       name, rank, market_cap_category
FROM f WHERE is_new
