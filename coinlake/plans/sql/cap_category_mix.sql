SELECT snapshot_date,
       CASE WHEN market_cap >= 1e10 THEN 'large_cap' WHEN market_cap >= 1e9 THEN 'mid_cap'
            WHEN market_cap >= 1e8 THEN 'small_cap' ELSE 'micro_cap' END AS market_cap_category,
       count(DISTINCT symbol) AS assets, sum(market_cap) AS total_market_cap
FROM ({{_daily_prices}})
GROUP BY ALL
