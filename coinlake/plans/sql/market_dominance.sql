SELECT snapshot_date, symbol, market_cap, market_cap / sum(market_cap) OVER (PARTITION BY snapshot_date) AS share
FROM ({{_daily_prices}})
QUALIFY sum(market_cap) OVER (PARTITION BY snapshot_date) <> 0
