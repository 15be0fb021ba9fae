SELECT symbol, name, price_usd, price_change, snapshot_date
FROM ({{latest_market_snapshot}})
ORDER BY price_change DESC NULLS LAST, symbol ASC NULLS LAST
