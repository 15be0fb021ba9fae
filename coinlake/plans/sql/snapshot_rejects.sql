SELECT symbol, snapshot_date, ingested_at,
       CASE WHEN symbol IS NULL THEN 'null_symbol' ELSE 'bad_price' END AS reason
FROM market_snapshots
WHERE symbol IS NULL OR price_usd IS NULL OR (price_usd::VARCHAR ILIKE '%nan') OR price_usd <= 0
