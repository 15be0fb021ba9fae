WITH coin AS (SELECT DISTINCT upper(coin_id) AS alias, upper(coin_id) AS canonical FROM assets WHERE coin_id IS NOT NULL),
tick AS (SELECT ticker AS alias, min(upper(coin_id)) AS canonical FROM assets
         WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT alias FROM coin) GROUP BY ticker),
amap AS (SELECT * FROM coin UNION ALL SELECT * FROM tick),
merged AS ({{merge_market_snapshots}}),
priced AS (
  SELECT coalesce(amap.canonical, m.symbol) AS symbol, name, price_usd, market_cap, volume_24h, price_change, rank,
         fdv, strptime(snapshot_date, '%Y-%m-%d')::DATE AS snapshot_date, ingested_at
  FROM merged m LEFT JOIN amap ON amap.alias = m.symbol
  WHERE price_usd > 0 AND NOT (price_usd::VARCHAR ILIKE '%nan')
)
SELECT * FROM priced
QUALIFY row_number() OVER (PARTITION BY symbol, snapshot_date ORDER BY ingested_at DESC NULLS LAST,
    market_cap DESC NULLS LAST, price_usd DESC NULLS LAST, volume_24h DESC NULLS LAST, fdv DESC NULLS LAST,
    price_change DESC NULLS LAST, rank DESC NULLS LAST, name ASC NULLS LAST) = 1
