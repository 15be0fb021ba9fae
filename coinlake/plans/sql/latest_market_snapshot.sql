WITH coin AS (SELECT DISTINCT upper(coin_id) AS alias, upper(coin_id) AS canonical FROM assets WHERE coin_id IS NOT NULL),
tick AS (SELECT ticker AS alias, min(upper(coin_id)) AS canonical FROM assets
         WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT alias FROM coin) GROUP BY ticker),
amap AS (SELECT * FROM coin UNION ALL SELECT * FROM tick),
stg AS (
  SELECT coalesce(amap.canonical, upper(s.symbol)) AS symbol, name, price_usd, market_cap, volume_24h, price_change,
         rank, fdv, strptime(snapshot_date, '%Y-%m-%d')::DATE AS snapshot_date, ingested_at,
         CASE WHEN market_cap >= 1e10 THEN 'large_cap' WHEN market_cap >= 1e9 THEN 'mid_cap'
              WHEN market_cap >= 1e8 THEN 'small_cap' ELSE 'micro_cap' END AS market_cap_category
  FROM market_snapshots s LEFT JOIN amap ON amap.alias = upper(s.symbol)
  WHERE s.symbol IS NOT NULL AND price_usd > 0 AND NOT (price_usd::VARCHAR ILIKE '%nan')
)
SELECT symbol, name, price_usd, market_cap, volume_24h, price_change, rank, fdv, snapshot_date, ingested_at,
       market_cap_category
FROM stg
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY snapshot_date DESC NULLS LAST, ingested_at DESC NULLS LAST,
    market_cap DESC NULLS LAST, price_usd DESC NULLS LAST, volume_24h DESC NULLS LAST, fdv DESC NULLS LAST,
    price_change DESC NULLS LAST, rank DESC NULLS LAST, name ASC NULLS LAST) = 1
