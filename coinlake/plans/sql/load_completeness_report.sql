WITH r AS (
  SELECT 'markets' AS lane, 1 AS landed, snapshot_date, symbol, NULL AS candle_time FROM ({{ingest_market_snapshots}})
  UNION ALL SELECT 'markets', 0, snapshot_date, symbol, NULL FROM market_snapshots
  UNION ALL SELECT 'candles', 1, snapshot_date, symbol, candle_time FROM ({{ingest_ohlc_candles}})
  UNION ALL SELECT 'candles', 0, snapshot_date, symbol, candle_time FROM ohlc_candles
),
item AS (
  SELECT lane, snapshot_date, coalesce(a.canonical, upper(symbol)) AS item, candle_time,
         count_if(landed = 1) AS landed, count_if(landed = 0) AS loaded
  FROM r LEFT JOIN ({{_aliases}}) a ON a.alias = upper(r.symbol) GROUP BY ALL
),
d AS (
  SELECT lane, snapshot_date, sum(landed)::BIGINT AS landed_rows, sum(loaded)::BIGINT AS loaded_rows,
         count_if(loaded = 0)::BIGINT AS missing_items
  FROM item GROUP BY lane, snapshot_date
)
SELECT *, CASE WHEN loaded_rows = 0 THEN 'not_loaded' WHEN landed_rows = 0 THEN 'not_landed'
               WHEN missing_items = 0 THEN 'complete' ELSE 'partial' END AS status
FROM d
