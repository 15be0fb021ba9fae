WITH d AS (
  SELECT coalesce(
    (SELECT max(m.snapshot_date) FROM market_responses m
     WHERE m.http_status = 200 AND m.snapshot_date IN (SELECT snapshot_date FROM candle_responses)),
    (SELECT max(snapshot_date) FROM market_responses WHERE http_status = 200)) AS day
),
mk AS (SELECT count(*) AS n FROM ({{ingest_market_snapshots}}) x WHERE snapshot_date = (SELECT day FROM d)),
cd AS (SELECT count(*) AS n FROM ({{ingest_ohlc_candles}}) y WHERE snapshot_date = (SELECT day FROM d))
SELECT 'markets' AS branch, (SELECT day FROM d) AS snapshot_date, CASE WHEN n > 0 THEN 'ok' ELSE 'failed' END AS status,
       n AS rows_loaded FROM mk
UNION ALL
SELECT 'candles', (SELECT day FROM d), CASE WHEN n > 0 THEN 'ok' ELSE 'failed' END, n FROM cd
