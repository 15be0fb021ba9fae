WITH x AS ({{_candle_elements}})
SELECT response_id, coin_id, snapshot_date,
       CASE WHEN arr IS NULL THEN 'failed' WHEN n = 0 THEN 'empty' WHEN first_bad IS NOT NULL THEN 'cut' ELSE 'ok' END
         AS status,
       CAST(CASE WHEN arr IS NOT NULL THEN n END AS INTEGER) AS body_candles,
       CAST(count(i) AS INTEGER) AS kept_candles
FROM x GROUP BY response_id, coin_id, snapshot_date, arr, n, first_bad
