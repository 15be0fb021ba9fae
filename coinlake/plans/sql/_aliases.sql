SELECT DISTINCT upper(coin_id) AS alias, upper(coin_id) AS canonical FROM assets WHERE coin_id IS NOT NULL
UNION ALL
SELECT ticker, min(upper(coin_id)) FROM assets
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT upper(coin_id) FROM assets WHERE coin_id IS NOT NULL) GROUP BY ticker
