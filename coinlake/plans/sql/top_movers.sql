WITH d AS (
  SELECT symbol, price_change FROM ({{_daily_prices}}) dp
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM ({{_daily_prices}}) x)
),
g AS (
  SELECT 'gainer' AS side, CAST(row_number() OVER (ORDER BY price_change DESC NULLS LAST, symbol) AS INTEGER) AS position,
         symbol, price_change FROM d
),
l AS (
  SELECT 'loser' AS side, CAST(row_number() OVER (ORDER BY price_change ASC NULLS LAST, symbol) AS INTEGER) AS position,
         symbol, price_change FROM d
)
SELECT * FROM g WHERE position <= 10
UNION ALL
SELECT * FROM l WHERE position <= 10
