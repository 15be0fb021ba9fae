WITH g AS (
  SELECT symbol, snapshot_date, count(*) AS row_count,
         count(DISTINCT coalesce(ingested_at, chr(0))) AS loads
  FROM market_snapshots GROUP BY ALL HAVING count(*) > 1
),
d AS (
  SELECT symbol, snapshot_date, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM market_snapshots) GROUP BY ALL
)
SELECT g.symbol, g.snapshot_date, g.row_count, g.loads, g.row_count - d.distinct_rows AS identical_extra_rows
FROM g JOIN d ON d.symbol IS NOT DISTINCT FROM g.symbol AND d.snapshot_date = g.snapshot_date
