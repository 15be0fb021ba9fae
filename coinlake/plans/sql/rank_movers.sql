WITH r AS (
  SELECT symbol, snapshot_date, CASE WHEN rank <> 0 THEN rank END AS rank,
         lag(CASE WHEN rank <> 0 THEN rank END) OVER w AS prev_rank, lag(snapshot_date) OVER w AS prev_date
  FROM ({{_daily_prices}})
  WINDOW w AS (PARTITION BY symbol ORDER BY snapshot_date)
)
SELECT symbol, snapshot_date, rank, prev_rank, prev_rank - rank AS rank_change FROM r WHERE prev_date IS NOT NULL
