SELECT symbol, snapshot_date, price_usd,
       lag(snapshot_date) OVER w AS prev_date,
       CAST(snapshot_date - lag(snapshot_date) OVER w AS INTEGER) AS gap_days,
       price_usd / lag(price_usd) OVER w - 1 AS daily_return
FROM ({{_daily_prices}})
WINDOW w AS (PARTITION BY symbol ORDER BY snapshot_date)
