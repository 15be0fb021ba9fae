WITH t AS (
  SELECT coin_id AS symbol, price AS price_usd,
         coalesce(CASE WHEN trade_ms <> 0 THEN make_timestamp(trade_ms * 1000) END, received_at) AS ts
  FROM ({{_frames}}) x WHERE reason IS NULL
),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY symbol ORDER BY ts) > ts - INTERVAL 30 SECOND THEN 0 ELSE 1 END AS brk
  FROM t
),
s AS (SELECT *, sum(brk) OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g),
sess AS (
  SELECT symbol, min(ts) AS session_start, max(ts) + INTERVAL 30 SECOND AS session_end, count(*) AS trades,
         min(price_usd) AS min_price, max(price_usd) AS max_price
  FROM s GROUP BY symbol, sid
)
SELECT * FROM sess WHERE session_end <= (SELECT max(ts) FROM t) - INTERVAL 10 SECOND
