WITH coin AS (SELECT DISTINCT upper(coin_id) AS alias, upper(coin_id) AS canonical FROM assets WHERE coin_id IS NOT NULL),
tick AS (SELECT ticker AS alias, min(upper(coin_id)) AS canonical FROM assets
         WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT alias FROM coin) GROUP BY ticker),
amap AS (SELECT * FROM coin UNION ALL SELECT * FROM tick),
b AS (
  SELECT coalesce(amap.canonical, s.symbol) AS symbol, CAST(s.event_timestamp AS DATE) AS snapshot_date,
         max(s.event_timestamp) AS last_bar_time,
         arg_max(s.price_usd, (s.event_timestamp, coalesce(s.record_count, -9223372036854775808), s.price_usd))
           AS bar_price
  FROM ({{stg_stream_prices}}) s LEFT JOIN amap ON amap.alias = s.symbol GROUP BY ALL
)
SELECT d.symbol, d.snapshot_date, d.price_usd AS snapshot_price, b.last_bar_time, b.bar_price,
       CASE WHEN b.bar_price <> 0 THEN (d.price_usd - b.bar_price) / b.bar_price * 100 END AS divergence_pct
FROM ({{_daily_prices}}) d LEFT JOIN b ON b.symbol = d.symbol AND b.snapshot_date = d.snapshot_date
