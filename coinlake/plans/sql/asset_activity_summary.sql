WITH coin AS (SELECT DISTINCT upper(coin_id) AS alias, upper(coin_id) AS canonical FROM assets WHERE coin_id IS NOT NULL),
tick AS (SELECT ticker AS alias, min(upper(coin_id)) AS canonical FROM assets
         WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT alias FROM coin) GROUP BY ticker),
amap AS (SELECT * FROM coin UNION ALL SELECT * FROM tick),
t AS (SELECT coalesce(amap.canonical, upper(v.symbol)) AS symbol, count(*) AS ticks
      FROM ({{_valid_ticks}}) v LEFT JOIN amap ON amap.alias = upper(v.symbol) WHERE v.reason IS NULL GROUP BY 1),
b AS (SELECT coalesce(amap.canonical, s.symbol) AS symbol, count(*) AS bars, min(event_timestamp) AS first_bar,
             max(event_timestamp) AS last_bar
      FROM ({{stg_stream_prices}}) s LEFT JOIN amap ON amap.alias = s.symbol GROUP BY 1),
m AS (SELECT coalesce(amap.canonical, s.symbol) AS symbol, count(DISTINCT snapshot_date) AS snapshot_days
      FROM ({{stg_market_snapshots}}) s LEFT JOIN amap ON amap.alias = s.symbol GROUP BY 1),
c AS (SELECT coalesce(amap.canonical, s.symbol) AS symbol, count(*) AS candles
      FROM ({{stg_ohlc_candles}}) s LEFT JOIN amap ON amap.alias = s.symbol GROUP BY 1),
k AS (SELECT symbol FROM t UNION SELECT symbol FROM b UNION SELECT symbol FROM m UNION SELECT symbol FROM c)
SELECT k.symbol, coalesce(t.ticks, 0) AS ticks, coalesce(b.bars, 0) AS bars, coalesce(m.snapshot_days, 0) AS snapshot_days,
       coalesce(c.candles, 0) AS candles, b.first_bar, b.last_bar
FROM k LEFT JOIN t USING (symbol) LEFT JOIN b USING (symbol) LEFT JOIN m USING (symbol) LEFT JOIN c USING (symbol)
