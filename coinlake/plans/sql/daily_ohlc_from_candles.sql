WITH coin AS (SELECT DISTINCT upper(coin_id) AS alias, upper(coin_id) AS canonical FROM assets WHERE coin_id IS NOT NULL),
tick AS (SELECT ticker AS alias, min(upper(coin_id)) AS canonical FROM assets
         WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT alias FROM coin) GROUP BY ticker),
amap AS (SELECT * FROM coin UNION ALL SELECT * FROM tick),
c AS (
  SELECT coalesce(amap.canonical, s.symbol) AS symbol, s.candle_time, s.open, s.high, s.low, s.close, s.ingested_at
  FROM ({{stg_ohlc_candles}}) s LEFT JOIN amap ON amap.alias = s.symbol
  WHERE s.candle_time IS NOT NULL
),
k AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY symbol, candle_time ORDER BY ingested_at DESC NULLS LAST,
      close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
)
SELECT symbol, CAST(candle_time AS DATE) AS day, arg_min_null(open, candle_time) AS open, max(high) AS high,
       min(low) AS low, arg_max_null(close, candle_time) AS close, count(*) AS candles
FROM k GROUP BY ALL
