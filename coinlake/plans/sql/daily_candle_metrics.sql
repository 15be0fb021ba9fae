WITH coin AS (SELECT DISTINCT upper(coin_id) AS alias, upper(coin_id) AS canonical FROM assets WHERE coin_id IS NOT NULL),
tick AS (SELECT ticker AS alias, min(upper(coin_id)) AS canonical FROM assets
         WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT alias FROM coin) GROUP BY ticker),
amap AS (SELECT * FROM coin UNION ALL SELECT * FROM tick),
c AS (
  SELECT coalesce(amap.canonical, upper(x.symbol)) AS symbol, open, close, high, low,
         CASE WHEN regexp_full_match(candle_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN try_cast(candle_time AS TIMESTAMP) END AS ts
  FROM ohlc_candles x LEFT JOIN amap ON amap.alias = upper(x.symbol)
  WHERE x.symbol IS NOT NULL AND close > 0 AND NOT (close::VARCHAR ILIKE '%nan')
)
SELECT symbol, CAST(ts AS DATE) AS candle_date,
       sum((round((high - low) * 1e6) / 1e6)::DECIMAL(38,12))::DOUBLE
         / count(round((high - low) * 1e6) / 1e6) AS avg_candle_range,
       sum((CASE WHEN open <> 0 THEN round((close - open) / open * 100 * 1e4) / 1e4 END)::DECIMAL(38,12))::DOUBLE
         / count(CASE WHEN open <> 0 THEN 1 END) AS avg_candle_change_pct,
       count_if(close >= open) AS bullish_candles,
       count_if(NOT (close >= open) OR open IS NULL) AS bearish_candles,
       count(*) AS total_candles
FROM c GROUP BY ALL
