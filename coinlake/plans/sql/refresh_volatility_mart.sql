WITH coin AS (SELECT DISTINCT upper(coin_id) AS alias, upper(coin_id) AS canonical FROM assets WHERE coin_id IS NOT NULL),
tick AS (SELECT ticker AS alias, min(upper(coin_id)) AS canonical FROM assets
         WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT alias FROM coin) GROUP BY ticker),
amap AS (SELECT * FROM coin UNION ALL SELECT * FROM tick),
bars AS (
  SELECT coalesce(amap.canonical, upper(b.symbol)) AS symbol, b.*  EXCLUDE (symbol)
  FROM minute_bars b LEFT JOIN amap ON amap.alias = upper(b.symbol)
  WHERE b.symbol IS NOT NULL AND price_usd > 0 AND NOT (price_usd::VARCHAR ILIKE '%nan')
),
agg AS (
  SELECT symbol, date_trunc('hour', event_timestamp::TIMESTAMP) AS window_hour,
         sum(price_stddev::DECIMAL(38,12))::DOUBLE / count(price_stddev) AS avg_price_stddev, count(*) AS window_count, sum(avg_price::DECIMAL(38,12))::DOUBLE / count(avg_price) AS hourly_avg_price,
         min(min_price) AS hourly_low, max(max_price) AS hourly_high
  FROM bars GROUP BY ALL
),
hourly AS (
SELECT symbol, window_hour, avg_price_stddev, hourly_high - hourly_low AS hourly_range,
       CASE WHEN hourly_avg_price <> 0 THEN round((hourly_high - hourly_low) / hourly_avg_price * 100 * 1e4) / 1e4 END
         AS hourly_range_pct,
       window_count, hourly_avg_price, hourly_low, hourly_high
FROM agg
),
c AS (
  SELECT coalesce(amap.canonical, upper(x.symbol)) AS symbol, open, close, high, low,
         CASE WHEN regexp_full_match(candle_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN try_cast(candle_time AS TIMESTAMP) END AS ts
  FROM ohlc_candles x LEFT JOIN amap ON amap.alias = upper(x.symbol)
  WHERE x.symbol IS NOT NULL AND close > 0 AND NOT (close::VARCHAR ILIKE '%nan')
),
daily AS (
SELECT symbol, CAST(ts AS DATE) AS candle_date,
       sum((round((high - low) * 1e6) / 1e6)::DECIMAL(38,12))::DOUBLE
         / count(round((high - low) * 1e6) / 1e6) AS avg_candle_range,
       sum((CASE WHEN open <> 0 THEN round((close - open) / open * 100 * 1e4) / 1e4 END)::DECIMAL(38,12))::DOUBLE
         / count(CASE WHEN open <> 0 THEN 1 END) AS avg_candle_change_pct,
       count_if(close >= open) AS bullish_candles,
       count_if(NOT (close >= open) OR open IS NULL) AS bearish_candles,
       count(*) AS total_candles
FROM c GROUP BY ALL
)
SELECT h.symbol, h.window_hour, h.avg_price_stddev, h.hourly_range, h.hourly_range_pct, h.window_count,
       h.hourly_avg_price, h.hourly_low, h.hourly_high, d.avg_candle_range, d.avg_candle_change_pct,
       d.bullish_candles, d.bearish_candles, d.total_candles,
       round((coalesce(h.hourly_range_pct, 0) + coalesce(abs(d.avg_candle_change_pct), 0)) * 1e4) / 1e4
         AS composite_volatility_score
FROM hourly h LEFT JOIN daily d ON d.symbol = h.symbol AND d.candle_date = CAST(h.window_hour AS DATE)
