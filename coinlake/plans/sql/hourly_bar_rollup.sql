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
)
SELECT symbol, window_hour, avg_price_stddev, hourly_high - hourly_low AS hourly_range,
       CASE WHEN hourly_avg_price <> 0 THEN round((hourly_high - hourly_low) / hourly_avg_price * 100 * 1e4) / 1e4 END
         AS hourly_range_pct,
       window_count, hourly_avg_price, hourly_low, hourly_high
FROM agg
