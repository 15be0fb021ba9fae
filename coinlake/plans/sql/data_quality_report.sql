WITH m_stg_stream_prices AS (
{{stg_stream_prices}}
),
m_stg_market_snapshots AS (
{{stg_market_snapshots}}
),
m_stg_ohlc_candles AS (
{{stg_ohlc_candles}}
),
m_mart_crypto_prices AS (
{{refresh_price_mart}}
),
m_mart_volatility AS (
{{refresh_volatility_mart}}
),
rules AS (
SELECT 'stg_stream_prices' AS model, 'symbol' AS "column", 'not_null' AS rule, CAST(count_if("symbol" IS NULL) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_stream_prices' AS model, 'price_usd' AS "column", 'not_null' AS rule, CAST(count_if("price_usd" IS NULL) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_stream_prices' AS model, 'avg_price' AS "column", 'not_null' AS rule, CAST(count_if("avg_price" IS NULL) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_stream_prices' AS model, 'min_price' AS "column", 'not_null' AS rule, CAST(count_if("min_price" IS NULL) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_stream_prices' AS model, 'max_price' AS "column", 'not_null' AS rule, CAST(count_if("max_price" IS NULL) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_stream_prices' AS model, 'event_timestamp' AS "column", 'not_null' AS rule, CAST(count_if("event_timestamp" IS NULL) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_stream_prices' AS model, 'event_date' AS "column", 'not_null' AS rule, CAST(count_if("event_date" IS NULL) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_stream_prices' AS model, 'symbol' AS "column", 'accepted_values' AS rule, CAST(count_if("symbol" IS NOT NULL AND "symbol" NOT IN (SELECT upper(coin_id) FROM assets WHERE coin_id IS NOT NULL)) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_stream_prices' AS model, 'price_usd' AS "column", 'between' AS rule, CAST(count_if("price_usd" IS NOT NULL AND (("price_usd")::VARCHAR ILIKE '%nan' OR "price_usd" < 0.001 OR "price_usd" > 10000000.0)) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_stream_prices' AS model, 'avg_price' AS "column", 'between' AS rule, CAST(count_if("avg_price" IS NOT NULL AND (("avg_price")::VARCHAR ILIKE '%nan' OR "avg_price" < 0.001 OR "avg_price" > 10000000.0)) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_stream_prices' AS model, 'min_price' AS "column", 'between' AS rule, CAST(count_if("min_price" IS NOT NULL AND (("min_price")::VARCHAR ILIKE '%nan' OR "min_price" < 0.001 OR "min_price" > 10000000.0)) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_stream_prices' AS model, 'max_price' AS "column", 'between' AS rule, CAST(count_if("max_price" IS NOT NULL AND (("max_price")::VARCHAR ILIKE '%nan' OR "max_price" < 0.001 OR "max_price" > 10000000.0)) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_stream_prices' AS model, 'price_stddev' AS "column", 'between' AS rule, CAST(count_if("price_stddev" IS NOT NULL AND (("price_stddev")::VARCHAR ILIKE '%nan' OR "price_stddev" < 0.0 OR "price_stddev" > 50000.0)) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_stream_prices' AS model, 'record_count' AS "column", 'between' AS rule, CAST(count_if("record_count" IS NOT NULL AND (("record_count")::VARCHAR ILIKE '%nan' OR "record_count" < 1.0 OR "record_count" > 20000.0)) AS BIGINT) AS failures FROM m_stg_stream_prices
UNION ALL
SELECT 'stg_market_snapshots' AS model, 'symbol' AS "column", 'not_null' AS rule, CAST(count_if("symbol" IS NULL) AS BIGINT) AS failures FROM m_stg_market_snapshots
UNION ALL
SELECT 'stg_market_snapshots' AS model, 'price_usd' AS "column", 'not_null' AS rule, CAST(count_if("price_usd" IS NULL) AS BIGINT) AS failures FROM m_stg_market_snapshots
UNION ALL
SELECT 'stg_market_snapshots' AS model, 'market_cap' AS "column", 'not_null' AS rule, CAST(count_if("market_cap" IS NULL) AS BIGINT) AS failures FROM m_stg_market_snapshots
UNION ALL
SELECT 'stg_market_snapshots' AS model, 'snapshot_date' AS "column", 'not_null' AS rule, CAST(count_if("snapshot_date" IS NULL) AS BIGINT) AS failures FROM m_stg_market_snapshots
UNION ALL
SELECT 'stg_market_snapshots' AS model, 'market_cap_category' AS "column", 'not_null' AS rule, CAST(count_if("market_cap_category" IS NULL) AS BIGINT) AS failures FROM m_stg_market_snapshots
UNION ALL
SELECT 'stg_market_snapshots' AS model, 'symbol' AS "column", 'accepted_values' AS rule, CAST(count_if("symbol" IS NOT NULL AND "symbol" NOT IN (SELECT ticker FROM assets WHERE ticker IS NOT NULL)) AS BIGINT) AS failures FROM m_stg_market_snapshots
UNION ALL
SELECT 'stg_market_snapshots' AS model, 'market_cap_category' AS "column", 'accepted_values' AS rule, CAST(count_if("market_cap_category" IS NOT NULL AND "market_cap_category" NOT IN ('large_cap', 'mid_cap', 'small_cap', 'micro_cap')) AS BIGINT) AS failures FROM m_stg_market_snapshots
UNION ALL
SELECT 'stg_market_snapshots' AS model, 'price_usd' AS "column", 'between' AS rule, CAST(count_if("price_usd" IS NOT NULL AND (("price_usd")::VARCHAR ILIKE '%nan' OR "price_usd" < 0.001 OR "price_usd" > 10000000.0)) AS BIGINT) AS failures FROM m_stg_market_snapshots
UNION ALL
SELECT 'stg_market_snapshots' AS model, 'market_cap' AS "column", 'between' AS rule, CAST(count_if("market_cap" IS NOT NULL AND (("market_cap")::VARCHAR ILIKE '%nan' OR "market_cap" < 0.0 OR "market_cap" > 10000000000000.0)) AS BIGINT) AS failures FROM m_stg_market_snapshots
UNION ALL
SELECT 'stg_market_snapshots' AS model, 'rank' AS "column", 'between' AS rule, CAST(count_if("rank" IS NOT NULL AND (("rank")::VARCHAR ILIKE '%nan' OR "rank" < 1.0 OR "rank" > 100.0)) AS BIGINT) AS failures FROM m_stg_market_snapshots
UNION ALL
SELECT 'stg_market_snapshots' AS model, 'price_change' AS "column", 'between' AS rule, CAST(count_if("price_change" IS NOT NULL AND (("price_change")::VARCHAR ILIKE '%nan' OR "price_change" < -60.0 OR "price_change" > 60.0)) AS BIGINT) AS failures FROM m_stg_market_snapshots
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'symbol' AS "column", 'not_null' AS rule, CAST(count_if("symbol" IS NULL) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'candle_time' AS "column", 'not_null' AS rule, CAST(count_if("candle_time" IS NULL) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'open' AS "column", 'not_null' AS rule, CAST(count_if("open" IS NULL) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'high' AS "column", 'not_null' AS rule, CAST(count_if("high" IS NULL) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'low' AS "column", 'not_null' AS rule, CAST(count_if("low" IS NULL) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'close' AS "column", 'not_null' AS rule, CAST(count_if("close" IS NULL) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'candle_direction' AS "column", 'not_null' AS rule, CAST(count_if("candle_direction" IS NULL) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'snapshot_date' AS "column", 'not_null' AS rule, CAST(count_if("snapshot_date" IS NULL) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'symbol' AS "column", 'accepted_values' AS rule, CAST(count_if("symbol" IS NOT NULL AND "symbol" NOT IN (SELECT upper(coin_id) FROM assets WHERE coin_id IS NOT NULL UNION SELECT ticker FROM assets WHERE ticker IS NOT NULL)) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'candle_direction' AS "column", 'accepted_values' AS rule, CAST(count_if("candle_direction" IS NOT NULL AND "candle_direction" NOT IN ('bullish', 'bearish')) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'open' AS "column", 'between' AS rule, CAST(count_if("open" IS NOT NULL AND (("open")::VARCHAR ILIKE '%nan' OR "open" < 0.001 OR "open" > 10000000.0)) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'high' AS "column", 'between' AS rule, CAST(count_if("high" IS NOT NULL AND (("high")::VARCHAR ILIKE '%nan' OR "high" < 0.001 OR "high" > 10000000.0)) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'low' AS "column", 'between' AS rule, CAST(count_if("low" IS NOT NULL AND (("low")::VARCHAR ILIKE '%nan' OR "low" < 0.001 OR "low" > 10000000.0)) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'stg_ohlc_candles' AS model, 'close' AS "column", 'between' AS rule, CAST(count_if("close" IS NOT NULL AND (("close")::VARCHAR ILIKE '%nan' OR "close" < 0.001 OR "close" > 10000000.0)) AS BIGINT) AS failures FROM m_stg_ohlc_candles
UNION ALL
SELECT 'mart_crypto_prices' AS model, 'symbol' AS "column", 'not_null' AS rule, CAST(count_if("symbol" IS NULL) AS BIGINT) AS failures FROM m_mart_crypto_prices
UNION ALL
SELECT 'mart_crypto_prices' AS model, 'price_usd' AS "column", 'not_null' AS rule, CAST(count_if("price_usd" IS NULL) AS BIGINT) AS failures FROM m_mart_crypto_prices
UNION ALL
SELECT 'mart_crypto_prices' AS model, 'avg_price' AS "column", 'not_null' AS rule, CAST(count_if("avg_price" IS NULL) AS BIGINT) AS failures FROM m_mart_crypto_prices
UNION ALL
SELECT 'mart_crypto_prices' AS model, 'event_timestamp' AS "column", 'not_null' AS rule, CAST(count_if("event_timestamp" IS NULL) AS BIGINT) AS failures FROM m_mart_crypto_prices
UNION ALL
SELECT 'mart_crypto_prices' AS model, 'event_date' AS "column", 'not_null' AS rule, CAST(count_if("event_date" IS NULL) AS BIGINT) AS failures FROM m_mart_crypto_prices
UNION ALL
SELECT 'mart_crypto_prices' AS model, 'symbol' AS "column", 'accepted_values' AS rule, CAST(count_if("symbol" IS NOT NULL AND "symbol" NOT IN (SELECT upper(coin_id) FROM assets WHERE coin_id IS NOT NULL)) AS BIGINT) AS failures FROM m_mart_crypto_prices
UNION ALL
SELECT 'mart_crypto_prices' AS model, 'price_usd' AS "column", 'between' AS rule, CAST(count_if("price_usd" IS NOT NULL AND (("price_usd")::VARCHAR ILIKE '%nan' OR "price_usd" < 0.001 OR "price_usd" > 10000000.0)) AS BIGINT) AS failures FROM m_mart_crypto_prices
UNION ALL
SELECT 'mart_crypto_prices' AS model, 'avg_price' AS "column", 'between' AS rule, CAST(count_if("avg_price" IS NOT NULL AND (("avg_price")::VARCHAR ILIKE '%nan' OR "avg_price" < 0.001 OR "avg_price" > 10000000.0)) AS BIGINT) AS failures FROM m_mart_crypto_prices
UNION ALL
SELECT 'mart_crypto_prices' AS model, CAST(NULL AS VARCHAR) AS "column", 'row_count' AS rule, CAST(CASE WHEN count(*) BETWEEN 1 AND 10000000 THEN 0 ELSE 1 END AS BIGINT) AS failures FROM m_mart_crypto_prices
UNION ALL
SELECT 'mart_volatility' AS model, 'symbol' AS "column", 'not_null' AS rule, CAST(count_if("symbol" IS NULL) AS BIGINT) AS failures FROM m_mart_volatility
UNION ALL
SELECT 'mart_volatility' AS model, 'window_hour' AS "column", 'not_null' AS rule, CAST(count_if("window_hour" IS NULL) AS BIGINT) AS failures FROM m_mart_volatility
UNION ALL
SELECT 'mart_volatility' AS model, 'hourly_avg_price' AS "column", 'not_null' AS rule, CAST(count_if("hourly_avg_price" IS NULL) AS BIGINT) AS failures FROM m_mart_volatility
UNION ALL
SELECT 'mart_volatility' AS model, 'hourly_low' AS "column", 'not_null' AS rule, CAST(count_if("hourly_low" IS NULL) AS BIGINT) AS failures FROM m_mart_volatility
UNION ALL
SELECT 'mart_volatility' AS model, 'hourly_high' AS "column", 'not_null' AS rule, CAST(count_if("hourly_high" IS NULL) AS BIGINT) AS failures FROM m_mart_volatility
UNION ALL
SELECT 'mart_volatility' AS model, 'composite_volatility_score' AS "column", 'not_null' AS rule, CAST(count_if("composite_volatility_score" IS NULL) AS BIGINT) AS failures FROM m_mart_volatility
UNION ALL
SELECT 'mart_volatility' AS model, 'window_count' AS "column", 'not_null' AS rule, CAST(count_if("window_count" IS NULL) AS BIGINT) AS failures FROM m_mart_volatility
UNION ALL
SELECT 'mart_volatility' AS model, 'symbol' AS "column", 'accepted_values' AS rule, CAST(count_if("symbol" IS NOT NULL AND "symbol" NOT IN (SELECT upper(coin_id) FROM assets WHERE coin_id IS NOT NULL)) AS BIGINT) AS failures FROM m_mart_volatility
UNION ALL
SELECT 'mart_volatility' AS model, 'hourly_avg_price' AS "column", 'between' AS rule, CAST(count_if("hourly_avg_price" IS NOT NULL AND (("hourly_avg_price")::VARCHAR ILIKE '%nan' OR "hourly_avg_price" < 0.001 OR "hourly_avg_price" > 10000000.0)) AS BIGINT) AS failures FROM m_mart_volatility
UNION ALL
SELECT 'mart_volatility' AS model, 'hourly_low' AS "column", 'between' AS rule, CAST(count_if("hourly_low" IS NOT NULL AND (("hourly_low")::VARCHAR ILIKE '%nan' OR "hourly_low" < 0.001 OR "hourly_low" > 10000000.0)) AS BIGINT) AS failures FROM m_mart_volatility
UNION ALL
SELECT 'mart_volatility' AS model, 'hourly_high' AS "column", 'between' AS rule, CAST(count_if("hourly_high" IS NOT NULL AND (("hourly_high")::VARCHAR ILIKE '%nan' OR "hourly_high" < 0.001 OR "hourly_high" > 10000000.0)) AS BIGINT) AS failures FROM m_mart_volatility
UNION ALL
SELECT 'mart_volatility' AS model, 'composite_volatility_score' AS "column", 'between' AS rule, CAST(count_if("composite_volatility_score" IS NOT NULL AND (("composite_volatility_score")::VARCHAR ILIKE '%nan' OR "composite_volatility_score" < 0.0 OR "composite_volatility_score" > 200.0)) AS BIGINT) AS failures FROM m_mart_volatility
UNION ALL
SELECT 'mart_volatility' AS model, 'window_count' AS "column", 'between' AS rule, CAST(count_if("window_count" IS NOT NULL AND (("window_count")::VARCHAR ILIKE '%nan' OR "window_count" < 1.0 OR "window_count" > 10000.0)) AS BIGINT) AS failures FROM m_mart_volatility
UNION ALL
SELECT 'mart_volatility' AS model, CAST(NULL AS VARCHAR) AS "column", 'row_count' AS rule, CAST(CASE WHEN count(*) BETWEEN 1 AND 10000000 THEN 0 ELSE 1 END AS BIGINT) AS failures FROM m_mart_volatility
)
SELECT model, "column", rule, failures, failures = 0 AS passed FROM rules
