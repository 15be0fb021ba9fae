WITH report AS (
{{data_quality_report}}
),
counts AS (
  SELECT 'stg_stream_prices' AS model, count(*) AS row_count FROM ({{stg_stream_prices}}) a
  UNION ALL SELECT 'stg_market_snapshots', count(*) FROM ({{stg_market_snapshots}}) b
  UNION ALL SELECT 'stg_ohlc_candles', count(*) FROM ({{stg_ohlc_candles}}) c
  UNION ALL SELECT 'mart_crypto_prices', count(*) FROM ({{refresh_price_mart}}) d
  UNION ALL SELECT 'mart_volatility', count(*) FROM ({{refresh_volatility_mart}}) e
)
SELECT c.model, c.row_count, CAST(count_if(NOT r.passed) AS BIGINT) AS failed_rules
FROM counts c LEFT JOIN report r ON r.model = c.model
GROUP BY c.model, c.row_count
