WITH a AS ({{_aliases}}),
rep AS (
  SELECT coalesce(a.canonical, s.symbol) AS symbol, event_timestamp,
         arg_max(price_usd, (record_count, price_usd)) AS price_usd
  FROM ({{stg_stream_prices}}) s LEFT JOIN a ON a.alias = s.symbol GROUP BY ALL
),
live AS (
  SELECT symbol, event_timestamp AS bar_time, price_usd,
         lag(price_usd) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS before
  FROM rep QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_timestamp DESC) = 1
),
candle AS (
  SELECT coalesce(a.canonical, c.symbol) AS symbol, candle_time, candle_change_pct, candle_direction
  FROM ({{stg_ohlc_candles}}) c LEFT JOIN a ON a.alias = c.symbol
  QUALIFY row_number() OVER (PARTITION BY coalesce(a.canonical, c.symbol) ORDER BY candle_time DESC NULLS LAST,
      ingested_at DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
),
every AS (
  SELECT symbol FROM live UNION SELECT symbol FROM ({{latest_market_snapshot}}) UNION SELECT symbol FROM candle
)
SELECT e.symbol, bar_time, l.price_usd,
       CASE WHEN l.before IS NULL THEN NULL WHEN l.price_usd > l.before THEN 'up'
            WHEN l.price_usd < l.before THEN 'down' ELSE 'flat' END AS direction,
       composite_volatility_score AS volatility_score, r.market_cap, r.position AS cap_position, p.price_change,
       candle_time, CASE WHEN candle_time IS NOT NULL THEN candle_change_pct END AS candle_change_pct,
       CASE WHEN candle_time IS NOT NULL THEN candle_direction END AS candle_direction
FROM every e
LEFT JOIN live l ON l.symbol = e.symbol
LEFT JOIN ({{volatility_by_symbol}}) v ON v.symbol = e.symbol
LEFT JOIN ({{market_cap_rankings}}) r ON r.symbol = e.symbol
LEFT JOIN ({{price_change_24h}}) p ON p.symbol = e.symbol
LEFT JOIN candle c ON c.symbol = e.symbol
