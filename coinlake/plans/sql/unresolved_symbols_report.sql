WITH names AS (SELECT upper(coin_id) AS u FROM assets WHERE coin_id IS NOT NULL
               UNION SELECT ticker FROM assets WHERE ticker IS NOT NULL),
fp AS (
  SELECT json_extract_string(j, '$.data.s') AS label
  FROM (SELECT coalesce(try(json(value)),
                        try(json(regexp_replace(value, '([:\[,]\s*)(NaN|-?Infinity)(\s*[,}\]])', '\1null\3', 'g'))))
               AS j FROM trade_frames)
  WHERE j IS NOT NULL AND json_type(j, '$.data.s') = 'VARCHAR' AND json_extract_string(j, '$.data.s') <> ''
)
SELECT 'trade_frames' AS source, label, count(*) AS row_count FROM fp
WHERE label NOT IN (SELECT pair FROM assets WHERE pair IS NOT NULL) GROUP BY label
UNION ALL
SELECT 'minute_bars', symbol, count(*) FROM minute_bars WHERE upper(symbol) NOT IN (SELECT u FROM names) GROUP BY symbol
UNION ALL
SELECT 'market_snapshots', symbol, count(*) FROM market_snapshots WHERE upper(symbol) NOT IN (SELECT u FROM names)
GROUP BY symbol
UNION ALL
SELECT 'ohlc_candles', symbol, count(*) FROM ohlc_candles WHERE upper(symbol) NOT IN (SELECT u FROM names)
GROUP BY symbol
