WITH f AS (
  SELECT * FROM ({{_frames}}) x
  WHERE reason IS NULL AND trade_ms IS NOT NULL AND trade_ms <> 0 AND quantity IS NOT NULL AND quantity >= 0
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY frame_id) = 1
)
SELECT coin_id AS symbol, date_trunc('minute', make_timestamp(trade_ms * 1000)) AS minute, count(*) AS trades,
       sum(quantity) AS base_volume, sum(price * quantity) AS quote_volume,
       CASE WHEN sum(quantity) <> 0 THEN sum(price * quantity) / sum(quantity) END AS vwap
FROM f GROUP BY ALL
