WITH p AS (
  SELECT json_extract_string(j, '$.data.s') AS pair
  FROM (SELECT try(json(value)) AS j FROM trade_frames)
  WHERE j IS NOT NULL AND json_type(j, '$.data.s') = 'VARCHAR' AND json_extract_string(j, '$.data.s') <> ''
),
c AS (SELECT pair, count(*) AS est_frames FROM p GROUP BY pair)
SELECT pair, est_frames FROM c WHERE est_frames >= 0.01 * (SELECT sum(est_frames) FROM c)
