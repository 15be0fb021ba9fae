WITH parsed AS (
  SELECT frame_id, received_at::TIMESTAMP AS received_at, value,
         coalesce(try(json(value)),
                  try(json(regexp_replace(value, '([:\[,]\s*)(NaN|-?Infinity)(\s*[,}\]])', '\1null\3', 'g')))) AS j
  FROM trade_frames
),
fields AS (
  SELECT frame_id, received_at, value, j,
         j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_obj,
         json_type(j, '$.data') = 'OBJECT' AS has_data,
         json_extract_string(j, '$.data.s') AS pair,
         json_extract_string(j, '$.data.p') AS p_text,
         json_extract_string(j, '$.data.q') AS q_text,
         try_cast(json_extract_string(j, '$.data.T') AS BIGINT) AS trade_ms
  FROM parsed
),
num AS (
  SELECT *,
         CASE WHEN regexp_full_match(p_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN try_cast(trim(p_text) AS DOUBLE) END AS p_raw,
         CASE WHEN regexp_full_match(q_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN try_cast(trim(q_text) AS DOUBLE) END AS q_raw
  FROM fields
),
pairs AS (SELECT pair AS a_pair, min(coin_id) AS coin_id FROM assets WHERE pair IS NOT NULL GROUP BY pair)
SELECT n.frame_id, n.received_at, n.value, n.pair, n.trade_ms, pairs.coin_id,
       CASE WHEN NOT isinf(p_raw) AND NOT (p_raw::VARCHAR ILIKE '%nan') THEN p_raw END AS price,
       CASE WHEN NOT isinf(q_raw) AND NOT (q_raw::VARCHAR ILIKE '%nan') THEN q_raw END AS quantity,
       CASE WHEN NOT coalesce(is_obj, false) THEN 'bad_json'
            WHEN NOT coalesce(has_data, false) THEN 'no_data'
            WHEN pair IS NULL OR pair = '' OR p_text IS NULL OR p_text = '' THEN 'missing_field'
            WHEN pairs.coin_id IS NULL THEN 'unknown_pair'
            WHEN p_raw IS NULL OR isinf(p_raw) OR (p_raw::VARCHAR ILIKE '%nan') THEN 'bad_price' END AS reason
FROM num n LEFT JOIN pairs ON pairs.a_pair = n.pair
