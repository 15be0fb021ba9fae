WITH parsed AS (
  SELECT msg_id, value,
         coalesce(try(json(value)),
                  try(json(regexp_replace(value, '([:\[,]\s*)(NaN|-?Infinity)(\s*[,}\]])', '\1null\3', 'g')))) AS j
  FROM tick_messages
),
typed AS (
  SELECT msg_id, value, j,
         CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
         CASE WHEN json_type(j, '$.price_usd') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                THEN try_cast(json_extract(j, '$.price_usd') AS DOUBLE)
              WHEN json_type(j, '$.price_usd') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(j, '$.price_usd'),
                                         '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN try_cast(trim(json_extract_string(j, '$.price_usd')) AS DOUBLE) END AS raw_price,
         CASE WHEN json_type(j, '$.event_timestamp') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(j, '$.event_timestamp'),
                       '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|z|[+-][0-9]{2}:?[0-9]{2})?')
                THEN try_cast(json_extract_string(j, '$.event_timestamp') AS TIMESTAMPTZ) END AS ts
  FROM parsed
),
checked AS (
  SELECT msg_id, value, symbol, ts::TIMESTAMP AS event_timestamp,
         CASE WHEN NOT (raw_price::VARCHAR ILIKE '%nan') AND NOT isinf(raw_price) THEN raw_price END AS price_usd,
         CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
              WHEN json_type(j, '$.symbol') IS NULL OR json_type(j, '$.price_usd') IS NULL
                   OR json_type(j, '$.event_timestamp') IS NULL THEN 'missing_field'
              WHEN symbol IS NULL THEN 'null_symbol'
              WHEN raw_price IS NULL OR (raw_price::VARCHAR ILIKE '%nan') OR isinf(raw_price) THEN 'bad_price'
              WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM typed
)
SELECT * FROM checked
