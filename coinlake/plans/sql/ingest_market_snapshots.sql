WITH r AS (
  SELECT snapshot_date, fetched_at, body::JSON AS arr
  FROM market_responses
  WHERE http_status = 200 AND body IS NOT NULL AND try(json_type(body::JSON)) = 'ARRAY'
),
o AS (
  SELECT r.snapshot_date, r.fetched_at, json_extract(r.arr, '$[' || t.i || ']') AS obj
  FROM r, range(CAST(json_array_length(r.arr) AS BIGINT)) t(i)
),
f AS (
  SELECT snapshot_date, fetched_at, obj, json_extract_string(obj, '$.id') AS id FROM o
),
n AS (
  SELECT f.*,
         list_transform(['current_price', 'market_cap', 'total_volume', 'price_change_percentage_24h',
                         'market_cap_rank', 'fully_diluted_valuation'],
           lambda k: CASE WHEN json_type(obj, '$.' || k) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                       THEN try_cast(json_extract_string(obj, '$.' || k) AS DOUBLE)
                     WHEN json_type(obj, '$.' || k) = 'VARCHAR'
                          AND regexp_full_match(json_extract_string(obj, '$.' || k),
                                                '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                       THEN try_cast(trim(json_extract_string(obj, '$.' || k)) AS DOUBLE) END) AS nums
  FROM f
  WHERE id IN (SELECT coin_id FROM assets WHERE coin_id IS NOT NULL)
),
z AS (
  SELECT n.*, list_transform(nums, lambda x: CASE WHEN x IS NULL OR isinf(x) THEN 0.0 ELSE x END) AS v FROM n
)
SELECT upper(coalesce(json_extract_string(obj, '$.symbol'), '')) AS symbol,
       coalesce(json_extract_string(obj, '$.name'), '') AS name,
       v[1] AS price_usd, v[2] AS market_cap, v[3] AS volume_24h, v[4] AS price_change,
       CAST(trunc(v[5]) AS BIGINT) AS rank, v[6] AS fdv, snapshot_date,
       strftime(fetched_at::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f') AS ingested_at
FROM z
