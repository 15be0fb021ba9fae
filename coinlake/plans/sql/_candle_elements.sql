WITH r AS (
  SELECT response_id, coin_id, snapshot_date, fetched_at, http_status,
         CASE WHEN http_status = 200 AND body IS NOT NULL AND try(json_type(body::JSON)) = 'ARRAY' THEN body::JSON END AS arr
  FROM candle_responses
),
c AS (
  SELECT r.response_id, t.i, json_extract(r.arr, '$[' || t.i || ']') AS candle
  FROM r, range(CAST(coalesce(json_array_length(r.arr), 0) AS BIGINT)) t(i)
),
e AS (
  SELECT response_id, i, candle, k,
         json_extract(candle, '$[' || k || ']') AS el
  FROM c, range(5) s(k)
  WHERE json_type(candle) = 'ARRAY'
),
v AS (
  SELECT response_id, i, k,
         CASE WHEN json_type(el) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(json_extract_string(el, '$') AS DOUBLE)
              WHEN json_type(el) = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(el, '$'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN try_cast(trim(json_extract_string(el, '$')) AS DOUBLE) END AS x
  FROM e
),
vf AS (SELECT response_id, i, k, CASE WHEN NOT isinf(x) THEN x END AS x FROM v),
candles AS (
  SELECT c.response_id, c.i,
         json_type(c.candle) = 'ARRAY' AND json_array_length(c.candle) = 5
           AND (SELECT count(*) FROM vf WHERE vf.response_id = c.response_id AND vf.i = c.i AND vf.x IS NOT NULL) = 5
           AS ok,
         (SELECT x FROM vf WHERE vf.response_id = c.response_id AND vf.i = c.i AND vf.k = 0) AS ms,
         (SELECT x FROM vf WHERE vf.response_id = c.response_id AND vf.i = c.i AND vf.k = 1) AS open,
         (SELECT x FROM vf WHERE vf.response_id = c.response_id AND vf.i = c.i AND vf.k = 2) AS high,
         (SELECT x FROM vf WHERE vf.response_id = c.response_id AND vf.i = c.i AND vf.k = 3) AS low,
         (SELECT x FROM vf WHERE vf.response_id = c.response_id AND vf.i = c.i AND vf.k = 4) AS close
  FROM c
),
cut AS (
  SELECT r.response_id, r.coin_id, r.snapshot_date, r.fetched_at, r.arr,
         json_array_length(r.arr) AS n,
         (SELECT min(i) FROM candles WHERE candles.response_id = r.response_id AND NOT candles.ok) AS first_bad
  FROM r
)
SELECT cut.*, candles.i, candles.ms, candles.open, candles.high, candles.low, candles.close
FROM cut LEFT JOIN candles ON candles.response_id = cut.response_id AND candles.i < coalesce(cut.first_bad, cut.n)
