WITH r AS (
  SELECT DISTINCT * FROM ({{stg_stream_prices}}) s
  WHERE window_start IS NOT NULL AND record_count IS NOT NULL AND avg_price IS NOT NULL AND price_stddev IS NOT NULL
    AND min_price IS NOT NULL AND max_price IS NOT NULL AND open_price IS NOT NULL AND close_price IS NOT NULL
),
a AS (
  SELECT symbol, to_timestamp(floor(epoch_us(window_start) / 3600000000) * 3600)::TIMESTAMP AS ws,
         count(*) AS bars, sum(record_count) AS record_count, min(min_price) AS min_price, max(max_price) AS max_price,
         arg_max(open_price, (-epoch_us(window_start), record_count, open_price)) AS open_price,
         arg_max(close_price, (epoch_us(window_start), record_count, close_price)) AS close_price,
         sum(CAST(record_count AS DECIMAL(20,0)) * CAST(avg_price AS DECIMAL(18,6)))::DOUBLE AS sm,
         sum(record_count * (price_stddev * price_stddev + avg_price * avg_price)) AS sq
  FROM r GROUP BY ALL
)
SELECT symbol, ws AS window_start, ws + INTERVAL 60 MINUTE AS window_end, open_price, close_price, min_price, max_price,
       round(sm / record_count * 1e6) / 1e6 AS avg_price,
       round(sqrt(greatest(sq / record_count - (sm / record_count) * (sm / record_count), 0)) * 1e6) / 1e6 AS price_stddev,
       record_count, bars
FROM a
