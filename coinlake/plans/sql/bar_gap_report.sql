WITH e AS (SELECT DISTINCT symbol, window_end FROM ({{stg_stream_prices}}) s WHERE window_end IS NOT NULL),
p AS (SELECT *, lag(window_end) OVER (PARTITION BY symbol ORDER BY window_end) AS prev FROM e)
SELECT symbol, prev + INTERVAL 1 MINUTE AS gap_start, window_end - INTERVAL 1 MINUTE AS gap_end,
       CAST(floor((epoch_us(window_end) - epoch_us(prev)) / 60000000) - 1 AS BIGINT) AS missing_minutes
FROM p WHERE prev IS NOT NULL AND epoch_us(window_end) - epoch_us(prev) > 60000000
