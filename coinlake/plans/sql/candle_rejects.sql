SELECT symbol, candle_time, snapshot_date, ingested_at,
       CASE WHEN symbol IS NULL THEN 'null_symbol'
            WHEN close IS NULL OR (close::VARCHAR ILIKE '%nan') OR close <= 0 THEN 'bad_close'
            ELSE 'bad_time' END AS reason
FROM ohlc_candles
WHERE symbol IS NULL OR close IS NULL OR (close::VARCHAR ILIKE '%nan') OR close <= 0
   OR candle_time IS NULL
   OR NOT regexp_full_match(candle_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
   OR try_cast(candle_time AS TIMESTAMP) IS NULL
