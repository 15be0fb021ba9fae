SELECT symbol, event_timestamp, avg_price
FROM ({{stg_stream_prices}})
ORDER BY symbol, event_timestamp
