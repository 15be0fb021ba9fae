SELECT upper(symbol) AS symbol, candle_time, open, high, low, close, snapshot_date, ingested_at
FROM ohlc_candles
QUALIFY row_number() OVER (PARTITION BY upper(symbol), candle_time ORDER BY ingested_at DESC NULLS LAST,
    snapshot_date DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
    low DESC NULLS LAST) = 1
