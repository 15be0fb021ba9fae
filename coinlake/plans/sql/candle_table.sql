SELECT symbol, candle_time, open, high, low, close, candle_change_pct, candle_direction
FROM ({{stg_ohlc_candles}})
ORDER BY candle_time DESC NULLS LAST, symbol ASC NULLS LAST
