-- Latest hour and score per symbol, over the full volatility mart.
SELECT symbol, max(window_hour) AS window_hour, arg_max(composite_volatility_score, window_hour) AS composite_volatility_score
FROM ({{refresh_volatility_mart}}) GROUP BY symbol
