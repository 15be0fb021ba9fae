WITH r AS (SELECT symbol, window_hour, log_return FROM ({{_hourly_returns}}) x WHERE log_return IS NOT NULL)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, CAST(count(*) AS INTEGER) AS n_hours,
       CASE WHEN var_pop(a.log_return) > 0 AND var_pop(b.log_return) > 0 THEN corr(a.log_return, b.log_return) END
         AS correlation
FROM r a JOIN r b ON a.window_hour = b.window_hour AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 24
