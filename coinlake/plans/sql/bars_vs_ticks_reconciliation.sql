WITH stored AS (
  SELECT DISTINCT symbol, price_usd, avg_price, min_price, max_price, price_stddev, open_price, close_price,
         record_count, window_start::TIMESTAMP AS window_start, window_end::TIMESTAMP AS window_end,
         event_timestamp::TIMESTAMP AS event_timestamp
  FROM minute_bars WHERE window_start IS NOT NULL
),
s AS (SELECT symbol, window_start, count(*) AS stored_bars, sum(coalesce(record_count, 0)) AS stored_ticks
      FROM stored GROUP BY ALL),
r AS (SELECT symbol, window_start, record_count AS recomputed_ticks, close_price AS rclose FROM ({{_tick_bars}}) x),
hit AS (SELECT st.symbol, st.window_start, bool_or(coalesce(st.close_price = r.rclose, false)) AS hit
        FROM stored st JOIN r ON r.symbol = st.symbol AND r.window_start = st.window_start GROUP BY ALL)
SELECT coalesce(s.symbol, r.symbol) AS symbol, coalesce(s.window_start, r.window_start) AS window_start,
       coalesce(s.stored_bars, 0) AS stored_bars, coalesce(s.stored_ticks, 0)::BIGINT AS stored_ticks, r.recomputed_ticks,
       CASE WHEN s.symbol IS NULL THEN 'missing_stored' WHEN r.symbol IS NULL THEN 'missing_ticks'
            WHEN s.stored_ticks = r.recomputed_ticks AND coalesce(hit.hit, false) THEN 'match' ELSE 'differs' END AS status
FROM s FULL JOIN r ON r.symbol = s.symbol AND r.window_start = s.window_start
LEFT JOIN hit ON hit.symbol = coalesce(s.symbol, r.symbol) AND hit.window_start = coalesce(s.window_start, r.window_start)
