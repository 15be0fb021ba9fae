WITH names AS (SELECT DISTINCT upper(coin_id) AS u FROM assets WHERE coin_id IS NOT NULL)
SELECT upper(symbol) AS symbol, count(*) AS bars,
       count_if(avg_price IS NULL OR min_price IS NULL OR max_price IS NULL) AS null_failures,
       count_if(coalesce((price_usd::VARCHAR ILIKE '%nan') OR price_usd < 0.001 OR price_usd > 1e7, false)
             OR coalesce((avg_price::VARCHAR ILIKE '%nan') OR avg_price < 0.001 OR avg_price > 1e7, false)
             OR coalesce((min_price::VARCHAR ILIKE '%nan') OR min_price < 0.001 OR min_price > 1e7, false)
             OR coalesce((max_price::VARCHAR ILIKE '%nan') OR max_price < 0.001 OR max_price > 1e7, false)
             OR coalesce((price_stddev::VARCHAR ILIKE '%nan') OR price_stddev < 0 OR price_stddev > 50000, false)
             OR coalesce(record_count < 1 OR record_count > 20000, false)) AS range_failures,
       count_if(upper(symbol) NOT IN (SELECT u FROM names)) AS unknown_symbol
FROM minute_bars GROUP BY 1
