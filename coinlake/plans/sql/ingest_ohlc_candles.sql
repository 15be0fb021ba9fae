WITH x AS ({{_candle_elements}}),
tickers AS (SELECT coin_id AS cid, min(ticker) AS ticker FROM assets GROUP BY coin_id),
k AS (
  SELECT x.*, CAST(round(ms * 1000) AS BIGINT) AS us FROM x WHERE i IS NOT NULL
)
SELECT coalesce(t.ticker, upper(k.coin_id)) AS symbol,
       strftime(make_timestamp(us), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN us % 1000000 <> 0 THEN '.' || lpad(CAST(((us % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0')
                 ELSE '' END AS candle_time,
       open, high, low, close, snapshot_date,
       strftime(fetched_at::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f') AS ingested_at
FROM k LEFT JOIN tickers t ON t.cid = k.coin_id
