SELECT upper(symbol) AS symbol, name, price_usd, market_cap, volume_24h, price_change, rank, fdv, snapshot_date,
       ingested_at
FROM market_snapshots
QUALIFY row_number() OVER (PARTITION BY upper(symbol), snapshot_date ORDER BY ingested_at DESC NULLS LAST,
    price_usd DESC NULLS LAST, market_cap DESC NULLS LAST, volume_24h DESC NULLS LAST, fdv DESC NULLS LAST,
    price_change DESC NULLS LAST, rank DESC NULLS LAST, name ASC NULLS LAST) = 1
