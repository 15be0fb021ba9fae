"""Hand-computed cases: ticks to bars, candle staging and the volatility
mart built from both."""

from coinlake.operators import staging
from tests.helpers import approx, assets, candles, ts

TICKS = [
    ("bitcoin", 100, "2026-04-15T10:58:05Z"),
    ("bitcoin", 104, "2026-04-15T10:58:40Z"),
    ("ethereum", 50, "2026-04-15T10:58:45Z"),
    ("bitcoin", 102, "2026-04-15T10:58:20Z"),  # out of order: the close
    ("bitcoin", 110, "2026-04-15T10:59:00Z"),  # on the boundary
    ("bitcoin", 106, "2026-04-15T10:59:59.999Z"),
    ("bitcoin", 108, "2026-04-15T11:00:30Z"),
    ("solana", 0, "2026-04-15T11:00:31Z"),  # staging drops its bar
    ("cardano", 0.25, "2026-04-15T23:59:30Z"),  # stamped the next day
]

CANDLES = [
    ("BTC", "2026-04-15T10:00:00", 100, 106, 99, 105),
    ("BTC", "2026-04-15T10:30:00", 105, 105, 96, 98),
    ("BTC", "2026-04-15T11:00:00", 98, 99, 97, 98),
    ("ETH", "2026-04-15T10:00:00", 0, 51, 0, 50),
    ("ETH", "junk", 50, 52, 49, 51),
    ("ADA", "2026-04-15T23:30:00", 0.25, 0.27, 0.24, 0.26),
    ("SOL", "2026-04-15T11:00:00", 1, 1, 0, 0),
]


def _candles(spark):
    rows = [dict(symbol=s, candle_time=t, open=float(o), high=float(h), low=float(lo), close=float(c),
                 snapshot_date="2026-04-15", ingested_at="2026-04-16T06:00:00") for s, t, o, h, lo, c in CANDLES]
    return candles(spark, rows)


def test_candle_staging(spark):
    rows = staging.stg_ohlc_candles(_candles(spark)).collect()
    got = {(r.symbol, r.candle_time, r.open): r for r in rows}
    assert len(rows) == 6  # the zero-close SOL candle is dropped
    expect = [
        ("BTC", "2026-04-15T10:00:00", 100, 7, 5, 5, "bullish"),
        ("BTC", "2026-04-15T10:30:00", 105, 9, -7, -6.6667, "bearish"),
        ("BTC", "2026-04-15T11:00:00", 98, 2, 0, 0, "bullish"),
        ("ETH", "2026-04-15T10:00:00", 0, 51, 50, None, "bullish"),
        ("ETH", None, 50, 3, 1, 2, "bullish"),
        ("ADA", "2026-04-15T23:30:00", 0.25, 0.03, 0.01, 4, "bullish"),
    ]
    for sym, t, o, rng, chg, pct, direction in expect:
        r = got[(sym, ts(t) if t else None, o)]
        assert approx(r.candle_range, rng) and approx(r.candle_change, chg) and approx(r.candle_change_pct, pct)
        assert r.candle_direction == direction
        assert (r.candle_date is None) == (t is None)
