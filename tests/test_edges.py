"""Edge cases of parsing, normalising, labelling and choosing rows."""

import json

import pytest
from pyspark.sql import functions as F

from coinlake.operators import marts, snapshots, staging
from tests.helpers import assets, candles, snapshots as snaps, ts

GOOD_FRAME = '{"data":{"s":"BTCUSDT","p":"100.5","T":1776247085000}}'


def _markets(spark, body, status=200, date="2026-04-15"):
    """A landed market fetch around a made-up body."""
    return spark.createDataFrame(
        [(1, date, ts("2026-04-16T06:00:00.123456"), status, body)],
        "response_id long, snapshot_date string, fetched_at timestamp, http_status int, body string",
    )


def _candle_responses(spark, rows):
    """Landed candle fetches built from (coin, status, body); every body used
    with it is made up for the tests, including the corrupted ones."""
    return spark.createDataFrame(
        [(i + 1, coin, "2026-04-15", ts("2026-04-16T06:00:00"), status, body) for i, (coin, status, body) in
         enumerate(rows)],
        "response_id long, coin_id string, snapshot_date string, fetched_at timestamp, http_status int, body string",
    )


def test_strict_snapshot_date(spark):
    df = snaps(spark, [dict(symbol="BTC", price_usd=1.0, snapshot_date="junk")])
    with pytest.raises(Exception):
        staging.stg_market_snapshots(df).collect()


def test_market_cap_categories(spark):
    caps = [1e10, 1e10 - 1, 1e9, 1e8, 1e8 - 1, None]
    df = spark.createDataFrame([(c,) for c in caps], "market_cap double")
    got = [r[0] for r in df.select(staging.market_cap_category(F.col("market_cap"))).collect()]
    assert got == ["large_cap", "mid_cap", "mid_cap", "small_cap", "micro_cap", "micro_cap"]


def test_null_open_is_bearish(spark):
    df = candles(spark, [dict(symbol="BTC", candle_time="2026-04-15T10:00:00", open=None, high=2.0, low=1.0,
                              close=1.5, snapshot_date="2026-04-15")])
    assert staging.stg_ohlc_candles(df).first().candle_direction == "bearish"


def test_newest_zero_price_snapshot_loses(spark):
    df = snaps(spark, [
        dict(symbol="BTC", price_usd=10.0, market_cap=1.0, snapshot_date="2026-04-14", ingested_at="a"),
        dict(symbol="bitcoin", price_usd=0.0, market_cap=1.0, snapshot_date="2026-04-15", ingested_at="b"),
    ])
    latest = marts.latest_market_snapshot(staging.stg_market_snapshots(df), assets(spark)).collect()
    assert [(r.symbol, r.price_usd) for r in latest] == [("BITCOIN", 10.0)]


def test_ticker_and_full_name_resolve_to_one_symbol(spark):
    df = snaps(spark, [
        dict(symbol="BTC", price_usd=10.0, market_cap=1.0, snapshot_date="2026-04-15", ingested_at="a"),
        dict(symbol="Bitcoin", price_usd=11.0, market_cap=1.0, snapshot_date="2026-04-15", ingested_at="b"),
        dict(symbol="XYZ", price_usd=1.0, market_cap=1.0, snapshot_date="2026-04-15", ingested_at="a"),
    ])
    latest = {r.symbol: r.price_usd for r in
              marts.latest_market_snapshot(staging.stg_market_snapshots(df), assets(spark)).collect()}
    assert latest == {"BITCOIN": 11.0, "XYZ": 1.0}


def test_snapshot_merge_is_order_free_and_idempotent(spark):
    rows = [
        dict(symbol="btc", price_usd=1.0, market_cap=5.0, snapshot_date="2026-04-15", ingested_at="2026-04-16T01"),
        dict(symbol="BTC", price_usd=2.0, market_cap=5.0, snapshot_date="2026-04-15", ingested_at="2026-04-16T02"),
        dict(symbol="BTC", price_usd=3.0, market_cap=5.0, snapshot_date="2026-04-15", ingested_at=None),
        dict(symbol="ETH", price_usd=4.0, market_cap=5.0, snapshot_date="2026-04-15", ingested_at="2026-04-16T01"),
    ]
    a, b = snaps(spark, rows[:2]), snaps(spark, rows[2:])
    one = sorted(snapshots.merge_market_snapshots(a, b).collect())
    other = sorted(snapshots.merge_market_snapshots(b, a).collect())
    again = sorted(snapshots.merge_market_snapshots(snapshots.merge_market_snapshots(a, b), a, b).collect())
    assert one == other == again
    assert [(r.symbol, r.price_usd) for r in one] == [("BTC", 2.0), ("ETH", 4.0)]


def test_impossible_snapshot_date_fails(spark):
    df = snaps(spark, [dict(symbol="BTC", price_usd=1.0, snapshot_date="2026-13-45")])
    with pytest.raises(Exception):
        staging.stg_market_snapshots(df).collect()
