"""Staging: typed, cleaned projections of the three raw tables, and the
quarantine views of the rows staging drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.functions.numeric import positive_price, round_half_away
from coinlake.functions.timeparse import ISO_LOCAL, parse_local_utc, strict_date

STG_STREAM_COLUMNS = [
    "symbol", "price_usd", "avg_price", "min_price", "max_price", "price_stddev",
    "open_price", "close_price", "record_count", "window_start", "window_end",
    "event_timestamp", "event_date",
]


def stg_stream_prices(bars: DataFrame) -> DataFrame:
    """Minute bars with an upper-cased symbol and an event date, keeping only
    bars with a symbol and a positive (non-NaN) price. Repeats stay."""
    return bars.where(F.col("symbol").isNotNull() & positive_price(F.col("price_usd"))).select(
        F.upper("symbol").alias("symbol"),
        "price_usd", "avg_price", "min_price", "max_price", "price_stddev",
        "open_price", "close_price", "record_count",
        F.col("window_start").cast("timestamp").alias("window_start"),
        F.col("window_end").cast("timestamp").alias("window_end"),
        F.col("event_timestamp").cast("timestamp").alias("event_timestamp"),
        F.to_date("event_timestamp").alias("event_date"),
    )


def market_cap_category(market_cap: Column) -> Column:
    """Size class of a market cap; a null or zero cap is ``micro_cap``."""
    return (
        F.when(market_cap >= 1e10, "large_cap")
        .when(market_cap >= 1e9, "mid_cap")
        .when(market_cap >= 1e8, "small_cap")
        .otherwise("micro_cap")
    )


STG_MARKET_COLUMNS = [
    "symbol", "name", "price_usd", "market_cap", "volume_24h", "price_change", "rank",
    "fdv", "snapshot_date", "ingested_at", "market_cap_category",
]


def stg_market_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots with an upper-cased symbol, a strictly parsed date and a
    market-cap category, keeping rows with a symbol and a positive price."""
    return snapshots.where(F.col("symbol").isNotNull() & positive_price(F.col("price_usd"))).select(
        F.upper("symbol").alias("symbol"),
        "name", "price_usd", "market_cap", "volume_24h", "price_change", "rank", "fdv",
        strict_date(F.col("snapshot_date")).alias("snapshot_date"),
        "ingested_at",
        market_cap_category(F.col("market_cap")).alias("market_cap_category"),
    )


def candle_direction(open_: Column, close: Column) -> Column:
    """``bullish`` when the close is at or above the open, else ``bearish``
    (a null open is bearish)."""
    return F.when(close >= open_, "bullish").otherwise("bearish")


STG_CANDLE_COLUMNS = [
    "symbol", "candle_time", "candle_date", "open", "high", "low", "close", "candle_range",
    "candle_change", "candle_change_pct", "candle_direction", "snapshot_date", "ingested_at",
]


def stg_ohlc_candles(candles: DataFrame) -> DataFrame:
    """Candles with typed times, range, change, change percentage and
    direction, keeping rows with a symbol and a positive close. A candle time
    that is not ``yyyy-MM-ddTHH:mm:ss[.f]`` becomes null and the row stays."""
    ts = parse_local_utc(F.col("candle_time"))
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    pct = F.when(o != 0, round_half_away((c - o) / o * 100, 4))
    return candles.where(F.col("symbol").isNotNull() & positive_price(c)).select(
        F.upper("symbol").alias("symbol"),
        ts.alias("candle_time"),
        F.to_date(ts).alias("candle_date"),
        "open", "high", "low", "close",
        round_half_away(h - lo, 6).alias("candle_range"),
        round_half_away(c - o, 6).alias("candle_change"),
        pct.alias("candle_change_pct"),
        candle_direction(o, c).alias("candle_direction"),
        strict_date(F.col("snapshot_date")).alias("snapshot_date"),
        "ingested_at",
    )


def snapshot_rejects(snapshots: DataFrame) -> DataFrame:
    """Raw snapshot rows staging drops, with why: ``null_symbol`` or
    ``bad_price`` (null, NaN or not above zero)."""
    reason = F.when(F.col("symbol").isNull(), "null_symbol").when(
        ~positive_price(F.col("price_usd")), "bad_price"
    )
    return snapshots.select("symbol", "snapshot_date", "ingested_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def candle_rejects(candles: DataFrame) -> DataFrame:
    """Raw candle rows staging drops (``null_symbol``, ``bad_close``) or keeps
    without a usable time (``bad_time``)."""
    reason = (
        F.when(F.col("symbol").isNull(), "null_symbol")
        .when(~positive_price(F.col("close")), "bad_close")
        .when(F.coalesce(~F.col("candle_time").rlike(ISO_LOCAL), F.lit(True)), "bad_time")
        .when(parse_local_utc(F.col("candle_time")).isNull(), "bad_time")
    )
    return candles.select(
        "symbol", "candle_time", "snapshot_date", "ingested_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
