"""The two marts and the models they are built from.

* price mart: every staged bar, enriched with its asset's latest snapshot;
* volatility mart: hourly bar statistics per asset joined to that day's
  candle metrics, with a composite volatility score.

Both are hour-partitioned tables refreshed by replacing only the hour
partitions a run rebuilds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.functions.numeric import exact_mean, round_half_away, safe_ratio
from coinlake.functions.symbols import canonical_symbols
from coinlake.functions.timeparse import hour_of
from coinlake.operators.staging import STG_MARKET_COLUMNS, STG_STREAM_COLUMNS

HOURLY_COLUMNS = [
    "symbol", "window_hour", "avg_price_stddev", "hourly_range", "hourly_range_pct",
    "window_count", "hourly_avg_price", "hourly_low", "hourly_high",
]

DAILY_CANDLE_COLUMNS = [
    "symbol", "candle_date", "avg_candle_range", "avg_candle_change_pct",
    "bullish_candles", "bearish_candles", "total_candles",
]

VOLATILITY_COLUMNS = HOURLY_COLUMNS + [
    "avg_candle_range", "avg_candle_change_pct", "bullish_candles", "bearish_candles",
    "total_candles", "composite_volatility_score",
]

PRICE_MART_COLUMNS = STG_STREAM_COLUMNS + [
    "name", "market_cap", "volume_24h", "daily_price_change_pct", "market_cap_rank", "fdv",
    "market_cap_category",
]


def snapshot_preference() -> list:
    """Order that picks one snapshot per asset: newest date, newest load, then
    the largest measures, then the smallest name, so the choice is
    deterministic."""
    return [
        F.col("snapshot_date").desc_nulls_last(),
        F.col("ingested_at").desc_nulls_last(),
        F.col("market_cap").desc_nulls_last(),
        F.col("price_usd").desc_nulls_last(),
        F.col("volume_24h").desc_nulls_last(),
        F.col("fdv").desc_nulls_last(),
        F.col("price_change").desc_nulls_last(),
        F.col("rank").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
    ]


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per ``keys``: the first under ``order``.

    Planned as a top-1 window, which Spark limits per group on the map side
    before the shuffle, so a hot key sends one row per task, not all of them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def latest_market_snapshot(staged_snapshots: DataFrame, assets: DataFrame | None) -> DataFrame:
    """Newest staged snapshot per canonical symbol (ticker and full-name rows
    of one asset compete; with ``assets`` None, per label as staged). A newer
    snapshot with price 0 was dropped by staging, so the previous one wins."""
    canon = canonical_symbols(staged_snapshots, assets) if assets is not None else staged_snapshots
    return first_per_key(canon, ["symbol"], snapshot_preference()).select(*STG_MARKET_COLUMNS)


def hourly_bar_rollup(staged_bars: DataFrame, assets: DataFrame | None = None) -> DataFrame:
    """Hourly statistics per symbol from staged bars. With ``assets`` the
    symbols are made canonical first. A bar belongs to the hour holding its
    event timestamp (its window end). Means are unweighted."""
    bars = canonical_symbols(staged_bars, assets) if assets is not None else staged_bars
    agg = bars.groupBy("symbol", hour_of(F.col("event_timestamp")).alias("window_hour")).agg(
        exact_mean(F.col("price_stddev")).alias("avg_price_stddev"),
        F.count(F.lit(1)).alias("window_count"),
        exact_mean(F.col("avg_price")).alias("hourly_avg_price"),
        F.min("min_price").alias("hourly_low"),
        F.max("max_price").alias("hourly_high"),
    )
    rng = F.col("hourly_high") - F.col("hourly_low")
    return agg.select(
        "symbol", "window_hour", "avg_price_stddev",
        rng.alias("hourly_range"),
        round_half_away(safe_ratio(rng, F.col("hourly_avg_price")) * 100, 4).alias("hourly_range_pct"),
        "window_count", "hourly_avg_price", "hourly_low", "hourly_high",
    )


def daily_candle_metrics(staged_candles: DataFrame, assets: DataFrame | None = None) -> DataFrame:
    """Per symbol and candle date: mean range and change percentage, and
    bullish, bearish and total candle counts. Undated candles form their own
    group with a null date."""
    candles = canonical_symbols(staged_candles, assets) if assets is not None else staged_candles
    return candles.groupBy("symbol", "candle_date").agg(
        exact_mean(F.col("candle_range")).alias("avg_candle_range"),
        exact_mean(F.col("candle_change_pct")).alias("avg_candle_change_pct"),
        F.count_if(F.col("candle_direction") == "bullish").alias("bullish_candles"),
        F.count_if(F.col("candle_direction") == "bearish").alias("bearish_candles"),
        F.count(F.lit(1)).alias("total_candles"),
    ).select(*DAILY_CANDLE_COLUMNS)


def volatility_mart(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Hourly rows left-joined to their day's candle metrics, with the
    composite score range% + |mean candle change%| (nulls as 0)."""
    d = daily.withColumnRenamed("symbol", "__dsym")
    joined = hourly.join(
        d,
        (F.col("symbol") == F.col("__dsym")) & (F.to_date("window_hour") == F.col("candle_date")),
        "left",
    )
    score = round_half_away(
        F.coalesce(F.col("hourly_range_pct"), F.lit(0.0))
        + F.coalesce(F.abs(F.col("avg_candle_change_pct")), F.lit(0.0)),
        4,
    )
    return joined.withColumn("composite_volatility_score", score).select(*VOLATILITY_COLUMNS)


def price_mart(staged_bars: DataFrame, latest: DataFrame, assets: DataFrame | None) -> DataFrame:
    """Every staged bar with its asset's latest snapshot columns (null without
    a match). The newest snapshot enriches every bar, old ones included. With
    ``assets`` None the join uses the staged labels as they are."""
    if assets is not None:
        keyed = canonical_symbols(staged_bars, assets, out="__key")
    else:
        keyed = staged_bars.withColumn("__key", F.col("symbol"))
    snap = latest.select(
        F.col("symbol").alias("__key"), "name", "market_cap", "volume_24h",
        F.col("price_change").alias("daily_price_change_pct"),
        F.col("rank").alias("market_cap_rank"), "fdv", "market_cap_category",
    )
    return keyed.join(snap, "__key", "left").select(*PRICE_MART_COLUMNS)


def lookback_start(as_of, hours: int):
    """Start of the hour holding ``as_of - hours``: refreshes rebuild whole
    hour partitions from there on, so no stored hour is rebuilt from part of
    its bars."""
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    cut = as_of - _dt.timedelta(hours=hours)
    return cut.replace(minute=0, second=0, microsecond=0)
