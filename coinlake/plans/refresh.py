"""Build or incrementally refresh the two hour-partitioned marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.operators import marts
from coinlake.operators.staging import stg_market_snapshots, stg_ohlc_candles, stg_stream_prices
from coinlake.sources.sinks import read_back, table_exists, write_hour_partitioned

PARTITION_COLUMN = "hour_partition"

PRICE_LOOKBACK_HOURS = 2
VOLATILITY_LOOKBACK_HOURS = 6


def _since(as_of, hours: int):
    start = marts.lookback_start(as_of, hours)
    return F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def _store(rows: DataFrame, path: str, time_col: str, since=None) -> DataFrame:
    """Write a mart, or with ``since`` only its hours from then on, and return
    the stored table.

    An overwrite replaces the hours that it has rows for. A stored hour that
    the rebuild leaves without rows gets one row of nulls, which readers skip.
    """
    spark = rows.sparkSession
    if since is not None:
        hour = F.date_trunc("hour", time_col).alias("__hour")
        before = read_back(spark, path).where(F.col(time_col) >= since).select(hour).distinct()
        emptied = before.join(rows.select(hour).distinct(), "__hour", "left_anti")
        blank = [F.col("__hour") if f.name == time_col else F.lit(None).cast(f.dataType) for f in rows.schema.fields]
        rows = rows.union(emptied.select(*blank)).checkpoint(eager=True)
    write_hour_partitioned(rows, path, time_col, PARTITION_COLUMN, replace_all=since is None)
    return read_back(spark, path).where(F.col("symbol").isNotNull())


def refresh_price_mart(
    bars: DataFrame, snapshots: DataFrame, assets: DataFrame, path: str, as_of=None, full_refresh: bool = False,
    lookback_hours: int = PRICE_LOOKBACK_HOURS, symbol_match: str = "canonical",
) -> DataFrame:
    """Build the price mart at ``path`` (first run, no ``as_of`` or
    ``full_refresh``), or rebuild the hour partitions from the hour holding
    ``as_of - lookback_hours`` onward from all bars in them. Returns the
    stored table. ``symbol_match="literal"`` joins bars and snapshots on the
    upper-cased labels as they are, without resolving tickers and coin ids
    to one asset."""
    spark = bars.sparkSession
    staged = stg_stream_prices(bars)
    lookup = _lookup(assets, symbol_match)
    latest = marts.latest_market_snapshot(stg_market_snapshots(snapshots), lookup)
    full = as_of is None or full_refresh or not table_exists(spark, path)
    since = None if full else _since(as_of, lookback_hours)
    if not full:
        staged = staged.where(F.col("event_timestamp") >= since)
    rows = marts.price_mart(staged, latest, lookup)
    return _store(rows, path, "event_timestamp", since).select(*marts.PRICE_MART_COLUMNS)


def refresh_volatility_mart(
    bars: DataFrame, candles: DataFrame, assets: DataFrame, path: str, as_of=None, full_refresh: bool = False,
    lookback_hours: int = VOLATILITY_LOOKBACK_HOURS, symbol_match: str = "canonical",
) -> DataFrame:
    """Build the volatility mart at ``path`` or rebuild its hour partitions
    from the hour holding ``as_of - lookback_hours`` onward. Returns the
    stored table. ``symbol_match`` is as for :func:`refresh_price_mart`."""
    spark = bars.sparkSession
    staged = stg_stream_prices(bars)
    candle_rows = stg_ohlc_candles(candles)
    full = as_of is None or full_refresh or not table_exists(spark, path)
    since = None if full else _since(as_of, lookback_hours)
    if not full:
        staged = staged.where(F.col("event_timestamp") >= since)
        candle_rows = candle_rows.where(F.col("candle_date") >= F.to_date(since))
    rows = build_volatility_mart(staged, candle_rows, assets, symbol_match)
    return _store(rows, path, "window_hour", since).select(*marts.VOLATILITY_COLUMNS)


def build_volatility_mart(staged_bars: DataFrame, staged_candles: DataFrame, assets: DataFrame,
                          symbol_match: str = "canonical") -> DataFrame:
    """The volatility mart's rows, without storing them."""
    lookup = _lookup(assets, symbol_match)
    hourly = marts.hourly_bar_rollup(staged_bars, lookup)
    daily = marts.daily_candle_metrics(staged_candles, lookup)
    return marts.volatility_mart(hourly, daily)


def _lookup(assets: DataFrame, symbol_match: str) -> DataFrame | None:
    """The asset dictionary for canonical matching; None for literal labels."""
    if symbol_match == "canonical":
        return assets
    if symbol_match == "literal":
        return None
    raise ValueError("symbol_match must be 'canonical' or 'literal'")


def build_price_mart(bars: DataFrame, snapshots: DataFrame, assets: DataFrame) -> DataFrame:
    """The price mart's rows, without storing them."""
    latest = marts.latest_market_snapshot(stg_market_snapshots(snapshots), assets)
    return marts.price_mart(stg_stream_prices(bars), latest, assets)
