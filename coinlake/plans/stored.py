"""Jobs on tables that stay: each run refreshes, or adds to, what earlier runs
have stored under the folder ``store``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from coinlake import schemas
from coinlake.plans import ingest, refresh, upserts
from coinlake.sources.tables import Tables
from coinlake.streaming import jobs
from coinlake.streaming.runner import table_stream


def refresh_price_mart(spark: SparkSession, data_dir: str, store: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The stored price mart: rebuilt, or with ``as_of`` from its last hours on."""
    t = Tables(spark, data_dir)
    return refresh.refresh_price_mart(t.minute_bars, t.market_snapshots, t.assets, f"{store}/mart_crypto_prices", as_of)


def refresh_volatility_mart(spark: SparkSession, data_dir: str, store: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The stored volatility mart: rebuilt, or with ``as_of`` from its last hours on."""
    t = Tables(spark, data_dir)
    return refresh.refresh_volatility_mart(t.minute_bars, t.ohlc_candles, t.assets, f"{store}/mart_volatility", as_of)


def daily_ingest_run(spark: SparkSession, data_dir: str, store: str, date: str) -> DataFrame:
    """The landed responses of one date, added to the raw tables."""
    t = Tables(spark, data_dir)
    return ingest.daily_ingest_run(spark, t.market_responses, t.candle_responses, t.assets, date, store)


def merge_market_snapshots(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Snapshots merged into the stored table without repeats."""
    return upserts.upsert_snapshots(spark, Tables(spark, data_dir).market_snapshots, f"{store}/market_snapshots_dedup")


def merge_ohlc_candles(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Candles merged into the stored table without repeats."""
    return upserts.upsert_candles(spark, Tables(spark, data_dir).ohlc_candles, f"{store}/ohlc_candles_dedup")


def stream_minute_bars(spark: SparkSession, data_dir: str, store: str, every: str | None = None) -> DataFrame:
    """Minute bars of the ticks that have come since the last run; with
    ``every`` the stream runs on until it is stopped."""
    ticks = table_stream(spark, data_dir, "tick_messages")
    at = f"{store}/minute_bars"
    return jobs.stream_minute_bars(spark, ticks, at, f"{at}_checkpoint", f"{at}_late_ticks", every)


def trade_frames_to_ticks(spark: SparkSession, data_dir: str, store: str, every: str | None = None) -> DataFrame:
    """Ticks of the trade frames that have landed since the last run; with
    ``every`` the stream runs on until it is stopped."""
    frames = table_stream(spark, data_dir, "trade_frames")
    at = f"{store}/published"
    return jobs.publish_ticks(spark, frames, Tables(spark, data_dir).assets, at, f"{at}_checkpoint", every=every)


def load_bar_files(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Bar files (JSON lines) that have landed anywhere under ``data_dir``
    since the last run, added to the bars table."""
    at = f"{store}/loaded_bars"
    return jobs.load_bar_files(spark, data_dir, at, f"{at}_rejects", f"{at}_checkpoint")


JOBS = {
    job.__name__: job
    for job in (refresh_price_mart, refresh_volatility_mart, daily_ingest_run, merge_market_snapshots,
                merge_ohlc_candles, stream_minute_bars, trade_frames_to_ticks, load_bar_files)
}
