"""Every job as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``. Jobs
that maintain a table write it into a fresh folder under the session's
shared checkpoint root and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake import schemas

from coinlake.operators import analytics, marts, snapshots, staging
from coinlake.operators import completeness
from coinlake.plans import maintained, transform, upserts
from coinlake.plans import refresh
from coinlake.session import run_folder
from coinlake.sources.sinks import write_quarantine
from coinlake.sources.tables import Tables
from coinlake.streaming import jobs as sjobs

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- staging
def stg_stream_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged minute bars."""
    return staging.stg_stream_prices(Tables(spark, data_dir).minute_bars)


def stg_market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged market snapshots."""
    return staging.stg_market_snapshots(Tables(spark, data_dir).market_snapshots)


def stg_ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged candles."""
    return staging.stg_ohlc_candles(Tables(spark, data_dir).ohlc_candles)


def _quarantined(spark: SparkSession, rejects: DataFrame, name: str) -> DataFrame:
    """Write rejects to a fresh quarantine table, log counts per reason and
    return the stored rows."""
    path = run_folder(spark, name) + "/quarantine"
    counts = write_quarantine(rejects, path)
    for row in counts.collect():
        log.info("%s: %d rows quarantined as %s", name, row["rows"], row["reason"])
    return spark.read.schema(rejects.schema).parquet(path).select(*rejects.columns)


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows staging drops, with the reason, written to quarantine."""
    return _quarantined(spark, staging.snapshot_rejects(Tables(spark, data_dir).market_snapshots), "snapshot_rejects")


def candle_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle rows staging drops or cannot time, with the reason, written to
    quarantine."""
    return _quarantined(spark, staging.candle_rejects(Tables(spark, data_dir).ohlc_candles), "candle_rejects")


# ---------------------------------------------------------------- marts
def latest_market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest staged snapshot per canonical symbol."""
    t = Tables(spark, data_dir)
    return marts.latest_market_snapshot(staging.stg_market_snapshots(t.market_snapshots), t.assets)


def hourly_bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bar statistics per canonical symbol."""
    t = Tables(spark, data_dir)
    return marts.hourly_bar_rollup(staging.stg_stream_prices(t.minute_bars), t.assets)


def daily_candle_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily candle metrics per canonical symbol."""
    t = Tables(spark, data_dir)
    return marts.daily_candle_metrics(staging.stg_ohlc_candles(t.ohlc_candles), t.assets)


def refresh_volatility_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the hour-partitioned volatility mart, read back."""
    t = Tables(spark, data_dir)
    path = run_folder(spark, "volatility_mart") + "/mart_volatility"
    return refresh.refresh_volatility_mart(t.minute_bars, t.ohlc_candles, t.assets, path)


def refresh_price_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the hour-partitioned price mart, read back."""
    t = Tables(spark, data_dir)
    path = run_folder(spark, "price_mart") + "/mart_crypto_prices"
    return refresh.refresh_price_mart(t.minute_bars, t.market_snapshots, t.assets, path)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard panels stored in one step; the board with each asset's
    latest figures."""
    t = Tables(spark, data_dir)
    return maintained.refresh_dashboard(spark, t.minute_bars, t.market_snapshots, t.ohlc_candles, t.assets,
                                        run_folder(spark, "dashboard"))


# ---------------------------------------------------------------- snapshots
def _daily(t: Tables) -> DataFrame:
    return snapshots.daily_prices(snapshots.merge_market_snapshots(t.market_snapshots), t.assets)


def merge_market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw snapshots upserted into an empty deduplicated table, read back."""
    t = Tables(spark, data_dir)
    path = run_folder(spark, "snapshot_merge") + "/market_snapshots_dedup"
    return upserts.upsert_snapshots(spark, t.market_snapshots, path)


def merge_ohlc_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw candles upserted into an empty deduplicated table, read back."""
    t = Tables(spark, data_dir)
    path = run_folder(spark, "candle_merge") + "/ohlc_candles_dedup"
    return upserts.upsert_candles(spark, t.ohlc_candles, path)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day returns per asset."""
    return snapshots.daily_returns(_daily(Tables(spark, data_dir)))


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-cap share per asset and date."""
    return snapshots.market_dominance(_daily(Tables(spark, data_dir)))


def cap_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets and market cap per category and date."""
    return snapshots.cap_category_mix(_daily(Tables(spark, data_dir)))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day rank changes."""
    return snapshots.rank_movers(_daily(Tables(spark, data_dir)))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten biggest gainers and losers on the latest date."""
    return snapshots.top_movers(_daily(Tables(spark, data_dir)))


def snapshot_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned name, rank and category history per asset: stored for all
    days but the last, which is then merged in as a daily run does."""
    daily = _daily(Tables(spark, data_dir)).checkpoint()
    last = F.lit(daily.agg(F.max("snapshot_date")).first()[0])
    path = run_folder(spark, "snapshot_versions") + "/history"
    upserts.maintain_versions(spark, daily.where(F.col("snapshot_date") < last), path)
    return upserts.maintain_versions(spark, daily.where(F.col("snapshot_date") == last), path)


def maintain_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same history kept up as loads arrive: here in two batches, the last
    week's loads first, so that all older days come late."""
    t, root = Tables(spark, data_dir), run_folder(spark, "snapshot_history")
    loaded = F.to_date(F.substring("ingested_at", 1, 10))
    week = t.market_snapshots.agg(F.date_sub(F.max(loaded), 7)).first()[0]
    recent = F.coalesce(loaded > F.lit(week), F.lit(False))
    maintained.add_to_snapshot_history(spark, t.market_snapshots.where(recent), t.assets, root)
    return maintained.add_to_snapshot_history(spark, t.market_snapshots.where(~recent), t.assets, root)


def duplicate_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset-days loaded more than once."""
    return snapshots.duplicate_snapshot_report(Tables(spark, data_dir).market_snapshots)


# ---------------------------------------------------------------- bar analytics
def _staged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_stream_prices(Tables(spark, data_dir).minute_bars)


def rolling_24h_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 24-hour volatility of hourly log returns."""
    return analytics.rolling_24h_volatility(_staged_bars(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """EWMA hourly volatility (decay 0.94)."""
    return analytics.ewma_volatility(_staged_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall per asset."""
    return analytics.max_drawdown(_staged_bars(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of hourly log returns."""
    return analytics.return_correlations(_staged_bars(spark, data_dir))


def price_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose price jumped more than 5% from the previous bar."""
    return analytics.price_spike_alerts(_staged_bars(spark, data_dir))


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily log-price trend lines per asset."""
    return analytics.price_trend_fit(_staged_bars(spark, data_dir))


def bar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-minute runs in each asset's bar series."""
    return analytics.bar_gap_report(_staged_bars(spark, data_dir))


def rollup_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars rolled up from minute bars."""
    return analytics.rollup_minute_bars(_staged_bars(spark, data_dir), 60)


def load_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses against loaded tables: which dates need loading again."""
    t = Tables(spark, data_dir)
    return completeness.load_completeness(t.market_responses, t.candle_responses, t.market_snapshots, t.ohlc_candles, t.assets)


# ---------------------------------------------------------------- quality
def _models(t: Tables) -> dict[str, DataFrame]:
    bars = staging.stg_stream_prices(t.minute_bars)
    snaps = staging.stg_market_snapshots(t.market_snapshots)
    cands = staging.stg_ohlc_candles(t.ohlc_candles)
    latest = marts.latest_market_snapshot(snaps, t.assets)
    return {
        "stg_stream_prices": bars,
        "stg_market_snapshots": snaps,
        "stg_ohlc_candles": cands,
        "mart_crypto_prices": marts.price_mart(bars, latest, t.assets),
        "mart_volatility": refresh.build_volatility_mart(bars, cands, t.assets),
    }


def daily_transform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging, full mart builds, quality rules; one summary row per model."""
    t = Tables(spark, data_dir)
    return transform.daily_transform_run(spark, t.minute_bars, t.market_snapshots, t.ohlc_candles, t.assets,
                                         run_folder(spark, "daily_transform"))


# ---------------------------------------------------------------- streaming
def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_folder(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


# ---------------------------------------------------------------- models
def _volatility_mart(t: Tables) -> DataFrame:
    return refresh.build_volatility_mart(
        staging.stg_stream_prices(t.minute_bars), staging.stg_ohlc_candles(t.ohlc_candles), t.assets
    )


def volatility_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly volatility mart's rows (a full build, not stored)."""
    return _volatility_mart(Tables(spark, data_dir))


def lane_price_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily snapshot prices against the stream's last bar price that day."""
    t = Tables(spark, data_dir)
    return snapshots.lane_price_divergence(_daily(t), staging.stg_stream_prices(t.minute_bars), t.assets)
