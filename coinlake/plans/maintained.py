"""Stored tables that a run replaces as a whole, so that readers always find a
finished state: repaired bars, the snapshot history and the dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake import schemas
from coinlake.functions.symbols import canonical_symbols
from coinlake.functions.timeparse import strict_date
from coinlake.operators import marts, repair, reports
from coinlake.operators.snapshots import (
    VERSION_COLUMNS, daily_prices, merge_market_snapshots, version_values, versions_of_values,
)
from coinlake.operators.staging import stg_market_snapshots, stg_ohlc_candles, stg_stream_prices
from coinlake.operators.ticks import BAR_COLUMNS
from coinlake.plans.refresh import PARTITION_COLUMN, build_volatility_mart
from coinlake.sources.sinks import write_hour_partitioned
from coinlake.sources.versions import current_version, replace_version


def repair_minute_bars(spark: SparkSession, stored: DataFrame, ticks: DataFrame, root: str) -> DataFrame:
    """Store one bar per asset and minute, the fullest of the ``stored`` ones and
    those recomputed from ``ticks``, in hour folders under ``root``, and beside
    them the stored bars that were left out. Returns the repaired table."""

    def write(folder: str) -> None:
        write_hour_partitioned(repair.repaired_bars(stored, ticks), f"{folder}/bars", "event_timestamp", PARTITION_COLUMN, replace_all=True)
        repair.set_aside_bars(stored, spark.read.parquet(f"{folder}/bars")).write.parquet(f"{folder}/set_aside")

    folder = replace_version(spark, root, write)
    return spark.read.parquet(f"{folder}/bars").select(*BAR_COLUMNS, "source")


def add_to_snapshot_history(spark: SparkSession, batch: DataFrame, assets: DataFrame, root: str) -> DataFrame:
    """Take a batch of raw snapshots into the version history under ``root`` and
    return the history (as ``snapshots.snapshot_versions`` of all rows so far).

    Batches may come in any order and more than once, and hold any dates. Only
    the assets in the batch are worked on, each from its first date in the batch
    on: what it had before that date stays, and the days from there on are put
    in order again. A batch counts once its history is stored; if a run stops
    before, run it again. Rows without a date belong to no version.
    """
    number, before = current_version(spark, root)
    loads = f"{root}/loads"
    batch = merge_market_snapshots(batch.where("snapshot_date IS NOT NULL"))
    # In order of date, so that a later run skips the files of older days. What
    # a stopped run has left under this number is replaced.
    batch.repartitionByRange("snapshot_date").sortWithinPartitions("snapshot_date").write.mode("overwrite").parquet(f"{loads}/taken={number + 1}")

    schema = schemas.nullable(schemas.MARKET_SNAPSHOTS).add("taken", "integer")
    taken = spark.read.schema(schema).parquet(loads).where(F.col("taken") <= number + 1)
    new = canonical_symbols(taken.where(F.col("taken") == number + 1), assets)
    since = new.groupBy("symbol").agg(F.min("snapshot_date").alias("since"))
    first = since.agg(F.min("since")).first()[0]
    if first is None and before:
        return spark.read.parquet(f"{before}/history").select(*VERSION_COLUMNS)

    days = daily_prices(merge_market_snapshots(taken.where(F.col("snapshot_date") >= F.lit(first))), assets)
    since = since.withColumn("since", strict_date(F.col("since")))
    values = version_values(days).join(since, "symbol").where(F.col("snapshot_date") >= F.col("since")).drop("since")
    if before:
        known = spark.read.parquet(f"{before}/history").select(*VERSION_COLUMNS).join(since, "symbol", "left")
        # A version's first day stands for all of its days.
        earlier = known.where(F.col("valid_from") < F.col("since")).withColumnRenamed("valid_from", "snapshot_date")
        history = versions_of_values(values.unionByName(earlier.select(*values.columns)))
        history = history.unionByName(known.where("since IS NULL").select(*VERSION_COLUMNS))
    else:
        history = versions_of_values(values)
    folder = replace_version(spark, root, lambda folder: history.write.parquet(f"{folder}/history"))
    return spark.read.parquet(f"{folder}/history").select(*VERSION_COLUMNS)


PANELS = ("live_prices", "price_trend", "volatility", "cap_rankings", "candles", "price_changes")


def refresh_dashboard(spark: SparkSession, bars: DataFrame, snapshots: DataFrame, candles: DataFrame,
                      assets: DataFrame, root: str) -> DataFrame:
    """Store the six ``PANELS`` and the board under ``root`` and put them in force
    together; :func:`dashboard_panel` reads them. Returns the board: one row per
    asset in any lane with its latest figures, null where it has none. Live
    prices are per asset, whichever label its bars carry."""
    staged, timed = stg_stream_prices(bars), stg_ohlc_candles(candles)

    def write(folder: str) -> None:
        marts.latest_market_snapshot(stg_market_snapshots(snapshots), assets).write.parquet(f"{folder}/latest_snapshots")
        latest = spark.read.parquet(f"{folder}/latest_snapshots")
        panels = (
            reports.live_prices(canonical_symbols(staged, assets)), reports.price_trend(staged),
            reports.volatility_by_symbol(build_volatility_mart(staged, timed, assets)),
            reports.market_cap_rankings(latest), reports.candle_table(timed), reports.price_change_24h(latest),
        )
        for name, rows in zip(PANELS, panels):
            rows.write.parquet(f"{folder}/{name}")
        stored = [spark.read.parquet(f"{folder}/{name}") for name in PANELS]
        board(*stored, reports.last_candles(canonical_symbols(timed, assets))).write.parquet(f"{folder}/board")

    def board(live, trend, volatility, rankings, candle_rows, changes, last) -> DataFrame:
        parts = [
            live.select("symbol", F.col("event_timestamp").alias("bar_time"), "price_usd", "direction"),
            volatility.select("symbol", F.col("composite_volatility_score").alias("volatility_score")),
            rankings.select("symbol", "market_cap", F.col("position").alias("cap_position")),
            changes.select("symbol", "price_change"),
            last,
        ]
        return reduce(lambda a, b: a.join(b, "symbol", "full"), parts)

    replace_version(spark, root, write)
    return dashboard_panel(spark, root, "board")


def dashboard_panel(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the ``PANELS``, or ``board``, of the last finished refresh. For
    several panels of one state, read them from one ``current_version``."""
    return spark.read.parquet(f"{current_version(spark, root)[1]}/{name}")
