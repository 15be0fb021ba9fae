"""Upserts into stored, deduplicated tables (snapshots keyed by symbol and
date, candles keyed by symbol and candle time).

Plain Parquet has no MERGE, so an upsert rewrites only the date partitions a
batch touches: the stored rows of those dates are merged with the batch,
checkpointed to the shared checkpoint folder (cutting the plan's link to the
files about to be replaced) and written back with dynamic partition
overwrite. Re-merging the same rows changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake import schemas
from coinlake.operators.candles import merge_ohlc_candles
from coinlake.operators.snapshots import merge_market_snapshots
from coinlake.session import checkpoint_root
from coinlake.sources.sinks import table_exists


def _upsert(spark: SparkSession, batch: DataFrame, path: str, schema, merge, part_col: str, part=None) -> DataFrame:
    """Merge ``batch`` into the table at ``path``, which is partitioned by
    ``part_col``: a column of the table, or ``part``, an expression of the key."""
    checkpoint_root(spark)
    cols = [f.name for f in schema.fields]
    part = F.col(part_col) if part is None else part
    batch = batch.select(*cols)
    if table_exists(spark, path):
        stored = spark.read.schema(schemas.nullable(schema)).parquet(path) if part_col in cols else _with_partition(spark, path, schema, part_col)
        touched = batch.select(part.alias("__touched")).distinct()
        hit = stored.join(touched, F.col(part_col).cast("string") == F.col("__touched"), "left_semi")
        merged = merge(hit.select(*cols), batch)
    else:
        merged = merge(batch)
    merged = merged.withColumn(part_col, part).checkpoint(eager=True)
    # Balanced by size, so that a large date is written by several tasks.
    (
        merged.hint("rebalance", part_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .parquet(path)
    )
    return spark.read.schema(schemas.nullable(schema)).parquet(path).select(*cols)


def _with_partition(spark: SparkSession, path: str, schema, part_col: str) -> DataFrame:
    return spark.read.schema(schemas.nullable(schema).add(part_col, "string")).parquet(path)


def upsert_snapshots(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Upsert raw snapshot rows into the deduplicated snapshot table at
    ``path`` (partitioned by snapshot date) and return the table."""
    return _upsert(spark, batch, path, schemas.MARKET_SNAPSHOTS, merge_market_snapshots, "snapshot_date")


def upsert_candles(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Upsert raw candle rows into the deduplicated candle table at ``path``
    and return the table.

    A candle key (symbol, candle time) can come from runs of different dates,
    so the table is partitioned by the day of the candle time, which is part of
    the key: every stored row of a key lies in a partition that is rewritten.
    """
    day = F.regexp_extract("candle_time", r"^\d{4}-\d{2}-\d{2}", 0)
    day = F.when(day == "", "none").otherwise(day)
    return _upsert(spark, batch, path, schemas.OHLC_CANDLES, merge_ohlc_candles, "candle_day", day)


def maintain_versions(spark: SparkSession, day: DataFrame, path: str) -> DataFrame:
    """Fold one day of daily prices (``snapshots.daily_prices`` rows, all of
    one date later than the stored history) into the version history at
    ``path`` and return the stored history. The first call starts it."""
    from coinlake.operators.snapshots import VERSION_COLUMNS, merge_day_into_versions, snapshot_versions

    checkpoint_root(spark)
    if table_exists(spark, path):
        stored = spark.read.parquet(path).select(*VERSION_COLUMNS)
        merged = merge_day_into_versions(stored, day)
    else:
        merged = snapshot_versions(day)
    merged.checkpoint(eager=True).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*VERSION_COLUMNS)
