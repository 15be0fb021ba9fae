"""Landed responses compared with the loaded tables, per lane and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions.symbols import canonical_symbols
from coinlake.operators.ingest import candle_rows, market_snapshot_rows


def load_completeness(market_responses: DataFrame, candle_responses: DataFrame, snapshots: DataFrame,
                      candles: DataFrame, assets: DataFrame) -> DataFrame:
    """Per lane and snapshot date, the rows that its responses give and those
    that the table holds, repeats included, and ``missing_items``: the assets
    (for candles, assets and candle times) that landed but were not loaded.

    ``status`` is ``not_loaded`` or ``not_landed`` where one side has no rows,
    ``partial`` where items are missing, else ``complete``. Items are counted
    before they are compared, so each one crosses the network once per task.
    """
    sides = [
        ("markets", True, market_snapshot_rows(market_responses, assets.select("coin_id"))),
        ("markets", False, snapshots),
        ("candles", True, candle_rows(candle_responses, assets)),
        ("candles", False, candles),
    ]
    rows = None
    for lane, landed, table in sides:
        time = F.col("candle_time") if lane == "candles" else F.lit(None).cast("string")
        side = table.select(F.lit(lane).alias("lane"), "snapshot_date", "symbol", time.alias("candle_time"), F.lit(int(landed)).alias("landed"))
        rows = side if rows is None else rows.unionByName(side)
    items = canonical_symbols(rows, assets).groupBy("lane", "snapshot_date", "symbol", "candle_time").agg(
        F.sum("landed").alias("landed"), F.sum(1 - F.col("landed")).alias("loaded")
    )
    report = items.groupBy("lane", "snapshot_date").agg(
        F.sum("landed").alias("landed_rows"), F.sum("loaded").alias("loaded_rows"),
        F.count_if(F.col("loaded") == 0).alias("missing_items"),
    )
    status = (
        F.when(F.col("loaded_rows") == 0, "not_loaded").when(F.col("landed_rows") == 0, "not_landed")
        .when(F.col("missing_items") == 0, "complete").otherwise("partial")
    )
    return report.withColumn("status", status)
