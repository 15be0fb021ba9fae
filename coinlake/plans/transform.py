"""The daily transform: staging views, both mart refreshes, the quality
report, and a per-model summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.operators import quality, staging
from coinlake.plans import refresh


def daily_transform_run(spark: SparkSession, bars: DataFrame, snapshots: DataFrame, candles: DataFrame,
                        assets: DataFrame, root: str, as_of=None, fail_on_error: bool = False) -> DataFrame:
    """Expose staging as views, refresh both marts under ``root`` (full build
    when ``as_of`` is None), store the quality report under ``root`` and
    return ``model, row_count, failed_rules``. With ``fail_on_error`` a
    failing rule raises after the report is stored."""
    stg = {
        "stg_stream_prices": staging.stg_stream_prices(bars),
        "stg_market_snapshots": staging.stg_market_snapshots(snapshots),
        "stg_ohlc_candles": staging.stg_ohlc_candles(candles),
    }
    for name, df in stg.items():
        df.createOrReplaceTempView(name)
    models = dict(stg)
    models["mart_crypto_prices"] = refresh.refresh_price_mart(
        bars, snapshots, assets, f"{root}/mart_crypto_prices", as_of=as_of)
    models["mart_volatility"] = refresh.refresh_volatility_mart(
        bars, candles, assets, f"{root}/mart_volatility", as_of=as_of)
    report = quality.quality_report(models, assets)
    report.write.mode("overwrite").parquet(f"{root}/quality_report")
    stored = spark.read.parquet(f"{root}/quality_report")
    failed = stored.groupBy("model").agg(F.count_if(~F.col("passed")).alias("failed_rules"))
    counts = None
    for name, df in models.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    summary = counts.join(failed, "model", "left").select(
        "model", "row_count", F.coalesce("failed_rules", F.lit(0)).cast("bigint").alias("failed_rules")
    )
    if fail_on_error and stored.where(~F.col("passed")).limit(1).count():
        raise RuntimeError("data-quality rules failed; see the stored report")
    return summary
