"""Asset labels.

The stream labels an asset by its coin id (``bitcoin``), the batch lane by its
ticker (``BTC``), sometimes upper-cased either way. A *canonical* symbol is the
upper-cased coin id: an upper-cased label equal to some upper(coin_id) stays,
one equal to a ticker becomes that asset's upper(coin_id), anything else stays
as upper-cased text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def asset_aliases(assets: DataFrame) -> DataFrame:
    """One row per label a symbol may carry: ``alias`` (upper-case) to
    ``canonical`` (upper-cased coin id). Coin ids win over tickers."""
    by_coin = assets.where(F.col("coin_id").isNotNull()).select(
        F.upper("coin_id").alias("alias"), F.upper("coin_id").alias("canonical"), F.lit(0).alias("prio")
    )
    by_ticker = assets.where(F.col("ticker").isNotNull()).select(
        F.col("ticker").alias("alias"), F.upper("coin_id").alias("canonical"), F.lit(1).alias("prio")
    )
    return (
        by_coin.unionByName(by_ticker)
        .groupBy("alias")
        .agg(F.min_by("canonical", F.struct("prio", "canonical")).alias("canonical"))
    )


def canonical_symbols(df: DataFrame, assets: DataFrame, col: str = "symbol", out: str = "symbol") -> DataFrame:
    """Replace (or add, when ``out`` differs) ``col`` with its canonical symbol."""
    aliases = asset_aliases(assets).withColumnRenamed("alias", "__alias")
    joined = df.join(aliases, F.upper(F.col(col)) == F.col("__alias"), "left")
    value = F.coalesce(F.col("canonical"), F.upper(F.col(col)))
    return joined.withColumn(out, value).drop("__alias", "canonical")

