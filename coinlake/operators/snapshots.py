"""Market snapshots: deduplicating merges, daily prices and the analytics
built on them (returns, dominance, category mix, rank moves, top movers,
change history) plus load-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinlake.functions.numeric import positive_price
from coinlake.functions.symbols import canonical_symbols
from coinlake.functions.timeparse import strict_date
from coinlake.operators.marts import first_per_key
from coinlake.operators.staging import market_cap_category
from coinlake.schemas import SNAPSHOT_COLUMNS


def merge_preference() -> list:
    """Which stored snapshot wins for one asset and date: the latest load (null
    is oldest), then the larger measures, then the smaller name."""
    return [
        F.col("ingested_at").desc_nulls_last(),
        F.col("price_usd").desc_nulls_last(),
        F.col("market_cap").desc_nulls_last(),
        F.col("volume_24h").desc_nulls_last(),
        F.col("fdv").desc_nulls_last(),
        F.col("price_change").desc_nulls_last(),
        F.col("rank").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
    ]


def merge_market_snapshots(*batches: DataFrame) -> DataFrame:
    """Merge snapshot batches (a stored table and new loads) into one row per
    upper-cased symbol and snapshot date; the latest load wins. The result does
    not depend on batch order and merging the same rows again changes nothing."""
    rows = batches[0].select(*SNAPSHOT_COLUMNS)
    for b in batches[1:]:
        rows = rows.unionByName(b.select(*SNAPSHOT_COLUMNS))
    rows = rows.withColumn("symbol", F.upper("symbol"))
    return first_per_key(rows, ["symbol", "snapshot_date"], merge_preference()).select(*SNAPSHOT_COLUMNS)


def daily_preference() -> list:
    """Which merged snapshot wins when two labels of one asset meet on a date:
    the latest load, then the larger market cap, then the merge order."""
    return [F.col("ingested_at").desc_nulls_last(), F.col("market_cap").desc_nulls_last()] + merge_preference()[1:]


def daily_prices(merged: DataFrame, assets: DataFrame) -> DataFrame:
    """One priced snapshot per canonical symbol and date from merged
    snapshots: positive prices only; where two labels of one asset meet on a
    date, the latest load, then the larger market cap, wins."""
    priced = merged.where(positive_price(F.col("price_usd")))
    canon = canonical_symbols(priced, assets)
    dated = canon.withColumn("snapshot_date", strict_date(F.col("snapshot_date")))
    return first_per_key(dated, ["symbol", "snapshot_date"], daily_preference())


def daily_returns(daily: DataFrame) -> DataFrame:
    """Return against the asset's previous snapshot date (gaps allowed)."""
    w = Window.partitionBy("symbol").orderBy("snapshot_date")
    prev_date = F.lag("snapshot_date").over(w)
    prev_price = F.lag("price_usd").over(w)
    return daily.select(
        "symbol", "snapshot_date", "price_usd",
        prev_date.alias("prev_date"),
        F.datediff("snapshot_date", prev_date).alias("gap_days"),
        (F.col("price_usd") / prev_price - 1).alias("daily_return"),
    )


def market_dominance(daily: DataFrame) -> DataFrame:
    """Each asset's share of the date's total market cap (dates whose total
    is 0 are left out)."""
    totals = daily.groupBy("snapshot_date").agg(F.sum("market_cap").alias("__total"))
    return (
        daily.join(totals, "snapshot_date")
        .where(F.col("__total") != 0)
        .select("snapshot_date", "symbol", "market_cap", (F.col("market_cap") / F.col("__total")).alias("share"))
    )


def cap_category_mix(daily: DataFrame) -> DataFrame:
    """Assets and summed market cap per date and market-cap category."""
    return daily.groupBy("snapshot_date", market_cap_category(F.col("market_cap")).alias("market_cap_category")).agg(
        F.count_distinct("symbol").alias("assets"), F.sum("market_cap").alias("total_market_cap")
    )


def _rank(col: str = "rank"):
    return F.when(F.col(col) != 0, F.col(col))


def rank_movers(daily: DataFrame) -> DataFrame:
    """Change of market-cap rank against the asset's previous snapshot date
    (rank 0 means unknown); positive means the asset moved up."""
    w = Window.partitionBy("symbol").orderBy("snapshot_date")
    ranked = daily.select(
        "symbol", "snapshot_date", _rank().alias("rank"),
        F.lag(_rank()).over(w).alias("prev_rank"),
        F.lag("snapshot_date").over(w).alias("__prev_date"),
    )
    return ranked.where(F.col("__prev_date").isNotNull()).select(
        "symbol", "snapshot_date", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("rank_change")
    )


def top_movers(daily: DataFrame, d=None, k: int = 10) -> DataFrame:
    """The ``k`` largest 24-hour gainers and losers on date ``d`` (default
    the latest date)."""
    day = daily.select(F.max("snapshot_date")).scalar() if d is None else F.lit(str(d)).cast("date")
    rows = daily.where(F.col("snapshot_date") == day).select("symbol", "price_change")
    sym = F.col("symbol").asc_nulls_last()
    gain_order = [F.col("price_change").desc_nulls_last(), sym]
    loss_order = [F.col("price_change").asc_nulls_last(), sym]
    gainers = rows.orderBy(*gain_order).limit(k).select(
        F.lit("gainer").alias("side"), F.row_number().over(Window.orderBy(*gain_order)).cast("int").alias("position"),
        "symbol", "price_change",
    )
    losers = rows.orderBy(*loss_order).limit(k).select(
        F.lit("loser").alias("side"), F.row_number().over(Window.orderBy(*loss_order)).cast("int").alias("position"),
        "symbol", "price_change",
    )
    return gainers.unionByName(losers)


VERSION_COLUMNS = ["symbol", "valid_from", "valid_to", "name", "rank", "market_cap_category"]


def version_values(daily: DataFrame) -> DataFrame:
    """What a version records of each day: name, rank (0 as null) and
    market-cap category."""
    return daily.select(
        "symbol", "snapshot_date", "name", _rank().alias("rank"),
        market_cap_category(F.col("market_cap")).alias("market_cap_category"),
    )


def versions_of_values(vals: DataFrame) -> DataFrame:
    """Versions from :func:`version_values`: one starts on an asset's first date
    and wherever a value differs from the previous date, and lasts until the
    next version."""
    w = Window.partitionBy("symbol").orderBy("snapshot_date")
    changed = (
        F.lag("snapshot_date").over(w).isNull()
        | ~F.lag("name").over(w).eqNullSafe(F.col("name"))
        | ~F.lag("rank").over(w).eqNullSafe(F.col("rank"))
        | ~F.lag("market_cap_category").over(w).eqNullSafe(F.col("market_cap_category"))
    )
    starts = vals.withColumn("__new", changed).where("__new").withColumnRenamed("snapshot_date", "valid_from")
    wv = Window.partitionBy("symbol").orderBy("valid_from")
    return starts.withColumn("valid_to", F.lead("valid_from").over(wv)).select(*VERSION_COLUMNS)


def snapshot_versions(daily: DataFrame) -> DataFrame:
    """Versioned history of each asset's name, rank and market-cap category."""
    return versions_of_values(version_values(daily))


def merge_day_into_versions(history: DataFrame, day: DataFrame) -> DataFrame:
    """Fold one later day of daily prices into a stored version history.

    An asset whose values are unchanged keeps its open version; a changed or
    new asset gets its open version closed on that date and a new version
    opened. Closed versions pass through untouched. A day that is loaded again
    replaces the versions that its earlier load opened or closed.
    """
    date = day.select(F.min("snapshot_date")).scalar()
    known = F.coalesce(F.col("valid_from") < date, F.lit(True))
    still = F.coalesce(F.col("valid_to") < date, F.lit(True))
    history = history.where(known).withColumn("valid_to", F.when(still, F.col("valid_to")))
    new = day.select(
        "symbol", F.col("snapshot_date").alias("__d"), F.col("name").alias("__name"),
        _rank().alias("__rank"), market_cap_category(F.col("market_cap")).alias("__cat"),
    )
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    j = open_.join(new, "symbol", "full")
    same = (
        F.col("name").eqNullSafe(F.col("__name"))
        & F.col("rank").eqNullSafe(F.col("__rank"))
        & F.col("market_cap_category").eqNullSafe(F.col("__cat"))
    )
    keep_open = j.where(F.col("__d").isNull() | (F.col("valid_from").isNotNull() & same)).select(*VERSION_COLUMNS)
    changed = j.where(F.col("__d").isNotNull() & ~(F.col("valid_from").isNotNull() & same))
    closing = changed.where(F.col("valid_from").isNotNull()).select(
        "symbol", "valid_from", F.col("__d").alias("valid_to"), "name", "rank", "market_cap_category"
    )
    opening = changed.select(
        "symbol", F.col("__d").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.col("__name").alias("name"), F.col("__rank").alias("rank"), F.col("__cat").alias("market_cap_category"),
    )
    return closed.select(*VERSION_COLUMNS).unionByName(keep_open).unionByName(closing).unionByName(opening)


def duplicate_snapshot_report(snapshots: DataFrame) -> DataFrame:
    """Asset-days loaded more than once: rows, distinct loads (a null load
    time counts as one) and rows that are exact copies of another."""
    exact = snapshots.groupBy(*SNAPSHOT_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    per_load = exact.groupBy("symbol", "snapshot_date", "ingested_at").agg(
        F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__distinct")
    )
    out = per_load.groupBy("symbol", "snapshot_date").agg(
        F.sum("__rows").alias("row_count"),
        F.count(F.lit(1)).alias("loads"),
        F.sum("__distinct").alias("__distinct_rows"),
    )
    return out.where(F.col("row_count") > 1).select(
        "symbol", "snapshot_date", "row_count", "loads",
        (F.col("row_count") - F.col("__distinct_rows")).alias("identical_extra_rows"),
    )


def lane_price_divergence(daily: DataFrame, staged_bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Cross-lane price check: each deduplicated daily snapshot price against
    the stream's last bar price of that UTC day for the same asset. Bars are
    reduced to one row per asset and day before the join."""
    bars = canonical_symbols(staged_bars, assets)
    last = bars.groupBy("symbol", F.to_date("event_timestamp").alias("snapshot_date")).agg(
        F.max(F.struct("event_timestamp", "record_count", "price_usd")).alias("__b")
    )
    joined = daily.select("symbol", "snapshot_date", F.col("price_usd").alias("snapshot_price")).join(
        last, ["symbol", "snapshot_date"], "left"
    )
    bar_price = F.col("__b.price_usd")
    return joined.select(
        "symbol", "snapshot_date", "snapshot_price",
        F.col("__b.event_timestamp").alias("last_bar_time"), bar_price.alias("bar_price"),
        (F.try_divide(F.col("snapshot_price") - bar_price, bar_price) * 100).alias("divergence_pct"),
    )
