"""Stored minute bars against bars recomputed from the ticks: which one of them
stays, and what it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.functions.numeric import positive_price
from coinlake.operators.ticks import BAR_COLUMNS, bars_from_ticks

# What decides between bars of one asset and minute, in this order.
_ORDER = ["record_count", "from_ticks", "price_usd", "avg_price", "min_price", "max_price", "price_stddev",
          "open_price", "close_price", "window_start", "window_end"]
_KEY = ["symbol", "event_timestamp"]


def _lower(rows: DataFrame) -> DataFrame:
    return rows.withColumn("symbol", F.lower("symbol"))


def repaired_bars(stored: DataFrame, ticks: DataFrame) -> DataFrame:
    """One whole bar per lower-cased symbol and event time, with its ``source``
    (``ticks`` if recomputed, else ``stored``): the one with the most ticks,
    among equals a recomputed one, then the one with the largest values (null
    is smallest, NaN largest). Bars without a positive price don't count.

    The choice is a maximum, so repeats of a busy asset are reduced before the
    shuffle, and repairing the result again changes no bar.
    """
    recomputed = bars_from_ticks(_lower(ticks), 1).withColumn("from_ticks", F.lit(True))
    both = _lower(stored.select(*BAR_COLUMNS)).withColumn("from_ticks", F.lit(False)).unionByName(recomputed)
    best = both.where(positive_price(F.col("price_usd"))).groupBy(*_KEY).agg(F.max(F.struct(*_ORDER)).alias("bar"))
    columns = [c if c in _KEY else F.col("bar")[c].alias(c) for c in BAR_COLUMNS]
    return best.select(*columns, F.when(F.col("bar.from_ticks"), "ticks").otherwise("stored").alias("source"))


def set_aside_bars(stored: DataFrame, repaired: DataFrame) -> DataFrame:
    """Stored bars that a repair left out, equal ones as one row with their
    number in ``copies``. ``reason`` is ``unusable`` for a bar without a
    positive price and ``replaced`` for one that another bar or copy outdid."""
    # Sorting and grouping take NaN as equal to itself, as the join below does.
    counted = _lower(stored.select(*BAR_COLUMNS)).groupBy(*BAR_COLUMNS).agg(F.count("*").alias("copies"))
    kept = repaired.where("source = 'stored'").select(*[F.col(c).alias(f"kept_{c}") for c in BAR_COLUMNS])
    # The key takes plain equality, so that the shuffle can go by it.
    same = [F.col(c) == F.col(f"kept_{c}") if c in _KEY else F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in BAR_COLUMNS]
    stays = F.col("kept_event_timestamp").isNotNull().cast("long")
    reason = F.when(positive_price(F.col("price_usd")), "replaced").otherwise("unusable")
    out = counted.join(kept, same, "left").withColumn("copies", F.col("copies") - stays)
    return out.where("copies > 0").select(*BAR_COLUMNS, "copies", reason.alias("reason"))
