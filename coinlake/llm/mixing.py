"""Mix document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
_SLICES = 12  # bits: a source's shuffled order is summed up in 4096 slices


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: float) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Sources by code point, null last, take ``weights`` in turn and share
    ``share`` times all words in proportion. None gets over ``repeats`` times
    its own words; the excess goes to the others by weight. With w the
    weights and c these limits, the targets are min(c, level * w), where level
    spends the budget: the first source, by rising c / w, that the budget left
    by those before it can't lift to its limit fixes the level.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_level = Window.orderBy("full_at", "w", F.col("source").asc_nulls_last())
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("w").over(onward)
    return (
        sizes.withColumn("w", F.get(cycle, turn % len(weights)))
        .withColumn("most", repeats * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("w"))
        .withColumn("level", level)
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True).over(everything))
        .select("source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("w")), F.col("most")).alias("target"))
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: float = 2.0, seed: int = 7
) -> DataFrame:
    """Serve ``docs`` (``doc_id, text, source``) so that sources meet their targets.

    Each source's documents are shuffled by a seeded hash and queued, over and
    over up to ``repeats`` times. A document's virtual finish time is the words
    its source has served with it, divided by the source's target; the mix is
    all documents in order of that time, cut where the total budget is spent,
    which is at time 1. The document being served there counts in part.

    Returns a row per document, range-sorted by its first virtual finish time:
    ``doc_id, source, text_hash, size, source_size, target, virtual_finish,
    taken``. Null texts have size 0 and a null source is a source of its own.
    Equal rows are queued one after the other; sources without words have
    target 0 and no finish time.
    """
    sized = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "text_hash")),
        "mix-sizes",
    ).withColumn("slice", F.shiftrightunsigned("turn", 64 - _SLICES))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    slices = slices.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    slices = _by_source(slices, targets)
    queue = Window.partitionBy("source", "slice").orderBy("turn", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    a, b = sized.alias("a"), slices.alias("b")
    queued = a.join(b, F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.slice") == F.col("b.slice"))).select(
        "a.*", "b.source_size", "b.target", "b.base"
    )
    served = queued.withColumn("end", F.col("base") + F.sum("size").over(queue))
    passes = [_part(F.col("end") + k * F.col("source_size")) for k in range(-int(-repeats // 1))]
    taken = sum(passes[1:], passes[0])
    return served.select(
        "doc_id", "source", "text_hash", "size", "source_size", "target",
        F.try_divide(F.col("end").cast("double"), "target").alias("virtual_finish"), taken.alias("taken"),
    ).orderBy("virtual_finish", "source", "doc_id")


def _by_source(rows: DataFrame, targets: DataFrame) -> DataFrame:
    a, b = rows.alias("a"), targets.alias("b")
    return a.join(b, F.col("a.source").eqNullSafe(F.col("b.source"))).select("a.*", "b.source_size", "b.target")


def _part(end: Column) -> Column:
    """Words of a document that are served before its source's target is met."""
    start = end - F.col("size")
    return F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, with all their columns, as often as it
    takes them. One taken for less than half its words is left out, one of
    half or more is whole; documents without words are left out too. Equal
    rows share evenly what they take together."""
    named = ["doc_id", "source", "text_hash"]
    plan = mix_sources(docs, **options).groupBy(*named).agg(F.try_divide(F.sum("taken"), F.sum("size")).alias("times"))
    plan = plan.select(*(F.col(n).alias(f"_{n}") for n in named), F.round("times").cast("int").alias("_times")).where("_times > 0")
    rows = docs.select(F.struct("*").alias("row"))
    same = [
        F.col("row.doc_id").cast("long").eqNullSafe(F.col("_doc_id")), F.col("row.source").cast("string").eqNullSafe(F.col("_source")),
        F.xxhash64("row.text") == F.col("_text_hash"),
    ]
    copies = rows.join(plan, same).select("row", F.explode(F.sequence(F.lit(1), "_times")))
    return copies.select("row.*")
