"""Shared helpers: stored intermediate tables, word hashes, link components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.session import run_folder

#: Odd multipliers that give the words of a shingle different weights by place.
PLACE = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63],
    dtype=np.uint64,
)

FEW = 0.02  # share of new links under which another round doesn't pay


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read
    it back. This cuts the lineage: a lost executor costs no earlier stage."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit sums over all bits."""
    h = (h ^ (h >> np.uint64(29))) * PLACE[1]
    return h ^ (h >> np.uint64(32))


_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)  # masks of the first n of eight


def spelling_hashes(text: bytes, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word; ``start`` and ``size`` say which bytes of
    ``text`` it has. Reads eight bytes of all words at a time."""
    eight = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    h = size.astype(np.uint64) * PLACE[0]
    left, at = np.flatnonzero(size > 0), 0
    while len(left):
        part = eight[start[left] + at] & _BYTES[np.minimum(size[left] - at, 8)]
        h[left] = mixed((h[left] ^ part) * PLACE[2])
        at += 8
        left = left[size[left] > at]
    return h


def word_hashes(words: list[bytes]) -> np.ndarray:
    size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    return spelling_hashes(b"".join(words), np.cumsum(size) - size, size)


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of a text.

    Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer words has one shingle, the whole sequence; without words it has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], dtype=np.uint64)
    h = word_hashes(words)
    n = len(h) - width + 1
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total += h[k : k + n] * PLACE[k % len(PLACE)] + np.uint64(k)
    total = np.sort(mixed(total))
    return total[np.diff(total, prepend=~total[:1]) != 0]


def groups_in_order(batches: Iterable[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Tables of equal ``key``, from batches sorted by it; holds one group at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = [batch.column(k).to_numpy(zero_copy_only=False) for k in key]
        change = np.zeros(batch.num_rows, dtype=bool)
        for c in codes:
            change[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end == start:
                continue
            now = tuple(c[start] for c in codes)
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            last = now
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of ``links`` (``a, b``, 64-bit ids) that is
    not itself the smallest id of its component.

    Alternating stars: every node hands its neighbours the smallest id it
    knows, first the larger ones, then the smaller ones, until each component
    is one star around its smallest id. Rounds grow with the logarithm of the
    longest path; each works on an edge table of at most the first size.
    """
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges = stored(links.where("a <> b").select(high, low).distinct(), "links")
    before = None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if after == before or not after[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = after
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")
        )
        edges = stored(small.distinct(), "links")


def linked_groups(blocks: DataFrame, near: Callable[[Column, Column], Column], verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of the ids whose pairs share a block and are verified.

    ``blocks`` has ``block``, ``item``: a struct with a 64-bit ``id`` and, first,
    a ``rank``. ``near(a, b)`` is a cheap filter over two items; ``verify`` takes
    distinct pairs ``a, b`` of ids and returns the true links among them.

    A block of a thousand copies would make a million pairs, nearly all of
    them inside one component. So a block's items first meet only four of its
    members in other components: those of highest rank, then others in each
    round, until a round adds few links. Then all pairs of a block whose ends are
    still in different components are verified. No link between components is
    missed, and large groups cost what their size costs.
    """
    several = blocks.groupBy("block").count().where("count > 1")
    shared = stored(blocks.join(several, "block", "left_semi"), "shared-blocks")
    divided = shared.select("block", "item", F.col("item.id").alias("component"))
    groups, total, round_no, pays = None, 0, 0, True
    while pays:
        part = F.pmod(F.xxhash64("component"), F.lit(4))
        order = F.xxhash64("item.id", F.lit(round_no)) if round_no else F.lit(0)
        leaders = [F.max(F.when(part == k, F.struct(order.alias("order"), "item", "component"))).alias(f"leader{k}") for k in range(4)]
        led = divided.join(divided.groupBy("block").agg(*leaders), "block")
        met = led.select("item", "component", F.explode(F.array(*[f"leader{k}" for k in range(4)])).alias("leader"))
        met = met.where("component <> leader.component").select(F.col("item").alias("a"), F.col("leader.item").alias("b"))
        links = stored(verify(stored(_pairs(met, near), "pairs")), "verified")
        new = links.count()
        pays, total, round_no = new > FEW * total, total + new, round_no + 1
        groups = connected_components(groups.toDF("a", "b").union(links) if groups else links)

        grouped = shared.join(groups, F.col("item.id") == F.col("id"), "left")
        grouped = grouped.select("block", "item", F.coalesce("component", "item.id").alias("component"))
        open_blocks = grouped.groupBy("block").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
        divided = stored(grouped.join(open_blocks, "block", "left_semi"), "open-blocks")
    a, b = divided.alias("a"), divided.alias("b")
    apart = F.col("a.component") < F.col("b.component")
    rest = a.join(b, (F.col("a.block") == F.col("b.block")) & apart & near(F.col("a.item"), F.col("b.item")))
    more = verify(stored(_pairs(rest.select(F.col("a.item").alias("a"), F.col("b.item").alias("b")), near), "pairs"))
    return connected_components(groups.toDF("a", "b").union(more))


def _pairs(items: DataFrame, near: Callable[[Column, Column], Column]) -> DataFrame:
    """Distinct pairs of different ids, smaller first, that pass the filter."""
    kept = items.where(F.col("b").isNotNull() & (F.col("a.id") != F.col("b.id")) & near(F.col("a"), F.col("b")))
    return kept.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
