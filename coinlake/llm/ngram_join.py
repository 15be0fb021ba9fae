"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Rare-first prefix filtering: if every document's shingles are sorted by how
many documents have them, two documents can only be similar if they share one
of their first few. Shingles of a single document come first and match
nothing, so most documents drop out before anything is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.llm.common import groups_in_order, linked_groups, shingles, stored

CHUNK = 1_000_000  # shingles sorted at once in a task; under 2**20, see _ROW
BUCKET_BYTES = 4 << 20  # shingle occurrences per bucket, on average
COMMON = 0.001  # share of documents from which a shingle is dealt with apart
_LOW, _ROW = np.uint64(44), np.uint64(20)  # bits of an occurrence: hash, document

_OCCURRENCE = np.dtype([("key", "<u8"), ("n", "<u4"), ("count", "<u4"), ("gram", "<u8")])
_BLOBS = pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("entries", pa.binary()), ("known", pa.binary())])
_BLOBS_SQL = "bucket int, docs binary, entries binary, known binary"


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """One pass over the texts: ``doc_id, n, key`` per document (``key``: hash of
    its shingle set, null without shingles) and ``gram, count`` for shingles
    that are common within a chunk of documents."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held, n_docs = [], 0, 0

        def common() -> pa.RecordBatch:
            grams, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(8, COMMON * n_docs)
            nulls = pa.nulls(int(often.sum()), pa.int64())
            return pa.RecordBatch.from_arrays([nulls, nulls, nulls, _signed(grams[often]), pa.array(counts[often])], names)

        names = ["doc_id", "n", "key", "gram", "count"]
        for batch in batches:
            sizes, keys = [], []
            for text in batch.column(1):
                s = shingles(text.as_py(), width)
                sizes.append(len(s))
                keys.append(np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).astype(np.int64) if len(s) else None)
                held.append(s)
                n_held, n_docs = n_held + len(s), n_docs + 1
                if n_held >= CHUNK:
                    yield common()
                    held, n_held, n_docs = [], 0, 0
            nulls = pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), nulls, nulls], names)
        if n_held:
            yield common()

    return docs.mapInArrow(sets, "doc_id long, n long, key long, gram long, count long")


def _occurrences(docs: DataFrame, width: int, buckets: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Shingle occurrences as arrays, a row per bucket of hashes and chunk.

    ``docs`` are the key and size of each document in the row, ``entries`` the
    low hash bits and document of each occurrence. Occurrences of common
    shingles, whose counts are known, travel in ``known`` by document, so that
    no bucket holds more of one shingle than of others.
    """
    grams, counts = common

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        n_held = 0

        def chunk() -> Iterator[pa.RecordBatch]:
            keys = np.fromiter(held, dtype=np.uint64, count=len(held))
            sizes = np.array([len(s) for s in held.values()], dtype=np.uint32)
            h, row = np.concatenate(list(held.values())), np.repeat(np.arange(len(keys)), sizes)
            bucket = ((h >> _LOW) * np.uint64(buckets) >> _ROW).astype(np.int32)
            known = np.empty(0, dtype=_OCCURRENCE)
            home = np.empty(0, dtype=np.int32)
            if len(grams):
                at = np.minimum(np.searchsorted(grams, h), len(grams) - 1)
                hit = grams[at] == h
                known = np.empty(int(hit.sum()), dtype=_OCCURRENCE)
                known["key"], known["n"], known["count"] = keys[row[hit]], sizes[row[hit]], counts[at[hit]]
                known["gram"] = (bucket[hit].astype(np.uint64) << _LOW) | (h[hit] & np.uint64((1 << 44) - 1))
                home = (known["key"] % np.uint64(buckets)).astype(np.int32)
                h, row, bucket = h[~hit], row[~hit], bucket[~hit]
            order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
            h, row, bucket = h[order], row[order], bucket[order]
            by_home = np.argsort(home, kind="stable")
            known, home = known[by_home], home[by_home]
            for b in np.union1d(np.unique(bucket), np.unique(home)).tolist():
                part = slice(*np.searchsorted(bucket, [b, b + 1]))
                used, local = np.unique(row[part], return_inverse=True)
                header = np.empty(len(used), dtype=[("key", "<u8"), ("n", "<u4")])
                header["key"], header["n"] = keys[used], sizes[used]
                entries = (h[part] << _ROW) | local.astype(np.uint64)
                own = known[slice(*np.searchsorted(home, [b, b + 1]))]
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (header, entries, own))], schema=_BLOBS)

        for batch in batches:
            for text in batch.column(0):
                s = shingles(text.as_py(), width)
                if not len(s):
                    continue
                key = xxhash.xxh3_64_intdigest(s.tobytes())
                if key not in held:  # copies in a chunk count once
                    held[key] = s
                    n_held += len(s)
                if n_held >= CHUNK:
                    yield from chunk()
                    held, n_held = {}, 0
        if held:
            yield from chunk()

    return docs.select("text").mapInArrow(deal, _BLOBS_SQL)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, and the end."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = False
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.append(np.flatnonzero(new), len(new))


def _shared(buckets: int):
    """Per bucket, the occurrences of shingles that two or more sets have."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_in_order(batches, ["bucket"]):
            bucket = group["bucket"][0].as_py()
            hashes, keys, sizes = [], [], []
            found = [np.frombuffer(x.as_py(), _OCCURRENCE) for x in group["known"]]
            for docs, entries in zip(group["docs"], group["entries"]):
                header = np.frombuffer(docs.as_py(), [("key", "<u8"), ("n", "<u4")])
                e = np.frombuffer(entries.as_py(), "<u8")
                row = (e & np.uint64((1 << 20) - 1)).astype(np.int64)
                hashes.append(e >> _ROW)
                keys.append(header["key"][row])
                sizes.append(header["n"][row])
            h, key, n = (np.concatenate(x) for x in (hashes, keys, sizes))
            order = np.argsort(h)
            cuts = _runs(h[order]) if len(h) else np.zeros(1, dtype=np.int64)
            again = order[np.repeat(np.diff(cuts) > 1, np.diff(cuts))]
            again = again[np.lexsort((key[again], h[again]))]
            again = again[_runs(h[again], key[again])[:-1]] if len(again) else again  # once per set
            if len(again):
                count = np.diff(_runs(h[again]))
                count = np.repeat(count, count)
                again, count = again[count > 1], count[count > 1]
                own = np.empty(len(again), dtype=_OCCURRENCE)
                own["key"], own["n"], own["count"] = key[again], n[again], count
                own["gram"] = (np.uint64(bucket) << _LOW) | h[again]
                found.append(own)
            all_found = np.concatenate(found)
            home = (all_found["key"] % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((all_found["key"], home))
            all_found, home = all_found[order], home[order]
            cuts = _runs(home) if len(home) else np.zeros(1, dtype=np.int64)
            empty = pa.array([b""], pa.binary())
            for start, end in zip(cuts, cuts[1:]):
                yield pa.RecordBatch.from_arrays([pa.array([home[start]], pa.int32()), empty, empty, pa.array([all_found[start:end].tobytes()], pa.binary())], schema=_BLOBS)

    return shared


def _candidates(percent: int):
    """Sets with enough shared shingles to be similar to another: ``id, n``,
    how much they share with others (``rank``), their shared shingles, rare
    first, and 512 parities of these as a sketch: two sets differ in at least
    as many shingles as their sketches in bits."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_in_order(batches, ["bucket"]):
            found = np.concatenate([np.frombuffer(x.as_py(), _OCCURRENCE) for x in group["known"]])
            found = found[np.lexsort((found["gram"], found["count"], found["key"]))]
            if not len(found):
                continue
            found = found[_runs(found["key"], found["gram"])[:-1]]
            cuts = _runs(found["key"])
            ids, ns, ranks, sketches, grams = [], [], [], [], []
            for start, end in zip(cuts, cuts[1:]):
                n = int(found["n"][start])
                if 100 * (end - start) >= percent * n:
                    ids.append(found["key"][start].astype(np.int64))
                    ns.append(n)
                    ranks.append(float(found["count"][start:end].sum()) / n)
                    own = found["gram"][start:end]
                    odd = np.bincount((own & np.uint64(511)).astype(np.int64), minlength=512) & 1
                    sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                    grams.append(own.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(ns, pa.int64()), pa.array(ranks, pa.float64()), pa.array(sketches, pa.list_(pa.int64())), pa.array(grams, pa.list_(pa.int64()))],
                ["id", "n", "rank", "sketch", "grams"],
            )

    return candidates


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest ``doc_id`` reachable by links. Texts without words (or null) have
    no shingles and link with nothing. Equal sets are one node, so copies cost
    nothing further; a null ``doc_id`` gets its group's smallest id.
    """
    docs = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    sets = stored(_sets(docs, width), "shingle-sets")
    members = sets.where("gram is null").select("doc_id", "n", "key")
    total, n_docs = members.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    buckets = min(1 << 19, max(1, -(-8 * total // BUCKET_BYTES)))

    # At most the mean set size times 1 / COMMON shingles, whatever the input.
    often = sets.where("gram is not null").groupBy("gram").agg(F.sum("count").alias("count")).where(F.col("count") >= max(8, COMMON * n_docs))
    often = often.toPandas()
    grams = often["gram"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(grams)
    common = grams[order], often["count"].to_numpy(dtype=np.int64)[order]

    dealt = _occurrences(docs, width, buckets, common).repartition("bucket").sortWithinPartitions("bucket")
    shared = dealt.mapInArrow(_shared(buckets), _BLOBS_SQL).repartition("bucket").sortWithinPartitions("bucket")
    found = stored(shared.mapInArrow(_candidates(percent), "id long, n long, rank double, sketch array<long>, grams array<long>"), "candidates")

    def overlap_needed(a: Column, b: Column) -> Column:
        return percent * (a + b)

    def near(a: Column, b: Column) -> Column:
        """Length, positional and suffix filters for two sets with a common
        shingle at ``place`` of their shared ones: what can match before it,
        itself, and what can match after it; then what the sketches leave."""
        length = 100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"])
        position = F.least(a["place"], b["place"]) + 1 + F.least(a["size"] - a["place"] - 1, b["size"] - b["place"] - 1)
        differ = reduce(add, (F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in range(8)))
        suffix = a["size"] + b["size"] - differ  # twice what may match
        need = overlap_needed(a["n"], b["n"])
        return length & ((100 + percent) * position >= need) & ((100 + percent) * suffix >= 2 * need)

    size = F.size("grams")
    prefix = F.slice("grams", F.lit(1), size - F.ceil(F.col("n") * percent / 100).cast("int") + 1)
    placed = found.select("id", "n", "rank", size.alias("size"), "sketch", F.posexplode(prefix).alias("place", "block"))
    blocks = placed.select("block", F.struct("rank", "id", "n", "size", "place", "sketch").alias("item"))

    def verify(pairs: DataFrame) -> DataFrame:
        left = found.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
        right = found.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
        both = pairs.join(left, "a").join(right, "b")
        overlap = F.size(F.array_intersect("grams_a", "grams_b"))
        return both.where((100 + percent) * overlap >= overlap_needed(F.col("n_a"), F.col("n_b"))).select("a", "b")

    groups = linked_groups(blocks, near, verify).withColumnsRenamed({"id": "key", "component": "root"})
    rooted = members.join(groups, "key", "left").select("doc_id", "n", F.coalesce("root", "key").alias("root"))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rooted.join(least, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one of
    the smallest ``doc_id``; all columns stay. Rows without an id stay."""
    found = similar_documents(docs, **options).where("doc_id <> component_id").select("doc_id").distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(found, F.col("row.doc_id").cast("long") == F.col("doc_id"), "left_anti").select("row.*")
