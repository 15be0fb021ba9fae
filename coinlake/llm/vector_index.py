"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut in halves and each half has its own codebook, so k centres a
side make a grid of k * k cells. A vector looks for neighbours in the cells
nearest to it, in order of the summed distances of both halves, as far as the
calibrated reach; what it meets there is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.common import connected_components, groups_in_order, stored

SAMPLE = 8192  # vectors that codebooks and reach are fitted on
CELL = 32  # vectors a cell should hold
MAX_CENTRES = 512  # a half
FEW = 4 * CELL  # fewer vectors than this of one length share a single cell
BLOCK = 2048  # members of a cell that one group compares
TARGET_RECALL = 0.99


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how far beyond a vector's own cell (as a
    sum of squared distances to the centres) its neighbours lie."""

    centres: tuple[np.ndarray, np.ndarray]
    reach: float

    def distances(self, x: np.ndarray) -> list[np.ndarray]:
        half = x.shape[1] // 2
        return [_square_distances(part, c) for part, c in zip((x[:, :half], x[:, half:]), self.centres)]

    def cells(self, x: np.ndarray) -> np.ndarray:
        one, two = self.distances(x)
        return one.argmin(1) * len(self.centres[1]) + two.argmin(1)

    def visits(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each vector, its cells from the nearest on, within reach."""
        one, two = self.distances(x)
        for a, b in zip(one, two):
            # In order of a half's distance, the other half has what is left.
            limit = a.min() + b.min() + self.reach
            rows, columns = np.argsort(a), np.argsort(b)
            rows = rows[a[rows] + b[columns[0]] <= limit]
            ends = np.searchsorted(b[columns], limit - a[rows], side="right")
            row, column = np.repeat(rows, ends), np.concatenate([columns[:e] for e in ends])
            order = np.argsort(a[row] + b[column], kind="stable")
            yield row[order] * len(b) + column[order]


def _square_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(0, (x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1))


def _codebook(x: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means over the sample, from random members."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(10):
        nearest = _square_distances(x, centres).argmin(1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def fit(sample: np.ndarray, count: int, cosine: float, seed: int = 0) -> MultiIndex:
    """Codebooks for ``count`` unit vectors from a sample of them, and the reach
    within which ``TARGET_RECALL`` of neighbours at ``cosine`` lie.

    Few sampled vectors have their neighbours in the sample, so the reach is
    measured on made neighbours: each vector turned by just the largest angle
    that still counts, in a random direction.
    """
    k = int(np.clip(np.sqrt(count / CELL), 1, min(MAX_CENTRES, len(sample))))
    half = sample.shape[1] // 2
    index = MultiIndex((_codebook(sample[:, :half], k, seed), _codebook(sample[:, half:], k, seed + 1)), 0.0)
    aside = np.random.default_rng(seed + 2).normal(size=sample.shape)
    aside -= (aside * sample).sum(1)[:, None] * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    turned = cosine * sample + np.sqrt(1 - cosine**2) * aside
    one, two = index.distances(sample)
    home = index.cells(turned)
    row = np.arange(len(sample))
    beyond = one[row, home // k] + two[row, home % k] - one.min(1) - two.min(1)
    index.reach = float(np.quantile(beyond, TARGET_RECALL)) + 1e-9
    return index


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(column), -1)
    x = x / np.abs(x).max(1)[:, None]  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1)[:, None]


def _components(q: np.ndarray, x: np.ndarray, n_q: int, n_x: int) -> np.ndarray:
    """The smallest node of each one's component, for links between queries
    ``q`` and members ``x`` (numbered after the queries)."""
    root = np.arange(n_q + n_x)
    while True:
        low = np.minimum(root[q], root[n_q + x])
        new = root.copy()
        np.minimum.at(new, q, low)
        np.minimum.at(new, n_q + x, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(cosine: float):
    """Links between the queries and the members of each block: ``a, b`` a link
    that connects a component, or ``a, n`` the number of copies that ``a`` met."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_in_order(batches, ["label", "cell", "block", "part"]):
            asks = group["asks"].to_numpy()
            if asks.all() or not asks.any():
                continue
            ids, copies, home = (group[c].to_numpy() for c in ("id", "copies", "home"))
            x = np.frombuffer(b"".join(v.as_py() for v in group["vector"]), "<f8").reshape(len(ids), -1)
            member = np.flatnonzero(~asks)
            for query in np.array_split(np.flatnonzero(asks), -(-int(asks.sum()) // BLOCK)):
                near = x[query] @ x[member].T >= cosine
                # A pair of one cell meets twice there, so one order counts.
                near &= (home[query] != home[member[0]])[:, None] | (ids[query][:, None] < ids[member][None])
                q, m = np.nonzero(near)
                if not len(q):
                    continue
                met = np.zeros(len(ids), dtype=np.int64)
                np.add.at(met, query[q], copies[member[m]])
                np.add.at(met, member[m], copies[query[q]])
                node = np.concatenate([query, member])
                root = _components(q, m, len(query), len(member))
                joined = np.flatnonzero(root != np.arange(len(root)))
                some = np.flatnonzero(met)
                a = np.concatenate([ids[node[joined]], ids[some]])
                b = pa.concat_arrays([pa.array(ids[node[root[joined]]], pa.int64()), pa.nulls(len(some), pa.int64())])
                n = pa.concat_arrays([pa.nulls(len(joined), pa.int64()), pa.array(met[some])])
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), b, n], ["a", "b", "n"])

    return compare


def linked_vectors(vectors: DataFrame, cosine: float = 0.93, seed: int = 0) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``
    (``vec_id, embedding, label``).

    Vectors of equal, non-null labels link when their cosine in double
    precision is at least ``cosine``; no pair below it links, and at least
    nine in ten pairs above it are found. Null, zero or non-finite vectors link
    with nothing, and vectors of different lengths don't link; each length, so
    each model that the vectors come from, gets an index of its own. Equal vectors
    are compared once and link with each other. ``component_id`` is the
    smallest ``vec_id`` reachable, and ``kept`` marks the rows that have it.
    """
    spark = vectors.sparkSession
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", bad) & F.exists("embedding", lambda v: v != 0)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.concat_ws(" ", F.size("embedding"), F.col("label").cast("string")).alias("label"), "embedding",
        F.when(usable, F.xxhash64("label", "embedding")).alias("id"),
    )
    rows = stored(rows, "vectors")
    nodes = rows.where("id is not null").groupBy("id").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    nodes = stored(nodes, "different-vectors")
    indexes = {}
    for length, count in nodes.groupBy(F.size("embedding")).count().where(F.col("count") >= FEW).collect():
        some = nodes.where(F.size("embedding") == length).orderBy(F.xxhash64("id", F.lit(seed))).limit(SAMPLE).select("embedding").toArrow()
        indexes[length] = fit(_unit(some["embedding"].combine_chunks()), count, cosine, seed)
    links = stored(_links(nodes, indexes, cosine), "vector-links")
    met = links.where("n is not null").groupBy("a").agg(F.sum("n").alias("met")).withColumnRenamed("a", "id")
    groups = connected_components(links.where("b is not null").select("a", "b"))
    found = nodes.select("id", "copies").join(met, "id", "left").join(groups, "id", "left")
    found = found.select("id", (F.col("copies") - 1 + F.coalesce("met", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("root"))
    rooted = rows.select("vec_id", "id").join(found, "id", "left")
    least = rooted.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return rooted.join(least, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )


def _links(nodes: DataFrame, indexes: dict[int, MultiIndex], cosine: float) -> DataFrame:
    """Compare every vector with the members of the cells that it visits, by the
    index of its length."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mixed in batches:
            lengths = pc.list_value_length(mixed.column("embedding"))
            for length in pc.unique(lengths).to_pylist():
                batch = mixed.filter(pc.equal(lengths, length))
                x = _unit(batch.column("embedding"))
                if length in indexes:
                    home = indexes[length].cells(x)
                    # Of two cells the lower one's vectors ask, so a pair meets once.
                    visits = [v[v >= h].tolist() for v, h in zip(indexes[length].visits(x), home)]
                else:
                    home, visits = np.zeros(len(x), dtype=np.int64), [[0]] * len(x)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("id", "label", "copies")), pa.array([v.tobytes() for v in x], pa.binary()), pa.array(home, pa.int32()), pa.array(visits, pa.list_(pa.int32()))],
                    ["id", "label", "copies", "vector", "home", "visits"],
                )

    placed = stored(nodes.select("id", "label", "copies", "embedding").mapInArrow(place, "id long, label string, copies long, vector binary, home int, visits array<int>"), "cells")
    members = placed.withColumn("cell", F.col("home"))
    asks = placed.withColumn("cell", F.explode("visits"))
    # Full cells are cut into blocks and their visitors into parts, and each
    # block meets each part.
    cut = lambda n: F.ceil(F.count("*") / n).cast("int")
    blocks = members.groupBy("label", "cell").agg(cut(BLOCK).alias("blocks"))
    sizes = blocks.join(asks.groupBy("label", "cell").agg(cut(4 * BLOCK).alias("parts")), ["label", "cell"])
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["label", "cell", "block", "part", "id", "copies", "home", "asks", "vector"]
    members = members.join(sizes, ["label", "cell"]).withColumn("asks", F.lit(False)).withColumn("block", own("blocks")).withColumn("part", every("parts"))
    asks = asks.join(sizes, ["label", "cell"]).withColumn("asks", F.lit(True)).withColumn("part", own("parts")).withColumn("block", every("blocks"))
    key = ["label", "cell", "block", "part"]
    both = members.select(*columns).union(asks.select(*columns)).repartition(*key).sortWithinPartitions(*key)
    return both.mapInArrow(_compare(cosine), "a long, b long, n long")
