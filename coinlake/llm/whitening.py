"""Whiten vectors: uncorrelated components of unit variance.

Equal vectors are one row with a weight from here on: they are counted, enter
the covariance once times their number, and are projected once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.llm.common import stored

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000  # of the whole numbers that entries become
LARGEST = 2.0**40  # entries beyond this have no exact place among them
SHARE = 1000  # vectors that make up more than one in so many rows are joined apart
_CHUNK = 4096  # vectors multiplied at once


def whole_entries(vector: Column) -> Column:
    """Entries as whole numbers; null for vectors that are null, empty or have
    a null, non-finite or enormous entry."""
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    entries = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    return F.when(usable & (F.size(vector) > 0), entries)


@dataclass
class Whitening:
    """What one length of vectors is centred and projected with."""

    n: int
    sums: list[int]
    components: np.ndarray  # a column per component, over the root of its variance
    explained: np.ndarray

    def __post_init__(self):
        # Whole means are taken off first, so what is left keeps all its digits.
        self.base = np.array([s // self.n for s in self.sums], dtype=np.int64)
        self.rest = [s % self.n for s in self.sums]

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base) - np.array(self.rest) / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of ``(n * x - sum) ** 2`` per row; null past 64 bits."""
        off = x - self.base
        limit = (int(np.abs(off).max(initial=0)) + 1) * self.n
        exact = off if x.shape[1] * limit**2 < 1 << 63 else off.astype(object)
        total = ((exact * self.n - np.array(self.rest, dtype=exact.dtype)) ** 2).sum(axis=1)
        return [int(t) if t < 1 << 63 else None for t in total]


def _matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of equal length as a matrix, with their places in the batch."""
    lists = batch.column(column)
    sizes, start = lists.value_lengths().to_numpy(), lists.offsets.to_numpy()[:-1]
    values = lists.values.to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for at in range(0, len(rows), _CHUNK):
            part = rows[at : at + _CHUNK]
            yield part, values[start[part][:, None] + np.arange(size)]


def _sums(vectors: DataFrame, column: str, kind: str) -> dict[int, list]:
    """Weighted sums per place, by vector length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            for rows, x in _matrices(batch, column):
                held[x.shape[1]] = held.get(x.shape[1], 0) + weight[rows] @ x
        for size, total in held.items():
            columns = [np.full(size, size), np.arange(size), total]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["size", "place", "total"])

    rows = vectors.select(column, "weight").mapInArrow(add, f"size long, place long, total {kind}")
    out: dict[int, list] = {}
    for row in rows.groupBy("size", "place").agg(F.sum("total").alias("total")).orderBy("size", "place").collect():
        out.setdefault(row["size"], []).append(row["total"])
    return out


def _covariances(vectors: DataFrame, column: str, centre: dict[int, Whitening] | dict[int, np.ndarray], n: dict[int, int]) -> dict[int, np.ndarray]:
    """Weighted covariance by vector length, of vectors centred first."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            for rows, x in _matrices(batch, column):
                how = centre[x.shape[1]]
                x = how.centred(x) if isinstance(how, Whitening) else x - how
                held[x.shape[1]] = held.get(x.shape[1], 0) + (x * weight[rows][:, None]).T @ x
        for size, product in held.items():
            i, j = np.divmod(np.arange(size * size), size)
            columns = [np.full(size * size, size), i, j, product.ravel()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["size", "i", "j", "product"])

    rows = vectors.select(column, "weight").mapInArrow(multiply, "size long, i long, j long, product double")
    table = rows.groupBy("size", "i", "j").agg(F.sum("product").alias("product")).toPandas()
    out = {}
    for size, part in table.groupby("size"):
        out[size] = np.zeros((size, size))
        out[size][part["i"], part["j"]] = part["product"] / n[size]
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """A whitening per vector length, from ``x, weight``.

    Brings one matrix of length times length to the driver for each length,
    whatever the number of vectors. Components without variance are left out.
    """
    n = {r["size"]: r["n"] for r in vectors.groupBy(F.size("x").alias("size")).agg(F.sum("weight").alias("n")).collect()}
    sums = _sums(vectors, "x", "long")
    nothing = np.empty(0)
    fits = {size: Whitening(n[size], sums[size], nothing, nothing) for size in n}
    for size, covariance in _covariances(vectors, "x", fits, n).items():
        values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
        values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
        used = values > 1e-12 * max(values[0], 1e-300)
        fits[size].components = axes[:, used] / np.sqrt(values[used])
        fits[size].explained = values[used] / np.trace(covariance)
    return fits


def _projected(vectors: DataFrame, fits: dict[int, Whitening]) -> DataFrame:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _matrices(batch, "x"):
                how = fits[x.shape[1]]
                whitened = pa.array(list(how.centred(x) @ how.components), pa.list_(pa.float64()))
                explained = pa.array([how.explained] * len(rows), pa.list_(pa.float64()))
                columns = [batch.column(c).take(pa.array(rows)) for c in ("x", "weight")]
                columns += [pa.array([how.n] * len(rows), pa.int64()), pa.array(how.deviations(x), pa.int64()), whitened, explained]
                yield pa.RecordBatch.from_arrays(columns, ["x", "weight", "n", "deviation", "whitened", "explained"])

    return vectors.mapInArrow(project, "x array<long>, weight long, n long, deviation long, whitened array<double>, explained array<double>")


def identity_error(whitened: DataFrame) -> float | None:
    """Largest entry of the measured covariance of ``whitened`` less the
    identity; null without components."""
    # Vectors of other lengths may have as many components, so each length has its own sums.
    errors = []
    for row in whitened.groupBy(F.size("x").alias("size")).agg(F.sum("weight").alias("n")).collect():
        part = whitened.where((F.size("x") == row["size"]) & (F.size("whitened") > 0))
        n = row["n"]
        means = {size: np.array(total) / n for size, total in _sums(part, "whitened", "double").items()}
        for size, covariance in _covariances(part, "whitened", means, dict.fromkeys(means, n)).items():
            errors.append(float(np.abs(covariance - np.eye(size)).max()))
    return max(errors, default=None)


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``
    for each row and each of the ``components`` strongest components.

    Entries of ``embedding`` become whole numbers first, so that vectors that
    differ less are equal. Rows without a usable vector (see ``whole_entries``)
    give nothing. Vectors of different lengths are whitened apart from each
    other. ``deviation`` is null if it needs more than 64 bits.
    """
    rows = vectors.select("vec_id", whole_entries(F.col("embedding")).alias("x")).where("x is not null")
    different = stored(rows.groupBy("x").agg(F.count("*").alias("weight")), "different-vectors")
    whitened = stored(_projected(different, fit(different, components)), "whitened")
    error = F.lit(identity_error(whitened)).cast("double").alias("identity_error")

    # Fewer than SHARE vectors per length can be that frequent, so these may be
    # broadcast; the rest spreads evenly over tasks.
    is_frequent = F.col("weight") * SHARE > F.col("n")
    often = F.broadcast(whitened.where(is_frequent).drop("weight"))
    seldom = whitened.where(~is_frequent).drop("weight")
    both = rows.join(often, "x").union(rows.join(often.select("x"), "x", "left_anti").join(seldom, "x"))
    value = F.arrays_zip("whitened", "explained")
    out = both.select("vec_id", "n", "deviation", F.posexplode(value).alias("component", "value"))
    return out.select("vec_id", (F.col("component") + 1).cast("int").alias("component"), "n", "deviation", "value.whitened", "value.explained", error)
