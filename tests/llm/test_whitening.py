import numpy as np
import pytest

from coinlake.llm import whitening as W


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: a third equal, some unusable, four of another length."""
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(120, 6)) @ rng.normal(size=(6, 6)) * 3).tolist()
    good += [good[0]] * 60
    short = rng.normal(size=(4, 2)).tolist()
    bad = [None, [], [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6]
    rows = list(enumerate(good + short + bad))
    table = spark.createDataFrame([(i, v, "mine") for i, v in rows], "vec_id long, embedding array<double>, x string")
    return table, {len(good): np.array(good), len(short): np.array(short)}


def test_components_are_uncorrelated_and_of_unit_variance(vectors):
    table, by_size = vectors
    got = W.whitened_vectors(table).toPandas()
    assert got["identity_error"].max() < 1e-9
    for n, raw in by_size.items():
        x = np.floor(64 * raw).astype(int) + 1_000_000
        part = got[got["n"] == n].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
        assert part.shape == raw.shape
        assert np.allclose(np.cov(part.T, bias=True), np.eye(part.shape[1]), atol=1e-9)
        # Whitened distances are those of the inverse covariance.
        off = x - x.mean(axis=0)
        inverse = np.linalg.inv(np.cov(x.T, bias=True))
        assert np.allclose((part**2).sum(axis=1), np.einsum("ij,jk,ik->i", off, inverse, off), rtol=1e-7)
        deviation = got[(got["n"] == n) & (got["component"] == 1)].sort_values("vec_id")["deviation"]
        assert deviation.tolist() == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
        explained = got[got["n"] == n].groupby("component")["explained"].first()
        assert explained.sum() == pytest.approx(1) and explained.is_monotonic_decreasing


def test_only_the_strongest_components_are_kept(vectors):
    got = W.whitened_vectors(vectors[0], components=3)
    assert got.where("n > 10").select("component").distinct().count() == 3


def test_vectors_without_variance_and_empty_tables_give_nothing(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert W.whitened_vectors(same).collect() == []
    assert W.whitened_vectors(same.limit(0)).collect() == []


def test_deviations_beyond_64_bits_are_null():
    how = W.Whitening(10**6, [0, 0], np.empty(0), np.empty(0))
    assert how.deviations(np.array([[3000, 4000], [10**4, 0], [1, 2]])) == [None, None, 5 * 10**12]
    assert W.Whitening(2, [3, 3], np.empty(0), np.empty(0)).deviations(np.array([[1, 2]])) == [2]
