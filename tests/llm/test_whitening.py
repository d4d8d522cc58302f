"""Whitened vectors against a dense eigendecomposition of the whole, small table."""

import numpy as np
import pytest

from emporium.llm.spectrum import Spectrum
from emporium.llm.whitening import whiten


@pytest.mark.parametrize("size, n", [(1, 9), (6, 3), (6, 500), (40, 41)])
def test_spectrum_follows_added_and_merged_vectors(size, n):
    rng = np.random.default_rng(size + n)
    # Some directions without variance, some with equal variance.
    x = (rng.integers(-9, 9, (n, size)) * rng.integers(0, 3, size)).astype(np.int64) + 1_000_000
    parts = [Spectrum.empty(size), Spectrum.empty(size)]
    for i, rows in enumerate(np.array_split(x, min(n, 5))):
        parts[i % 2].add_vectors(rows)
    parts[0].merge(Spectrum.unpack(parts[1].pack(), size))
    centred = x - x.mean(axis=0)
    scatter = centred.T @ centred
    found = parts[0]
    assert found.n == n and (found.sums == x.sum(axis=0)).all()
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(size), atol=1e-12)
    assert np.allclose(found.vectors * found.values @ found.vectors.T, scatter, atol=1e-11 * max(1, scatter.max()))


def test_whitened_vectors_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(700, 8)) @ np.diag([5, 3, 2, 1, 0.7, 0.4, 0.2, 0.1]) @ rng.normal(size=(8, 8)) + 3
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(0, data[0].tolist(), "y"), (None, data[1].tolist(), None)]
    odd = [None, [], [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1e300] * 8, [1.0] * 7]
    table = spark.createDataFrame(rows + [(900 + i, v, "x") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, n string")
    got = whiten(table.repartition(7), components=5).collect()
    x = np.floor(64 * np.array([r[1] for r in rows])) + 1_000_000
    n, sums = len(x), x.sum(axis=0).astype(np.int64)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    want = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    assert len(got) == n and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    by_id = {r.vec_id: r for r in got}
    ours = np.array([by_id[r[0]].whitened for r in rows])
    assert np.allclose(np.abs((ours * want).mean(axis=0)), 1) and np.allclose(np.abs(ours), np.abs(want), atol=1e-7)
    assert np.allclose(got[0].explained, values / np.trace(np.cov(x.T, bias=True)))
    for r, v in zip(rows, x.astype(np.int64).tolist()):
        assert by_id[r[0]].deviation == sum((n * a - int(s)) ** 2 for a, s in zip(v, sums))


def test_components_without_variance_and_empty_tables(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i]) for i in range(9)], "vec_id long, embedding array<float>")
    for r in whiten(table).collect():
        assert r.whitened[0] is not None and r.whitened[1:] == [None, None] and r.identity_error < 1e-9
        assert r.explained == pytest.approx([1, 0, 0])
    (only,) = whiten(table.where("vec_id = 3")).collect()
    assert (only.n, only.deviation, only.whitened, only.explained, only.identity_error) == (1, 0, [None] * 3, [None] * 3, None)
    assert whiten(table.where("false")).collect() == []
    far = spark.createDataFrame([(i, [1e12 * i]) for i in range(3)], "vec_id long, embedding array<double>")
    assert [r.deviation for r in whiten(far).orderBy("vec_id").collect()] == [None, 0, None]
