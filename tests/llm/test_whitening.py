"""Whitened vectors against a direct computation."""

import numpy as np
import pytest

from tillflow.llm.queries import whitened_vectors
from tillflow.llm.whitening import eigenvectors, whiten_vectors

SCHEMA = "vec_id long, vector array<double>, component int, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [x if x is None else float(x) for x in v], 1, "x") for i, v in enumerate(vectors)], SCHEMA)


def mixed_vectors(n=400, size=12, offset=100_000, seed=1):
    rng = np.random.default_rng(seed)
    return np.floor(rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) * 300) + offset


def test_whitened_vectors_match_a_direct_computation(spark):
    vectors = mixed_vectors()
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    frame = table(spark, [*vectors, vectors[0], *odd])
    rows = whiten_vectors(frame, "vec_id", "vector", components=5).collect()
    whole = np.vstack([vectors, vectors[:1]])
    n, sums = len(whole), whole.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(rows) == n * 5 and {r.n for r in rows} == {n}
    found = np.zeros((n, 5))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum(int(n * x - s) ** 2 for x, s in zip(whole[r.vec_id], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    expected = (whole - whole.mean(axis=0)) @ directions[:, :5] / np.sqrt(values[:5])
    signs = np.sign((found * expected).sum(axis=0))
    assert np.abs(found * signs - expected).max() < 1e-7


def test_clustered_eigenvalues_are_told_apart():
    """Eigenvalues that single precision can't tell apart, some of them equal, in directions known beforehand."""
    rng = np.random.default_rng(3)
    turned = np.linalg.qr(rng.normal(size=(30, 30)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal beyond double precision
        turned = turned + turned @ ((np.eye(30) - turned.T @ turned) / 2)
    values = np.concatenate([5 + 1e-8 * np.arange(6, 0, -1), [3, 3, 3], np.linspace(2, 1, 21)]).astype(np.longdouble)
    found, vectors = eigenvectors((turned * values) @ turned.T)
    assert np.abs(found - values).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-14
    cosines = np.abs(vectors.T @ turned).astype(float)
    single = np.delete(np.arange(30), [6, 7, 8])
    assert np.abs(np.diag(cosines)[single] - 1).max() < 1e-12
    assert np.delete(cosines[single][:, single], np.arange(0, 27 * 27, 28)).max() < 1e-9


def test_large_entries(spark):
    vectors = mixed_vectors(60, 3, offset=0) * 2.0**22
    vectors[5] = 2.0**60
    rows = whiten_vectors(table(spark, vectors), "vec_id", "vector").where("component = 1").collect()
    sums = [sum(int(v[k]) for v in vectors) for k in range(3)]
    exact = {i: sum((60 * int(x) - s) ** 2 for x, s in zip(v, sums)) for i, v in enumerate(vectors)}
    assert {r.vec_id: r.deviation for r in rows} == {i: x if x < 2**63 else None for i, x in exact.items()}


def test_tables_without_spread(spark):
    assert whiten_vectors(table(spark, []), "vec_id", "vector").count() == 0
    assert whiten_vectors(table(spark, [None, [None]]), "vec_id", "vector").count() == 0
    assert whiten_vectors(table(spark, [[3, 4]] * 5), "vec_id", "vector").count() == 0
    flat = whiten_vectors(table(spark, [[0, 1], [4, 1]]), "vec_id", "vector").collect()
    assert sorted(abs(r.whitened) for r in flat) == [1, 1] and {(r.component, r.deviation, r.explained) for r in flat} == {(1, 16, 1.0)}


def test_embeddings_with_non_finite_entries_take_no_part(spark, scratch):
    sound = np.random.default_rng(4).normal(size=(20, 3)).round(3)
    odd = [[float("nan"), 0.5, 0.5], [0.5, float("inf"), 0.5], [0.5, 0.5, float("-inf")], [0.5, None, 0.5], None]
    rows = [(i, v if v is None else [x if x is None else float(x) for x in v]) for i, v in enumerate([*sound, *odd])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    found = whitened_vectors(spark, scratch).collect()
    steps = np.floor(1024 * sound).astype(int) + 100_000
    exact = ((20 * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    assert {(r.vec_id, r.n, r.deviation) for r in found} == {(i, 20, x) for i, x in enumerate(exact.tolist())}
