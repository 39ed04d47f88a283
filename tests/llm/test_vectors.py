"""Vector search and vector deduplication against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm.tiles import pack_blocks
from tillflow.llm.top_products import Bucket, top_products
from tillflow.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, component_id int"


def table(spark, vectors, first=0):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1) for i, v in enumerate(vectors, first)]
    return spark.createDataFrame(rows, SCHEMA)


def some_vectors(n, seed=3):
    """Vectors of very different lengths in a few directions, with copies, plus unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    vectors = [v for v in (centres[rng.integers(6, size=n)] + 0.35 * rng.normal(size=(n, 8))) * rng.lognormal(size=(n, 1))]
    vectors[5] = vectors[6] = vectors[7]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    return [np.float32(v) for v in vectors] + odd


def is_sound(v):
    return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v)


def test_top_products_match_brute_force(spark):
    vectors = some_vectors(300)
    found = {}
    for r in top_products(table(spark, vectors), "vec_id", "embedding", F.col("vec_id") % 10 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: [int(np.floor(256 * float(x))) for x in v] for i, v in enumerate(vectors) if is_sound(v)}
    expected = {}
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected[q] = [(rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert {q: sorted(v) for q, v in found.items()} == {q: v for q, v in expected.items() if v}


@pytest.mark.parametrize("spread", [0.01, 0.5])
def test_pruning_loses_no_product(spread):
    """Buckets in order of length, narrow and wide directions: both ways of pruning are taken."""
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * (rng.normal(size=16) + spread * rng.normal(size=(900, 16))) * rng.lognormal(size=(900, 1)))
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    ids, queries = np.arange(900), np.arange(0, 900, 30)
    best = np.full((len(queries), 5), np.iinfo(np.int64).min)
    for start in range(0, 900, 100):
        bucket = Bucket(ids[start : start + 100], vectors[start : start + 100])
        list(bucket.search(queries, vectors[queries], best))
    products = vectors[queries] @ vectors.T
    products[np.arange(len(queries)), queries] = -np.inf
    assert (best == np.sort(products, axis=1)[:, -5:]).all()


def test_queries_without_positive_products_prune_nothing():
    """One opposed and one zero query among many whose directions are close to all vectors."""
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * (10 + 0.05 * rng.normal(size=(900, 8))) * rng.lognormal(size=(900, 1)))
    vectors[450], vectors[870] = -vectors[450], 0
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    queries = np.union1d(np.arange(0, 900, 30), np.flatnonzero(vectors[:, 0] <= 0))
    best = np.full((len(queries), 5), np.iinfo(np.int64).min)
    for start in range(0, 900, 100):
        list(Bucket(np.arange(start, start + 100), vectors[start : start + 100]).search(queries, vectors[queries], best))
    products = vectors[queries] @ vectors.T
    products[np.arange(len(queries)), queries] = -np.inf
    assert (best == np.sort(products, axis=1)[:, -5:]).all()


def test_products_beyond_exact_doubles(spark):
    vectors = [[1e7, 1.0], [1e7, 2.0], [1e7, 3.0]]
    rows = top_products(table(spark, vectors), "vec_id", "embedding", F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in rows] == [(2, (256 * 10_000_000) ** 2 + 256 * 768), (1, (256 * 10_000_000) ** 2 + 256 * 512)]


def test_near_duplicate_vectors_match_brute_force(spark):
    vectors = some_vectors(250)
    rows = {r.vec_id: r for r in near_duplicate_vectors(table(spark, vectors), "vec_id", "embedding").collect()}
    sound = {i: np.float64(v) for i, v in enumerate(vectors) if is_sound(v) and any(v)}
    links = {i: set() for i in range(len(vectors))}
    for i, a in sound.items():
        for j, b in sound.items():
            if i != j and len(a) == len(b) and a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= 0.9:
                links[i].add(j)
    component = list(range(len(vectors)))
    for _ in vectors:
        component = [min([component[i], *(component[j] for j in links[i])]) for i in range(len(vectors))]
    assert len(rows) == len(vectors)
    assert any(len(x) > 5 for x in links.values()) and any(not x for x in links.values())
    for i, row in rows.items():
        assert (row.n_links, row.component_id, row.kept) == (len(links[i]), component[i], component[i] == i)


@pytest.mark.parametrize("partitions", [4, 200])
def test_blocks_do_not_depend_on_the_partitions(spark, scratch, partitions):
    vectors = spark.range(1000).select("id", F.lit(1).cast("long").alias("extra"), F.array(F.col("id").cast("double"), F.lit(1.0)).alias("vector"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        blocks = pack_blocks(vectors.repartition(partitions), [F.col("id").desc()], str(scratch), rows=300).orderBy("block").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ids = [np.frombuffer(b.ids, np.int64) for b in blocks]
    assert [len(x) for x in ids] == [300, 300, 300, 100]
    assert np.concatenate(ids).tolist() == list(range(999, -1, -1))
    assert (np.frombuffer(blocks[0].vectors).reshape(-1, 2)[:, 0] == ids[0]).all()


def test_empty_tables(spark):
    empty = table(spark, [])
    assert top_products(empty, "vec_id", "embedding", F.col("vec_id") == 0).count() == 0
    assert near_duplicate_vectors(empty, "vec_id", "embedding").count() == 0
