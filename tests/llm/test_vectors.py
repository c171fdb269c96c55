"""Vector search and near copies of vectors, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import ann, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with copies, and rows that can't take part."""
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 16))
    made = (centres[random.integers(12, size=600)] + 0.12 * random.normal(size=(600, 16))).astype(np.float32)
    made[50:60] = made[0]
    rows = [(i, v.tolist(), "ab"[i % 2]) for i, v in enumerate(made)]
    odd = [(600, None, "a"), (620, [0.0] * 16, "a"), (640, [float("nan")] * 16, "b"), (660, [None] * 16, "b"), (680, [1.0], "a"), (700, made[0].tolist(), None)]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(3), np.vstack([made, made[:1]]).astype(float), np.array([*range(600), 700])


def test_search_finds_the_largest_products(vectors):
    df, matrix, ids = vectors
    got = ann.nearest_products(df, F.col("vec_id") % 20 == 0, top=5, visited=300).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    queries = [i for i in ids.tolist() if i % 20 == 0]
    assert sorted(found) == queries
    hits = 0
    for q in queries:
        products = matrix @ matrix[ids.tolist().index(q)]
        order = [int(ids[k]) for k in np.lexsort((ids, -products.round(9))) if ids[k] != q][:5]
        hits += len({v for _, v, _ in found[q]} & set(order))
        assert [r for r, _, _ in sorted(found[q])] == [1, 2, 3, 4, 5]
        assert all(s == pytest.approx(products[ids.tolist().index(v)]) for _, v, s in found[q])
    assert hits >= 0.9 * 5 * len(queries)
    assert ann.nearest_products(df.limit(0), F.lit(True)).count() == 0


def test_search_widens_until_it_finds_nine_tenths(spark):
    random = np.random.default_rng(2)
    made = random.normal(size=(20_000, 24)).astype(np.float32)
    df = spark.createDataFrame(list(enumerate(made.tolist())), "vec_id long, embedding array<float>")
    got = ann.nearest_products(df, F.col("vec_id") % 1000 == 0, top=10, visited=200).collect()
    products = made[::1000].astype(float) @ made.T.astype(float)
    products[np.arange(20), np.arange(0, 20_000, 1000)] = -np.inf
    true = {(1000 * q, int(v)) for q, row in enumerate(products) for v in np.argsort(-row)[:10]}
    assert len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)


def test_near_copies_match_brute_force(vectors):
    df, matrix, ids = vectors
    matrix, ids = matrix[:600], ids[:600]
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (ids[:, None] % 2 == ids[None, :] % 2)
    np.fill_diagonal(linked, False)
    least = ids.copy()
    for _ in range(600):
        least = np.minimum(least, np.where(linked, least[None, :], 10_000).min(1))
    got = {r.vec_id: r for r in vector_dedup.near_copies(df).collect()}
    assert len(got) == df.count()
    assert [(got[i].n_links, got[i].component_id) for i in ids.tolist()] == list(zip(linked.sum(1).tolist(), least.tolist(), strict=True))
    assert all(got[i].n_links == 0 and got[i].kept for i in (600, 620, 640, 660, 680, 700))
