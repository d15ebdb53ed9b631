"""Clustering and neighbour search against plain numpy over all rows."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import clusters, neighbours

SHAPE = "vec_id long, embedding array<float>, v string, list int"


def _table(spark, vectors, first=0):
    return spark.createDataFrame([(i, v, "clash", 1) for i, v in enumerate(vectors, first)], SHAPE)


def _k_means(ids, x, k, rounds, seed):
    start = sorted(range(len(ids)), key=lambda j: sha256(f"{seed}:{ids[j]}".encode()).hexdigest())[:k]
    c = x[start].copy()
    for last in range(rounds + 1):
        d = ((x[:, None] - c) ** 2).sum(axis=2)
        best = d.argmin(axis=1)
        if last < rounds:
            c = np.array([x[best == i].sum(axis=0) // max(1, (best == i).sum()) if (best == i).any() else c[i] for i in range(len(c))])
    return {(i, int(b), int(row[b])) for i, b, row in zip(ids, best, d)}, c


@pytest.mark.parametrize("scale", [100, 5_000_000])
def test_clusters_equal_plain_k_means(spark, scale):
    draw = np.random.default_rng(3)
    x = np.concatenate([draw.normal(m, 0.2, (300, 6)) for m in (-1, 0, 2)] + [np.ones((1500, 6))])
    whole = np.floor(x * scale).astype(int)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(whole.tolist())], "id long, v array<int>")
    got = clusters.cluster_vectors(table, 7, 3, seed=1).collect()
    want, centroids = _k_means(range(len(x)), whole, 7, 3, 1)
    assert {(r.id, r.cluster, r.distance) for r in got} == want
    assert {r.inertia for r in got} == {sum(d for *_, d in want)}
    for r in got[:50]:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == sha256(",".join(map(str, centroids[r.cluster].tolist())).encode()).hexdigest()


def test_which_vectors_are_clustered(spark):
    rows = _table(spark, [[0.5, -0.001], [1.0], None, [], [None, 1.0], [float("nan"), 0.0], [float("inf"), 0.0], [1e30, 0.0], [0.0, 0.0]])
    kept = clusters.whole_vectors(rows, F.col("vec_id"), F.col("embedding"), 2, 256)
    assert sorted((r.id, r.v) for r in kept.collect()) == [(0, [128, -1]), (8, [0, 0])]
    found = clusters.cluster_vectors(kept, 5, 2)  # fewer vectors than clusters, and the same row twice
    assert found.count() == 2 and clusters.cluster_vectors(kept.union(kept), 5, 2).count() == 4
    assert clusters.cluster_vectors(kept.where("false"), 5, 2).count() == 0


def test_curve_visits_every_cell_and_moves_by_one():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    place = clusters.hilbert_positions(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_a_box_never_rules_out_the_nearest_centroid():
    draw = np.random.default_rng(5)
    for _ in range(200):
        x, c = draw.integers(-9, 9, (20, 4)) + draw.integers(-20, 20, 4), draw.integers(-30, 30, (12, 4))
        near = clusters.candidates(x.min(axis=0), x.max(axis=0), c)
        assert set(((x[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)) <= set(near)


def _nearest(ids, x, query, k):
    score = x @ x[query]
    order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[query]]
    return [ids[i] for i in order[:k]]


def test_search_finds_nine_tenths_of_the_nearest(spark):
    draw = np.random.default_rng(7)
    x = draw.normal(size=(3000, 16)) * draw.choice([0.5, 1, 30], (3000, 1))
    x[100:900] = x[100]  # one vector in very many rows: equal scores, the smaller ids come first
    found = neighbours.nearest_by_product(_table(spark, x.tolist()), lambda key: key % 50 == 0, k=10).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    x = x.astype(np.float32).astype(float)
    want = {q: _nearest(np.arange(3000), x, q, 10) for q in range(0, 3000, 50)}
    assert {len(v) for v in got.values()} == {10} and got.keys() == want.keys()
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9


def test_few_and_odd_vectors_are_searched_exactly(spark):
    nan, inf = float("nan"), float("inf")
    rows = _table(spark, [[1.0, 0.0], [2.0, 1.0], [0.0, 0.0], None, [], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], [2.0, 1.0], [-1.0, 0.0]])
    found = neighbours.nearest_by_product(rows, lambda key: key % 2 == 0, k=3).collect()
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found)
    assert got == [(0, 1, 1, 2.0), (0, 2, 9, 2.0), (0, 3, 10, -1.0), (10, 1, 0, -1.0), (10, 2, 1, -2.0), (10, 3, 9, -2.0)]
    assert neighbours.nearest_by_product(rows.where("false"), lambda key: key > 0).count() == 0


def test_footrule_counts_missing_pivots_as_last():
    rule = lambda a, b: sum(abs((a.index(p) if p in a else 3) - (b.index(p) if p in b else 3)) for p in range(6))
    orders = [[0, 1, 2], [2, 1, 0], [3, 4, 5], [0, 5, 1]]
    got = neighbours.footrule(np.array(orders), np.array(orders), 6)
    assert got.tolist() == [[rule(a, b) for b in orders] for a in orders]
