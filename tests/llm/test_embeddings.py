"""Embedding links against all pairs by brute force."""

import numpy as np

from starload.llm.embeddings import near_duplicate_vectors


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    vectors = [(centres[i % 12] + rng.normal(size=24) * 0.12).tolist() for i in range(200)]
    vectors += [vectors[0], vectors[0], [0.0] * 24, None, [], [float("nan")] * 24, [1.0, None], [1.0, 2.0]]
    labels = [i % 3 if i % 50 else None for i in range(len(vectors))]
    rows = [(i, v, label) for i, (v, label) in enumerate(zip(vectors, labels))]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {i: {j for j in good if j != i and labels[i] == labels[j] and len(good[i]) == len(good[j]) and good[i] @ good[j] >= 0.98} if i in good else set() for i in range(len(rows))}
    root = {i: i for i in links}
    for _ in links:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    assert sum(map(len, links.values())) > 100
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (len(links[i]), root[i], root[i] == i) for i in links}
