"""Cover trees keep their promises, prune, and find what brute force finds."""

import math

import numpy as np
import pytest

from clickstream.llm import nearest_vectors
from clickstream.llm.nearest_vectors import Index, Search, distances


def clustered(random, clusters=30, each=200, width=8):
    centers = random.integers(-500, 500, (clusters, width))
    return (centers[:, None] + random.integers(-6, 7, (clusters, each, width))).reshape(-1, width).astype(float)


def nodes(node):
    yield node
    for child in node.children:
        yield from nodes(child)


def best(vectors, queries, k):
    """Brute force over ``{id: vector}``."""
    found = set()
    for q in queries:
        scored = sorted((-int(sum(a * b for a, b in zip(vectors[q], v))), i) for i, v in vectors.items() if i != q)
        found |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scored[:k])}
    return found


def test_children_cover_their_rows_and_lie_apart():
    vectors = clustered(np.random.default_rng(1))
    tree = Index(np.arange(len(vectors)), vectors).tree
    assert len(tree.rows) == len(vectors) and tree.children
    for node in nodes(tree):
        assert distances(vectors[node.rows], vectors[node.rows[:1]]).max() <= node.radius
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
            assert node.children[0].rows[0] == node.rows[0]
            centers = vectors[[c.rows[0] for c in node.children]]
            apart = distances(centers, centers)[np.triu_indices(len(centers), 1)].min()
            assert apart > max(c.radius for c in node.children) / (1 + 1e-8)


def test_search_scores_few_pairs_of_clustered_vectors():
    vectors = clustered(np.random.default_rng(3))
    ids = np.arange(len(vectors))
    found = Search(Index(ids[::10], vectors[::10], 16), Index(ids, vectors), 5)
    assert found.scored < len(ids) * len(ids[::10]) / 4
    scores = vectors[::10] @ vectors.T
    scores[np.arange(len(scores)), ids[::10]] = -np.inf
    assert (found.scores == -np.sort(-scores, axis=1)[:, :5]).all()


@pytest.mark.parametrize("block_rows", [16_384, 150])
def test_blocks_together_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(nearest_vectors, "QUERY_ROWS", 20)
    random = np.random.default_rng(5)
    rows = clustered(random, 4, 150, 5).tolist() + [[1.0, 2.0, 3.0, 4.0, 5.0]] * 80 + [[], [7.0]]
    vectors = dict(enumerate(rows))
    odd = [(None, [9999.0] * 5), (5000, None), (None, None), (0, rows[0])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<double>").selectExpr("*", "1 as part", "2 as block")
    got = {tuple(r) for r in nearest_vectors.nearest(frame, frame.where("vec_id % 10 = 0")).collect()}
    assert got == best(vectors, range(0, len(rows), 10), 5)


def test_stored_embeddings_become_whole_numbers(spark, scratch):
    random = np.random.default_rng(6)
    rows = {i: [float(x) for x in random.normal(size=4).astype("float32")] for i in range(120)}
    odd = [(200, None), (250, [0.5, None, 1.0, 2.0]), (300, [math.nan, 1.0, 1.0, 1.0]), (350, [math.inf, 1.0, 1.0, 1.0])]
    spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = {tuple(r) for r in nearest_vectors.nearest_embeddings(spark, scratch).collect()}
    assert got == best({i: [math.floor(256 * x) for x in v] for i, v in rows.items()}, (0, 50, 100), 5)
