"""Nearest neighbours against brute force on vectors made up for the test."""

import numpy as np

from pyspark.sql import functions as F

from roamlake.llm import nearest_vectors
from roamlake.llm.nearest_vectors import nearest_neighbours

KIND = "vec_id long, embedding array<float>, rank int, score string, key int"


def brute_force(rows, k):
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    ids, matrix = np.array([i for i, _ in good]), np.array([v for _, v in good])
    out = {}
    for i, v in good:
        if i % 20 == 0:
            scores = matrix @ v
            out[i] = [(int(ids[j]), scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
    return out


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 0, "", 0) for i, v in rows], KIND).repartition(3)


def test_recall_scores_and_ties(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "PART_ROWS", 100)
    monkeypatch.setattr(nearest_vectors, "PART_QUERIES", 5)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 24))
    vectors = np.float32(centres[draw.integers(0, 12, 1500)] + 0.5 * draw.normal(size=(1500, 24)))
    vectors[300:700] = vectors[300]  # a crowd of equal vectors
    rows = list(enumerate(vectors.tolist()))
    rows += [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (None, [1.0] * 24)]
    want = brute_force(rows, 20)
    got = {}
    for r in nearest_neighbours(frame(spark, rows), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.neighbour_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert set(got) == set(want)
    assert all(len(own) == 20 for own in got.values())
    right = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert right >= 0.95 * 20 * len(want)
    for q, own in got.items():
        assert own == sorted(own, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in own], [vectors[i].astype(float) @ vectors[q].astype(float) for i, _ in own])


def test_few_and_no_rows(spark):
    few = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0])]
    got = nearest_neighbours(frame(spark, few), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 2, 2.0), (0, 2, 1, 1.0)]
    assert nearest_neighbours(frame(spark, few).limit(0), F.col("vec_id") == 0).collect() == []


def test_equal_scores_of_different_vectors_go_to_the_smallest_ids(spark):
    # All have the same product with the query, whose other component is zero.
    rows = [(0, [1.0, 0.0])] + [(i, [0.5, i / 64]) for i in range(60, 0, -1)]
    got = nearest_neighbours(frame(spark, rows), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.neighbour_id for r in got] == list(range(1, 21))
