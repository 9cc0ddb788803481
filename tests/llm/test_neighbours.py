"""The neighbour search against all cosines."""

from __future__ import annotations

import numpy as np

from leadlens.llm import neighbours


def exact(ids, vectors, query, own, k=5):
    scores = vectors @ query / (np.linalg.norm(vectors, axis=1) * np.linalg.norm(query))
    return [i for _, i in sorted((-round(s, 12), i) for s, i in zip(scores, ids, strict=True) if i != own)][:k]


def test_recall_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    vectors = np.random.default_rng(3).normal(size=(2000, 24))
    vectors[100:130] = vectors[7]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got[100] == [7, 101, 102, 103, 104]
    hits = [len(set(got[i]) & set(exact(range(2000), vectors, vectors[i], i))) for i in range(0, 2000, 20)]
    assert np.mean(hits) / 5 >= 0.95


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [0.0, 3.0]), (8, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (7, [0.0, 3.0]), (9, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.dropDuplicates(["vec_id"])).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == [(0, 1, 1, 1.0), (0, 2, 7, 0.0), (1, 1, 0, 1.0), (1, 2, 7, 0.0), (7, 1, 0, 0.0), (7, 2, 1, 0.0)]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
