"""Similar vectors against all cosines, with clusters of every width."""

from __future__ import annotations

import math

import numpy as np
import pytest

from leadlens.llm import vector_links
from leadlens.llm.vector_links import similar_vectors


def expected(ids, x, least=0.9):
    """Links and smallest reachable id of each vector, from the full table of cosines."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    hit = x @ x.T >= least
    np.fill_diagonal(hit, False)
    lowest = np.array(ids)
    while True:
        following = np.minimum(lowest, np.where(hit, lowest, lowest.max()).min(axis=1))
        if (following == lowest).all():
            return dict(zip(ids, zip(hit.sum(axis=1).tolist(), lowest.tolist(), strict=True), strict=True))
        lowest = following


def clustered(seed: int, n: int, size: int) -> np.ndarray:
    random = np.random.default_rng(seed)
    x = random.normal(size=(n, size))
    at = 0
    for width in (0.0, 0.02, 0.1, 0.25, 0.4, 0.6):
        for count in (2, 30, n // 12):
            x[at : at + count] = random.normal(size=size) + width * random.normal(size=(count, size))
            at += count
    return x[random.permutation(n)] * random.uniform(0.1, 9, size=(n, 1)).round(1)


@pytest.mark.parametrize(("block", "leaf"), [(16_384, 1024), (300, 40)])
def test_all_pairs_are_found(spark, monkeypatch, block, leaf):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block)
    x = clustered(leaf, 1500, 16)
    ids = [7 * i % 10_007 for i in range(len(x))]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x, strict=True)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(table).collect()}
    assert got == expected(ids, x)


def test_small_leaves_prune_and_accept_whole_nodes(monkeypatch):
    monkeypatch.setattr(vector_links, "LEAF", 16)
    for seed in range(8):
        x = np.unique(clustered(seed, 700, 5), axis=0)
        order, packed = vector_links.grow(vector_links.unit(x).astype(np.float32))
        assert sorted(order) == list(range(len(x)))
        place = np.argsort(order)
        nodes = [vector_links.Node(int(a), int(b), place[int(c)], r, range(int(d), int(e))) for a, b, c, r, d, e in packed]
        assert len(nodes) > 20
        links, group = vector_links.linked(x[order], np.ones(len(x), np.int64), nodes, (0, 0), 0.9)
        right = expected(list(range(len(x))), x[order])
        assert links.tolist() == [right[i][0] for i in range(len(x))]
        lowest = {}
        for i, g in enumerate(group):
            lowest.setdefault(g, i)
        assert [lowest[g] for g in group] == [right[i][1] for i in range(len(x))]


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0, 0.0]), (9, [1.0, 0.0, 0.0]), (10, [])]
    rows += [(None, [1.0, 0.0]), (8, [1.0, 0.0]), (11, [0.9, math.sqrt(1 - 0.81)]), (12, [-1.0, 0.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, point string, links int")
    got = sorted((tuple(r) for r in similar_vectors(table).collect()), key=lambda r: (r[0] is None, r))
    near = {5: 3, 1: 3, 8: 3, 11: 3}
    ids = [1, 2, 3, 4, 5, 6, 7, 8, 8, 9, 10, 11, 12]
    assert got == [(i, near.get(i, 0), 1 if i in near else i, i == 1 or i not in near) for i in ids] + [(None, 0, None, True)]
    assert similar_vectors(table.limit(0)).count() == 0
