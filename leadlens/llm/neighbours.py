"""Approximate nearest neighbours by robust-pruned directed graphs.

Vectors are dealt to shards of bounded size. In each shard a greedy search from a central
vector proposes neighbours for every other one, and relaxed distance pruning keeps edges in
different directions. A query walks the graph of every shard with a beam; the nearest of
all shards are the answer.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import materialize

#: Vectors in a shard, about, and queries that search it in one task.
SHARD_ROWS, QUERY_ROWS = 8192, 4096
#: Edges kept per vector, and how much longer a detour may be before an edge is dropped.
DEGREE, RELAXED = 32, 1.2
#: Width of the beam while building and while answering queries.
BUILD_BEAM, QUERY_BEAM = 64, 160
_TOGETHER = 256


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", same_space: bool = True) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, nearest first.

    With ``same_space`` a query never finds the vector with its own id. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` (cosine in double precision); equal scores go
    by the smaller id. Vectors that are null, zero, or hold nulls or values that are not
    finite take no part, nor do rows with a null id; queries find only vectors of their
    own length. Equal vectors are indexed once and all found. Fewer than ``k`` candidates
    are all returned; an empty table gives an empty result.
    """
    found = _usable(vectors, id_col, vector_col)
    # Of equal vectors only the first few can be among the nearest.
    first = Window.partitionBy("vector").orderBy("id")
    kept = found.distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    points = kept.groupBy("vector", "size").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    points = materialize(points, "vectors")
    shards = max(1, math.ceil(points.count() / SHARD_ROWS))
    asked = materialize(_usable(queries, id_col, vector_col), "queries")
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    graphs = materialize(
        points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
        .groupBy("size", "shard")
        .applyInPandas(_index, "size int, shard long, ids binary, held binary, vectors binary, edges binary"),
        "graphs",
    )
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    tasks = ["size", "shard", "block"]
    answers = (
        graphs.withColumn("block", each(blocks))
        .groupBy(*tasks)
        .cogroup(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("shard", each(shards)).groupBy(*tasks))
        .applyInPandas(_answerer(k, same_space), "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null and vector is not null")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def _unit(x: np.ndarray) -> np.ndarray:
    scaled = x / np.abs(x).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard as a single row."""
    rows = rows.iloc[np.argsort([i[0] for i in rows["ids"]])]
    vectors = _matrix(rows["vector"])
    edges = build_graph(_unit(vectors))
    held = np.array([len(i) for i in rows["ids"]], np.int64)
    ids = np.concatenate([np.asarray(i, np.int64) for i in rows["ids"]])
    return pd.DataFrame({"size": [vectors.shape[1]], "shard": [rows["shard"].iloc[0]], "ids": [ids.tobytes()], "held": [held.tobytes()], "vectors": [vectors.tobytes()], "edges": [edges.tobytes()]})


def build_graph(x: np.ndarray) -> np.ndarray:
    """Edges of a navigable graph over unit vectors, ``DEGREE`` per row; missing ones are the row itself."""
    n = len(x)
    order = np.random.default_rng(0)
    edges = np.tile(np.arange(n, dtype=np.int32)[:, None], (1, DEGREE))
    if n <= DEGREE + 1:
        for i in range(n):
            edges[i, : n - 1] = np.delete(np.arange(n), i)
        return edges
    edges[:, : DEGREE // 2] = order.integers(0, n, (n, DEGREE // 2))
    start = centre(x)
    rows = order.permutation(n)
    for low in range(0, n, _TOGETHER):
        own = rows[low : low + _TOGETHER]
        near, _ = search(x, edges, start, x[own], BUILD_BEAM)
        edges[own] = pruned(x, own, np.concatenate([near, edges[own]], axis=1))
        # Every new edge also leads back, as far as pruning at its other end allows.
        to, back = edges[own].ravel(), np.repeat(own, DEGREE)
        to, back = to[to != back], back[to != back]
        by = np.argsort(to, kind="stable")
        to, back = to[by], back[by]
        targets, begins, counts = np.unique(to, return_index=True, return_counts=True)
        width = min(int(counts.max()), 2 * DEGREE)
        for first in range(0, int(counts.max()), width):
            some = counts > first
            at = begins[some, None] + first + np.arange(width)
            more = np.where(first + np.arange(width) < counts[some, None], back[np.minimum(at, len(back) - 1)], targets[some, None])
            edges[targets[some]] = pruned(x, targets[some], np.concatenate([edges[targets[some]], more], axis=1))
    return edges


def centre(x: np.ndarray) -> int:
    return int((x @ x.mean(axis=0)).argmax())


def pruned(x: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """For each row, its nearest candidates without those that a kept one is much nearer to."""
    out = np.tile(own[:, None].astype(np.int32), (1, DEGREE))
    for low in range(0, len(own), _TOGETHER):
        me, those = own[low : low + _TOGETHER], np.sort(near[low : low + _TOGETHER], axis=1)
        rows = np.arange(len(me))
        points = x[those]
        gap = 1 - np.einsum("bcd,bd->bc", points, x[me])
        between = 1 - points @ points.transpose(0, 2, 1)
        gap[those == me[:, None]] = np.inf
        gap[:, 1:][those[:, 1:] == those[:, :-1]] = np.inf
        alive = gap.copy()
        for k in range(DEGREE):
            best = alive.argmin(axis=1)
            there = np.isfinite(alive[rows, best])
            if not there.any():
                break
            out[low + rows[there], k] = those[rows, best][there]
            alive[RELAXED * between[rows, best] <= gap] = np.inf
            alive[rows, best] = np.inf
    return out


def search(x: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest rows that a beam search from ``start`` meets for each query, and their cosines."""
    n, q = len(x), len(queries)
    beam = min(beam, n)
    rows = np.arange(q)[:, None]
    ids = np.full((q, beam), start, np.int32)
    near = np.full((q, beam), -np.inf, np.float32)
    near[:, 0] = queries @ x[start]
    done = np.ones((q, beam), bool)
    done[:, 0] = False
    seen = np.zeros((q, n), bool)
    seen[:, start] = True
    while True:
        # Each step follows the edges of the two nearest rows not yet followed.
        waiting = np.where(done, -np.inf, near)
        step = np.argsort(-waiting, axis=1)[:, :2]
        active = np.isfinite(waiting[rows, step])
        go = np.flatnonzero(active.any(axis=1))
        if not len(go):
            return ids, near
        at = np.arange(len(go))[:, None]
        done[go[:, None], step[go]] = True
        following = np.where(active[go][:, :, None], edges[ids[go[:, None], step[go]]], start).reshape(len(go), -1)
        following.sort(axis=1)
        fresh = ~seen[go[:, None], following]
        fresh[:, 1:] &= following[:, 1:] != following[:, :-1]
        seen[go[:, None], following] = True
        found = np.where(fresh, np.einsum("bcd,bd->bc", x[following], queries[go]), -np.inf)
        all_near = np.concatenate([near[go], found], axis=1)
        best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        near[go] = all_near[at, best]
        ids[go] = np.concatenate([ids[go], following], axis=1)[at, best]
        done[go] = np.concatenate([done[go], ~fresh], axis=1)[at, best]


def _answerer(k: int, same_space: bool):
    columns = ["query_id", "vec_id", "score"]

    def answer(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(graph) or not len(asked):
            return pd.DataFrame({c: [] for c in columns})
        row, size = graph.iloc[0], int(graph["size"].iloc[0])
        vectors = np.frombuffer(row["vectors"]).reshape(-1, size)
        held = np.frombuffer(row["held"], np.int64)
        ids, begins = np.frombuffer(row["ids"], np.int64), np.concatenate([[0], np.cumsum(held)])
        edges, x = np.frombuffer(row["edges"], np.int32).reshape(-1, DEGREE), _unit(vectors)
        out = []
        for low in range(0, len(asked), _TOGETHER):
            names = asked["id"].to_numpy()[low : low + _TOGETHER]
            exact = _matrix(asked["vector"].iloc[low : low + _TOGETHER])
            near, cosines = search(x, edges, centre(x), _unit(exact), QUERY_BEAM)
            for name, vector, found, cosine in zip(names, exact, near, cosines, strict=True):
                top = found[np.argsort(-cosine)[: 4 * (k + 1)]][: np.isfinite(cosine).sum()]
                scores = vectors[top] @ vector / (np.linalg.norm(vectors[top], axis=1) * np.linalg.norm(vector))
                pairs = sorted((-s, int(i)) for s, t in zip(scores, top, strict=True) for i in ids[begins[t] : begins[t + 1]] if not (same_space and i == name))
                out += [(name, i, -s) for s, i in pairs[:k]]
        return pd.DataFrame(out, columns=columns)

    return answer
