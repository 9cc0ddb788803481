"""All pairs of similar vectors by traversing cover trees in pairs.

Nested levels of a cover tree halve their radius: each node holds the vectors around its
centre. Two nodes whose balls lie too far apart are dropped whole, and two that lie within
reach altogether are linked whole; only the rest is compared. The top level deals the vectors
to blocks of bounded size, and each block is a tree that Spark sends to the blocks near it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.components import connected_components
from leadlens.session import materialize

#: Vectors of a block, about: two blocks are compared in one task.
BLOCK_ROWS = 16_384
#: Centres of the top level at most, and vectors from which they are chosen.
CENTRES, SAMPLE = 1024, 4096
#: Vectors that are compared with each other at once.
LEAF = 1024
#: Room for rounding in single precision, in cosines and in distances.
COSINE_ROOM, DISTANCE_ROOM = 1e-4, 5e-3


def similar_vectors(vectors: DataFrame, least_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all vectors with a cosine of ``least_cosine`` or more, and group them by their links.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors that it is
    linked with), ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (it is that smallest id). No link is missed, and none is below the threshold in
    double precision. Vectors that are null, empty or zero, or hold nulls or values that are
    not finite, link with nothing; vectors of different lengths never link. Equal vectors are
    compared once and all linked. Rows that repeat an id and its vector count once and share
    their result. Rows with a null id link with nothing, have a null component and are kept.
    An empty table gives an empty result.
    """
    usable = _usable(vectors, id_col, vector_col)
    points = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    points = materialize(points.withColumn("size", F.size("vector")), "vectors")
    found = materialize(_compared(_trees(points), least_cosine), "links")

    links = points.select("id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
    links = links.select(F.col("id").alias("point"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b"))).select(F.col("node").alias("point"), "component")
    copies = usable.join(points.where("copies > 1").select("vector", F.col("id").alias("point")), "vector").where("id != point").select("id", "point").distinct()
    return (
        vectors.select(F.col(id_col).alias("vec_id"))
        .join(copies.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .withColumn("point", F.coalesce("point", "vec_id"))
        .join(links, "point", "left")
        .join(groups, "point", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "point").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.where("id is not null and vector is not null").where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)).distinct()


def _trees(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per block with its tree, and the blocks to compare: ``task``, ``block``.

    A vector belongs to the nearest centre of its length. A centre with many vectors has
    several blocks. The centres are a bounded number of vectors, so they and the radii
    measured around them fit in the driver and in every task.
    """
    wanted = min(CENTRES, max(1, math.ceil(points.count() / BLOCK_ROWS)))
    sample = points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()
    by_size: dict[int, list] = {}
    for (vector,) in sample:
        by_size.setdefault(len(vector), []).append(vector)
    centres = {size: top_level(unit(np.array(own)), max(1, wanted * len(own) // len(sample))) for size, own in by_size.items()}

    def nearest(batches):
        for rows in batches:
            rows["cell"], rows["distance"] = 0, 2.0
            for size, own in rows.groupby("size"):
                if size in centres:
                    cosines = unit(np.stack(own["vector"])) @ centres[size].T
                    rows.loc[own.index, "cell"] = cosines.argmax(axis=1)
                    rows.loc[own.index, "distance"] = distance(cosines.max(axis=1))
            yield rows

    dealt = materialize(points.mapInPandas(nearest, "vector array<double>, id long, copies long, size int, cell long, distance double"), "cells")
    cells = dealt.groupBy("size", "cell").agg(F.max("distance").alias("radius"), F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    part = F.pmod(F.xxhash64("id"), "parts")
    trees = (
        dealt.join(F.broadcast(cells.drop("radius")), ["size", "cell"])
        .withColumn("block", F.concat_ws("/", "size", "cell", part))
        .groupBy("block")
        .applyInPandas(_tree_row, "block string, size int, ids binary, copies binary, vectors binary, nodes binary")
    )
    return materialize(trees, "trees"), cells, centres


def _compared(made: tuple, least_cosine: float) -> DataFrame:
    """``id``, ``links`` and ``lowest`` (an id of its group) of the vectors that a pair of blocks links."""
    trees, cells, centres = made
    reach = distance(least_cosine)
    spark = trees.sparkSession
    radii: dict[int, dict] = {}
    for r in cells.collect():
        radii.setdefault(r["size"], {})[r["cell"]] = (r["radius"], r["parts"])
    near = []
    for size, own in radii.items():
        names = np.array(sorted(own))
        radius = np.array([own[c][0] for c in names])
        apart = distance(centres[size][names] @ centres[size][names].T) if size in centres else np.zeros((1, 1))
        a, b = np.nonzero(np.triu(apart <= radius[:, None] + radius + reach + DISTANCE_ROOM))
        parts = np.array([own[c][1] for c in names])
        near.append(pd.DataFrame({"size": size, "a": names[a], "b": names[b], "a_parts": parts[a], "b_parts": parts[b]}))
    schema = "size int, a long, b long, a_parts long, b_parts long"
    pairs = spark.createDataFrame(pd.concat(near), schema) if near else spark.createDataFrame([], schema)
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    tasks = (
        pairs.withColumn("i", each("a_parts"))
        .withColumn("j", each("b_parts"))
        .where("a < b or i <= j")
        .select(F.concat_ws("/", "size", "a", "i").alias("first"), F.concat_ws("/", "size", "b", "j").alias("second"))
        .withColumn("task", F.concat_ws(" ", "first", "second"))
        .select("task", F.explode(F.array_distinct(F.array("first", "second"))).alias("block"))
    )
    count = sum(int((p["a_parts"] * p["b_parts"]).sum()) for p in near)
    # Every task is long, so each gets a partition of its own.
    return trees.join(tasks, "block").repartition(min(4 * count + 1, 20_000), "task").groupBy("task").applyInPandas(_comparer(least_cosine), "id long, links long, lowest long")


def unit(x: np.ndarray) -> np.ndarray:
    scaled = x / np.abs(x).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distance(cosine):
    """Straight distance between unit vectors with a cosine."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def top_level(x: np.ndarray, wanted: int) -> np.ndarray:
    """About ``wanted`` centres that many vectors are near to."""
    radius = 2.0
    while True:
        radius /= 2
        names, counts = np.unique(net(x.astype(np.float32), radius), return_counts=True)
        if len(names) >= min(wanted, len(x)) or radius < 0.05:
            return x[names[np.argsort(-counts, kind="stable")[:wanted]]]


def net(x: np.ndarray, radius: float) -> np.ndarray:
    """Cover unit vectors by balls whose centres lie more than ``radius`` apart: each one's centre."""
    least = np.float32(1 - radius * radius / 2)
    own = np.empty(len(x), np.int64)
    centres = np.zeros(0, np.int64)
    for low in range(0, len(x), 512):
        some = x[low : low + 512]
        free = np.ones(len(some), bool)
        if len(centres):
            cosines = some @ x[centres].T
            best = cosines.argmax(axis=1)
            free = cosines[np.arange(len(some)), best] < least
            own[low : low + 512] = centres[best]
        within, new = some @ some.T >= least, []
        for i in np.flatnonzero(free):
            if free[i]:
                new.append(low + i)
                own[low + np.flatnonzero(free & within[i])] = low + i
                free &= ~within[i]
                free[i], own[low + i] = False, low + i
        centres = np.append(centres, np.array(new, np.int64))
    return own


def grow(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the vectors in a cover tree, and its nodes.

    A node is a row: first and last place in that order, centre (a row of ``x``), radius,
    and the first and last of its children, which follow each other. Balls with few vectors
    are no nodes of their own but leaves of the parent, several in one.
    """
    order = np.arange(len(x))
    measure = lambda rows, centre: float(distance((x[rows] @ x[centre]).min()))
    nodes = [[0, len(x), 0, measure(order, 0), 0, 0]]
    radii = [2.0]
    at = 0
    while at < len(nodes):
        low, high, centre, _, _, _ = nodes[at]
        radius = radii[at] / 2
        at += 1
        if high - low <= LEAF:
            continue
        members = order[low:high]
        own = members[net(x[members], radius)]
        names, inverse, counts = np.unique(own, return_inverse=True, return_counts=True)
        while len(names) == 1 and radius > 0.01:
            radius /= 2
            own = members[net(x[members], radius)]
            names, inverse, counts = np.unique(own, return_inverse=True, return_counts=True)
        large = (counts >= LEAF // 4) & (len(names) > 1)
        by = np.lexsort([inverse, ~large[inverse]])
        order[low:high] = members[by]
        nodes[at - 1][4] = len(nodes)
        for name, count in zip(names[large], counts[large], strict=True):
            nodes.append([low, low + count, name, measure(order[low : low + count], name), 0, 0])
            radii.append(radius)
            low += count
        for first in range(low, high, LEAF):
            last = min(high, first + LEAF)
            nodes.append([first, last, centre, measure(order[first:last], centre), 0, 0])
            radii.append(radius)
        nodes[at - 1][5] = len(nodes)
    return order, np.array(nodes, np.float64)


def _tree_row(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vector"]).astype(np.float64)
    order, nodes = grow(unit(vectors).astype(np.float32))
    place = np.empty(len(order))
    place[order] = np.arange(len(order))
    nodes[:, 2] = place[nodes[:, 2].astype(int)]
    packed = {name: [rows[column].to_numpy(np.int64)[order].tobytes()] for name, column in (("ids", "id"), ("copies", "copies"))}
    return pd.DataFrame({"block": rows["block"].iloc[:1], "size": [vectors.shape[1]], **packed, "vectors": [vectors[order].tobytes()], "nodes": [nodes.tobytes()]})


class Node(NamedTuple):
    """A node of one of two trees; places count on through both."""

    low: int
    high: int
    centre: int
    radius: float
    children: range


def _comparer(least_cosine: float):
    def compare(blocks: pd.DataFrame) -> pd.DataFrame:
        size = int(blocks["size"].iloc[0])
        join = lambda name, kind: np.concatenate([np.frombuffer(b, kind) for b in blocks[name]])
        ids, copies, vectors = join("ids", np.int64), join("copies", np.int64), join("vectors", np.float64).reshape(-1, size)
        nodes, roots, before = [], [], 0
        for packed, own in zip(blocks["nodes"], blocks["ids"], strict=True):
            roots.append(len(nodes))
            first = len(nodes)
            for low, high, centre, radius, child, end in np.frombuffer(packed).reshape(-1, 6).tolist():
                nodes.append(Node(before + int(low), before + int(high), before + int(centre), radius, range(first + int(child), first + int(end))))
            before += len(own) // 8
        links, group = linked(vectors, copies, nodes, (roots[0], roots[-1]), least_cosine)
        lowest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(lowest, group, ids)
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some], "lowest": lowest[group[some]]})

    return compare


def linked(vectors: np.ndarray, copies: np.ndarray, nodes: list[Node], pair: tuple[int, int], least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector between two nodes (or within one), and a group number that linked vectors share."""
    exact = unit(vectors)
    x = exact.astype(np.float32)
    reach = float(distance(least_cosine))
    links, group = np.zeros(len(x), np.int64), np.arange(len(x))
    waiting = [pair]
    while waiting:
        i, j = waiting.pop()
        a, b = nodes[i], nodes[j]
        apart = float(distance(exact[a.centre] @ exact[b.centre]))
        if apart > a.radius + b.radius + reach + DISTANCE_ROOM:
            continue
        left, right = slice(a.low, a.high), slice(b.low, b.high)
        if apart + a.radius + b.radius <= reach - DISTANCE_ROOM:
            links[left] += copies[right].sum() - (copies[left] if i == j else 0)
            if i != j:
                links[right] += copies[left].sum()
            members = np.r_[left, right]
            unite(group, members, np.full(len(members), a.low))
        elif i == j and a.children:
            waiting += [(c, d) for c in a.children for d in a.children if c <= d]
        elif a.children and (a.radius >= b.radius or not b.children):
            waiting += [(c, j) for c in a.children]
        elif b.children:
            waiting += [(i, c) for c in b.children]
        else:
            cosines = x[left] @ x[right].T
            if cosines.max() < least_cosine - COSINE_ROOM:
                continue
            hit = cosines >= least_cosine - COSINE_ROOM
            rows, columns = np.nonzero(hit & (cosines < least_cosine + COSINE_ROOM))
            p, q = vectors[a.low + rows], vectors[b.low + columns]
            hit[rows, columns] = np.einsum("ij,ij->i", p, q) / (np.linalg.norm(p, axis=1) * np.linalg.norm(q, axis=1)) >= least_cosine
            if i == j:
                np.fill_diagonal(hit, False)
            links[left] += hit @ copies[right]
            if i != j:
                links[right] += copies[left] @ hit
            rows, columns = np.nonzero(hit)
            unite(group, a.low + rows, b.low + columns)
    return links, group


def unite(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of ``a[k]`` and ``b[k]`` one number for every k."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        if not apart.any():
            return
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        # Of several lower groups the lowest is assigned last.
        by = np.argsort(-low, kind="stable")
        above = np.arange(len(group))
        above[high[by]] = low[by]
        while (above[above] != above).any():
            above = above[above]
        group[:] = above[group]
