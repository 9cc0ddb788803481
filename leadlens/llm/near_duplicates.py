"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word runs (shingles), described by a sketch of minwise tokens.
Each tree starts from one position of the sketch and puts documents with the same
token there into one node. Large nodes branch again on further positions; small nodes
are compared exhaustively. Independent trees repeat this until a pair at the threshold
is missed with no more than the accepted probability. The comparisons of sketches only
gather documents into groups that may hold links; whole sets confirm every link.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.components import connected_components
from leadlens.llm.text import blocks, constants, group_bounds, mix, shingle_sets
from leadlens.session import discard, materialize

#: Minwise tokens in a sketch.
SKETCH = 64
#: Nodes of up to so many documents are compared exhaustively.
SMALL_NODE = 4096
#: Positions on which a large node branches, and how often it may do so.
BRANCHES, DEPTH = 2, 3
#: Whole sets of about so many shingles are compared in one task.
TASK_SHINGLES = 2_000_000


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, recall: float = 0.99999
) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` % of their union.

    A document's set holds its distinct runs of ``words`` words, with A-Z in lower case
    (fewer words: the whole sequence). Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept``
    (true for that document). Documents without text or words are linked with nothing.
    Rows with a null id are linked with nothing and have a null component; rows that
    repeat an id count as one document. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    profiles = materialize(texts.mapInArrow(_profiler(words), "doc_id long, n_shingles long, set_a long, set_b long, sketch binary"), "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    classes = materialize(
        profiles.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(F.min(F.struct("doc_id", "sketch")).alias("first")).select(*key, "first.*"), "sets"
    )
    groups = _groups(classes, percent / 100, recall)
    confirmed = connected_components(_confirmed(texts, classes.join(groups, F.col("doc_id") == F.col("node")).select("doc_id", "n_shingles", F.col("component").alias("grp")), words, percent))
    named = classes.join(confirmed, F.col("doc_id") == F.col("node"), "left").select(*key, F.coalesce("component", "doc_id").alias("component"))
    alone = F.col("n_shingles") == 0
    return (
        profiles.drop("sketch")
        .join(named, key, "left")
        .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.when(F.col("doc_id").isNotNull(), F.col("component"))).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )


def _profiler(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    factors = (constants(SKETCH, 4) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                sets = shingle_sets(block, words)
                sizes = np.array([len(s) for s in sets], np.int64)
                sketches = np.zeros((len(sets), SKETCH), np.uint32)
                sums = np.zeros((2, len(sets)), np.uint64)
                if full := np.flatnonzero(sizes).tolist():
                    hashes = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    low = (hashes >> np.uint64(16)).astype(np.uint32)
                    for k, factor in enumerate(factors):
                        sketches[full, k] = np.minimum.reduceat(low * factor, starts)
                    sums[0, full] = np.add.reduceat(hashes, starts)
                    sums[1, full] = np.add.reduceat(mix(hashes), starts)
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id"), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in sums), pa.array([s.tobytes() for s in sketches], pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
                )

    return profile


def _groups(classes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``node``, ``component`` of all documents that share a group with another one.

    Links between documents of different groups are missed with probability
    ``1 - recall`` at most.
    """
    trees = math.ceil(math.log(1 - recall) / math.log(1 - similarity))
    # Sketches that agree in fewer places than this are below the threshold for certain.
    agree = math.floor(SKETCH * similarity - 5 * math.sqrt(SKETCH * similarity * (1 - similarity)))
    roots = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.xxhash64(t, _token("sketch", t)))
    paths = classes.select("doc_id", F.explode(roots).alias("path"))
    found = None
    for depth in range(DEPTH + 1):
        sizes = paths.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        nodes = materialize(paths.join(sizes, "path").select("doc_id", "path", "size"), "nodes")
        large = F.col("size") > SMALL_NODE
        last = depth == DEPTH or nodes.where(large).isEmpty()
        parts = F.when(large, F.ceil(F.col("size") / (SMALL_NODE // 2))).otherwise(1).cast("int")
        own = F.pmod(F.xxhash64("doc_id"), parts).cast("int")
        # A node that stays large is compared block by block, each pair of blocks once.
        pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, "own").alias("low"), F.greatest(p, "own").alias("high")))
        small = (
            (nodes if last else nodes.where(~large))
            .withColumns({"parts": parts, "own": own})
            .select("doc_id", "path", F.explode(pairs).alias("pair"))
            .select("doc_id", F.xxhash64("path", "pair.low", "pair.high").alias("path"))
        )
        links = materialize(_compared(small, classes, agree), "candidates")
        found = links if found is None else found.unionByName(links)
        if last:
            break
        position = lambda b: F.pmod(F.xxhash64("path", b), F.lit(SKETCH)).cast("int")
        children = F.transform(F.sequence(F.lit(0), F.lit(BRANCHES - 1)), lambda b: F.xxhash64("path", b, _token("sketch", position(b))))
        paths = nodes.where(large).join(classes.select("doc_id", "sketch"), "doc_id").select("doc_id", F.explode(children).alias("path"))
    hung = connected_components(found)
    return hung.unionByName(hung.select(F.col("component").alias("node"), "component").distinct())


def _token(sketch: str, position) -> F.Column:
    return F.substring(F.col(sketch), position * 4 + 1, F.lit(4))


def _compared(nodes: DataFrame, classes: DataFrame, agree: int) -> DataFrame:
    """Links ``a``, ``b`` that join the documents of a node whose sketches agree often enough."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["path", "doc_id"], ignore_index=True)
        ids = rows["doc_id"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint32).reshape(-1, SKETCH)
        bounds = group_bounds(rows["path"].to_numpy())
        out = []
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            own = sketches[low:high]
            roots = linked(high - low, lambda i, own=own: (own == own[i]).sum(axis=1) >= agree)
            out.append(np.stack([ids[low:high], ids[low:high][roots]])[:, roots != np.arange(high - low)])
        return pd.DataFrame(np.concatenate(out, axis=1).T, columns=["a", "b"])

    tasks = F.pmod(F.col("path"), F.lit(_tasks(nodes.count(), SMALL_NODE * 2)))
    return (
        nodes.join(classes.select("doc_id", "sketch"), "doc_id")
        .groupBy(tasks.alias("task"))
        .applyInPandas(lambda rows: compare(rows), "a long, b long")
        .distinct()
    )


def _tasks(amount: int, each: int) -> int:
    return max(1, math.ceil(amount / each))


def linked(n: int, similar: Callable[[int], np.ndarray]) -> np.ndarray:
    """Components of ``n`` items as the index of each one's first member.

    ``similar(i)`` marks all items linked with item ``i``. Items are taken up until those
    left over lie in one component; pairs within a component need no comparison.
    """
    root = np.arange(n)
    left = np.ones(n, bool)
    i = 0
    while True:
        joined = root[similar(i)]
        joined = joined[joined != root[i]]
        if len(joined):
            joined = np.unique(np.append(joined, root[i]))
            root[np.isin(root, joined)] = joined[0]
        left[i] = False
        sizes = np.bincount(root[left], minlength=n)
        largest = int(sizes.argmax())
        if sizes[largest] == left.sum():
            return root
        i = int(np.argmax(left & (root != largest)))


def _confirmed(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between documents of a group that whole sets confirm.

    Small groups share tasks; the documents of a large one are split into blocks, and
    each pair of blocks is a task.
    """
    totals = members.groupBy("grp").agg(F.sum("n_shingles").alias("total"))
    half = TASK_SHINGLES // 2
    bins = _tasks(members.agg(F.sum("n_shingles")).first()[0] or 0, half)
    parts = F.ceil(F.col("total") / half).cast("int")
    tasks = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda p: F.when(F.col("parts") == 1, F.pmod(F.xxhash64("grp"), F.lit(bins))).otherwise(F.xxhash64("grp", F.least(p, "own"), F.greatest(p, "own"))),
    )
    placed = (
        members.join(totals, "grp")
        .withColumn("parts", parts)
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
        .select("doc_id", "grp", F.explode(tasks).alias("task"))
    )

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["grp", "doc_id"], ignore_index=True)
        batch = pa.RecordBatch.from_pandas(rows[["doc_id", "text"]], preserve_index=False)
        sets = [s for block in blocks(batch, "text") for s in shingle_sets(block, words)]
        ids = rows["doc_id"].to_numpy()
        bounds = group_bounds(rows["grp"].to_numpy())
        out = []
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            roots = linked(high - low, _overlap(sets[low:high], percent))
            out.append(np.stack([ids[low:high], ids[low:high][roots]])[:, roots != np.arange(high - low)])
        return pd.DataFrame(np.concatenate(out, axis=1).T, columns=["a", "b"])

    return texts.join(placed.hint("merge"), "doc_id").groupBy("task").applyInPandas(lambda rows: confirm(rows), "a long, b long")


def _overlap(sets: list[np.ndarray], percent: int) -> Callable[[int], np.ndarray]:
    """The test of one set against all: 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    kinds, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    held = np.zeros(len(kinds), np.int64)

    def similar(i: int) -> np.ndarray:
        held[codes[starts[i] : starts[i + 1]]] = 1
        common = np.add.reduceat(held[codes], starts[:-1])
        held[codes[starts[i] : starts[i + 1]]] = 0
        return 100 * common >= percent * (sizes + sizes[i] - common)

    return similar
