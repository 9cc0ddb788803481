"""Removal of passages that a document shares, line by line, with an earlier one.

Hashes of runs of lines lead to the earliest document that holds each. The two documents are
then aligned with patience diff: lines that occur once in both anchor the alignment, and
equal neighbours extend it. Blocks that no alignment keeps in order, because they were
repeated or moved, are found by their runs. All are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.features import Mapper
from leadlens.llm.text import sequence_hashes
from leadlens.session import materialize


def remove_shared_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = 150) -> DataFrame:
    """Delete from each text the blocks of lines that an earlier document (smaller id) has too.

    Blocks of fewer than ``block_chars`` characters stay: headings, licence lines and other
    short phrases that many documents share. Blank lines neither end a block nor count, and
    those after a deleted line go with it. Of every deleted line the earliest document
    that holds it keeps a copy. Returns the columns of ``docs`` with the shortened text and
    ``removed_lines`` (long; replaces a column of that name). Null and empty texts and rows
    with a null id stay as they are; rows equal in id and text count as one document; of
    rows that share only the id, each is compared by itself. An empty table stays empty.
    """
    split = lambda text: F.split(text, "\n")
    line = lambda x, i: F.struct(F.xxhash64(x).alias("hash"), F.length(F.trim(x)).alias("size"), i.alias("place"))
    lines = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.xxhash64(text_col).alias("version"),
            F.size(split(F.col(text_col))).alias("n_lines"),
            F.filter(F.transform(split(F.col(text_col)), line), lambda x: x["size"] > 0).alias("filled"),
        )
        .select("doc_id", "version", "n_lines", F.col("filled.hash").alias("hashes"), F.col("filled.size").alias("sizes"), F.col("filled.place").alias("places"))
        .where("doc_id is not null and hashes is not null")
        .dropDuplicates(["doc_id", "version"]),
        "lines",
    )
    drops = (
        _partners(lines, block_chars)
        .join(lines, ["doc_id", "version"])
        .join(lines.select(F.col("doc_id").alias("other_id"), F.col("version").alias("other_version"), F.col("hashes").alias("other"), F.col("sizes").alias("other_sizes")), ["other_id", "other_version"])
        .select("doc_id", "version", "n_lines", "hashes", "sizes", "places", "other", "other_sizes")
        .mapInPandas(_aligner(block_chars), "doc_id long, version long, lines array<int>")
        .groupBy("doc_id", "version")
        .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))
        .select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("lines").alias("_lines"))
    )
    drops = materialize(drops, "shared-blocks")
    # The rows travel whole, so that their columns may have any name.
    name = lambda c: F.col(f"`{c}`")
    rows = docs.select(F.struct(*[name(c) for c in docs.columns]).alias("row"), name(id_col).cast("long").alias("_id"), F.xxhash64(name(text_col)).alias("_version"))
    field = lambda c: F.col("row").getField(c)
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(split(field(text_col))) - 1), "_lines"), lambda i: F.get(split(field(text_col)), i))
    text = F.when(F.col("_lines").isNull(), field(text_col)).otherwise(F.array_join(kept, "\n"))
    # Merged at every size, so that growing tables meet no other plan than small ones.
    return rows.join(drops.hint("merge"), ["_id", "_version"], "left").select(
        *[(text if c == text_col else field(c)).alias(c) for c in docs.columns if c != "removed_lines"],
        F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("removed_lines"),
    )


def _partners(lines: DataFrame, block_chars: int) -> DataFrame:
    """Pairs of a document with the earliest holders of its runs of lines.

    The runs are just long enough to be deleted. Those inside a shared block cover all its
    lines, so each line has a partner that holds it in a long enough block.
    """
    runs = lines.mapInArrow(_runs(block_chars), "hash long, doc_id long, version long")
    first = runs.groupBy("hash").agg(F.min(F.struct("doc_id", "version")).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    return (
        runs.join(first, "hash")
        .where("first.doc_id < doc_id")
        .select("doc_id", "version", F.col("first.doc_id").alias("other_id"), F.col("first.version").alias("other_version"))
        .distinct()
    )


def _runs(block_chars: int) -> Mapper:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("hashes").value_parent_indices().to_numpy()
            starts, ends = shortest_runs(batch.column("sizes").flatten().to_numpy(), block_chars)
            inside = doc[starts] == doc[ends - 1]
            starts, ends = starts[inside], ends[inside]
            hashes = sequence_hashes(batch.column("hashes").flatten().to_numpy().view(np.uint64), starts, ends)
            own = pa.array(doc[starts])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("doc_id").take(own), batch.column("version").take(own)], ["hash", "doc_id", "version"])

    return runs


def shortest_runs(sizes: np.ndarray, block_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs of ``block_chars`` that begin or end with each line."""
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = np.arange(len(total))
    close = np.searchsorted(total, total + block_chars)
    first = np.searchsorted(total, total - block_chars, side="right") - 1
    begun, ended = close < len(total), first >= 0
    # A run that is the shortest both ways is listed once.
    ended[ended] = close[first[ended]] != at[ended]
    return np.concatenate([at[begun], first[ended]]), np.concatenate([close[begun], at[ended]])


def _aligner(block_chars: int):
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            columns = (rows[c] for c in ("hashes", "sizes", "places", "n_lines", "other", "other_sizes"))
            for own, sizes, places, n_lines, other, other_sizes in zip(*columns, strict=True):
                # Each line reaches to the next one that is not blank; the first takes in those before it.
                bounds = [0, *places[1:].tolist(), n_lines]
                shared = np.zeros(len(own), bool)
                for low, high in common_blocks(other.tolist(), own.tolist()):
                    shared[low:high] = sizes[low:high].sum() >= block_chars
                if np.isin(own[~shared], other).any():
                    for low, high in _common_runs(other, other_sizes, own, sizes, block_chars):
                        shared[low:high] = True
                found.append([i for k in np.flatnonzero(shared).tolist() for i in range(bounds[k], bounds[k + 1])])
            out = rows[["doc_id", "version"]].assign(lines=found)
            yield out[out["lines"].str.len() > 0]

    return align


def _common_runs(first: np.ndarray, first_sizes: np.ndarray, second: np.ndarray, second_sizes: np.ndarray, block_chars: int) -> list[tuple[int, int]]:
    """The shortest runs of ``second`` that ``first`` has anywhere; they cover every common block."""
    known = sequence_hashes(first.view(np.uint64), *shortest_runs(first_sizes, block_chars))
    starts, ends = shortest_runs(second_sizes, block_chars)
    common = np.isin(sequence_hashes(second.view(np.uint64), starts, ends), known)
    return list(zip(starts[common].tolist(), ends[common].tolist(), strict=True))


def common_blocks(first: list, second: list) -> list[tuple[int, int]]:
    """Ranges of ``second`` that patience diff aligns with equal, unbroken ranges of ``first``."""
    matches = []
    todo = [(0, len(first), 0, len(second))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and first[a] == second[b]:
            matches.append((b, a))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and first[a_end - 1] == second[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((b_end, a_end))
        if a == a_end or b == b_end:
            continue
        once = {x for x, n in Counter(first[a:a_end]).items() if n == 1} & {x for x, n in Counter(second[b:b_end]).items() if n == 1}
        if not once:
            continue
        place = {first[i]: i for i in range(a, a_end) if first[i] in once}
        anchors = _rising([(place[second[i]], i) for i in range(b, b_end) if second[i] in once])
        for x, y in [*anchors, (a_end, b_end)]:
            todo.append((a, x, b, y))
            if y < b_end:
                matches.append((y, x))
            a, b = x + 1, y + 1
    out: list[tuple[int, int]] = []
    before = None
    for b, a in sorted(matches):
        if before == (b - 1, a - 1):
            out[-1] = (out[-1][0], b + 1)
        else:
            out.append((b, b + 1))
        before = (b, a)
    return out


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose first members ascend."""
    ends: list[int] = []
    last: list[int] = []
    back = []
    for i, (x, _) in enumerate(pairs):
        k = bisect_left(ends, x)
        ends[k : k + 1] = [x]
        last[k : k + 1] = [i]
        back.append(last[k - 1] if k else -1)
    out = []
    i = last[-1] if last else -1
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]
