"""Hashed byte n-grams of whole texts and the training of linear models on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.text import Block, blocks

#: Buckets of the hashed n-grams; one more stands for what a model skips.
BUCKETS = 1 << 14


def ngram_buckets(block: Block, codes: np.ndarray, sizes: tuple[int, ...]) -> Iterator[np.ndarray]:
    """For each n-gram size, the bucket of the n-gram that starts at each byte.

    ``codes`` maps bytes to symbols, 0 for those that only separate. N-grams of separators
    alone and those that would run into the next document fall in the bucket ``BUCKETS``.
    """
    data = codes[block.data]
    ends = block.bounds[1:]
    for size in sizes:
        out = np.full(len(data), BUCKETS, np.int32)
        if len(data) >= size:
            grams = np.zeros(len(data) - size + 1, np.uint32)
            for k in range(size):
                grams = (grams << np.uint32(8)) | data[k : k + len(grams)]
            hashed = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * size)) >> np.uint32(18)
            out[: len(grams)] = np.where(grams > 0, hashed, BUCKETS)
            for k in range(1, size):
                at = ends - k
                out[at[at >= 0]] = BUCKETS
        yield out


def scores(block: Block, weights: np.ndarray, codes: np.ndarray, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Mean of ``weights`` (a row per bucket, the last one 0) over each document's n-grams, and their number."""
    total = np.zeros((len(block), weights.shape[1]))
    count = np.zeros(len(block), np.int64)
    full = np.flatnonzero(np.diff(block.bounds))
    if len(full):
        starts = block.bounds[:-1][full]
        for found in ngram_buckets(block, codes, sizes):
            for k in range(weights.shape[1]):
                total[full, k] += np.add.reduceat(weights[:, k][found], starts, dtype=np.float64)
            count[full] += np.add.reduceat((found < BUCKETS).astype(np.int64), starts)
    return total / np.maximum(count, 1)[:, None], count


def sampled(docs: DataFrame, group: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``docs``, spread evenly over the values of ``group``.

    Rows are picked by a hash of their id, so a rerun picks the same ones.
    """
    counts = {r[0]: r[1] for r in docs.groupBy(group).count().collect()}
    if not counts:
        return docs
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(group) == F.lit(value), F.lit(rows / len(counts) / count)).otherwise(share)
    return docs.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < share * 1_000_000)


def ngram_table(docs: DataFrame, codes: np.ndarray, sizes: tuple[int, ...], label: str) -> tuple[np.ndarray, np.ndarray]:
    """Relative n-gram frequencies (a row per document) and labels of a bounded sample.

    The sample's texts are counted on the executors; only the counts come back.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                found = list(ngram_buckets(block, codes, sizes))
                rows = []
                for low, high in zip(block.bounds[:-1], block.bounds[1:], strict=True):
                    sums = np.bincount(np.concatenate([f[low:high] for f in found]), minlength=BUCKETS + 1)[:BUCKETS]
                    at = np.flatnonzero(sums)
                    rows.append(at.astype("<u2").tobytes() + (sums[at] / max(1, sums.sum())).astype("<f4").tobytes())
                yield pa.RecordBatch.from_arrays([block.rows.column(label), pa.array(rows, pa.binary())], [label, "grams"])

    kind = docs.schema[label].dataType.simpleString()
    found = docs.select("text", label).mapInArrow(count, f"{label} {kind}, grams binary").toPandas()
    table = np.zeros((len(found), BUCKETS), np.float32)
    for row, grams in zip(table, found["grams"], strict=True):
        n = len(grams) // 6
        row[np.frombuffer(grams, "<u2", n)] = np.frombuffer(grams, "<f4", n, 2 * n)
    return table, found[label].to_numpy()


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def batches_of(n: int, size: int, epochs: int, seed: int = 0) -> Iterator[np.ndarray]:
    """Shuffled row numbers in batches, ``epochs`` times over."""
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        rows = order.permutation(n)
        yield from (rows[i : i + size] for i in range(0, n, size))


Mapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
