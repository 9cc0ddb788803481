"""Benchmark passages in training documents, found by spaced seeds.

A seed looks at some of the words of a window and ignores the others. The seeds are so
short that one of them fits between the replaced words of every passage that counts. Hits are verified: the item is laid over the
document at that place and the words are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.features import Mapper
from leadlens.llm.text import Block, blocks, constants, mix

#: Positions that each seed looks at. Where at most one in five of 12 or more words differs,
#: four words in a row are equal, or (3 of 15 differ) three on both sides of a different one.
SEEDS = ("1111", "1110111")
#: Items and overlaps of fewer words prove nothing.
SHORTEST = 12
#: Benchmark words sent to the executors at once; a larger benchmark takes several passes.
PASS_WORDS = 1_000_000
#: Words compared at once.
_COMPARED_WORDS = 1 << 20
#: Bits of the table that sorts out windows without a hit.
_FILTER_BITS = 22


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, least_words: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Passages of benchmark items in documents, one row per document, item and place.

    A hit covers at least ``least_words`` words of the item (all, if it has fewer) of which
    at most one in five differs, wherever the different ones are; words beyond either end of
    the document count as different, and A-Z and a-z are equal. Returns ``doc_id``,
    ``item_id``, ``doc_start``, ``item_start``, ``length`` (in words, within the document)
    and ``equal``. Items of fewer than 12 words are too common to prove anything and match
    nothing; a smaller ``least_words`` counts as 12. Null and empty texts match
    nothing; an empty table on either side gives no hits.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, item_id long, doc_start long, item_start long, length long, equal long"
    found = [texts.mapInArrow(_finder(items, least_words), schema) for items in _items(benchmark, item_col, item_text_col)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 20, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents without a hit, with all their columns; see :func:`benchmark_hits`."""
    for items in _items(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(_dropper(items, least_words, text_col), docs.schema)
    return docs


class _Items:
    """Benchmark items of one pass: their words and where each seed's hashes occur."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        ids, words, docs = [], [], []
        for block in blocks(rows, "text"):
            spans = block.words()
            words.append(spans.hash)
            docs.append(spans.doc + len(ids))
            ids += block.rows.column("item_id").to_pylist()
        self.ids = ids
        self.words = np.concatenate([np.zeros(0, np.uint64), *words])
        self.bounds = np.searchsorted(np.concatenate([np.zeros(0, np.int64), *docs]), np.arange(len(ids) + 1))
        doc = np.repeat(np.arange(len(ids)), np.diff(self.bounds))
        self.seeds = []
        for seed, (hashes, first) in enumerate(seeded(self.words, doc)):
            order = np.argsort(hashes, kind="stable")
            marks = np.zeros(1 << _FILTER_BITS, bool)
            marks[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.seeds.append((seed, hashes[order], first[order], marks))


def seeded(words: np.ndarray, doc: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each seed, the hash of every window of a document and the index of its first word."""
    for seed in SEEDS:
        n = len(words) - len(seed) + 1
        if n <= 0:
            yield np.zeros(0, np.uint64), np.zeros(0, np.int64)
            continue
        total = np.zeros(n, np.uint64)
        for k, factor in zip([i for i, c in enumerate(seed) if c == "1"], constants(len(seed), 5), strict=False):
            total += words[k : k + n] * factor
        first = np.flatnonzero(doc[:n] == doc[len(seed) - 1 :])
        yield mix(total[first]), first


def _items(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[_Items]:
    rows = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / 5 / PASS_WORDS))
    for i in range(passes):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toPandas().astype({"text": "string"})
        yield _Items(pa.RecordBatch.from_pandas(part, pa.schema([("item_id", pa.int64()), ("text", pa.string())]), preserve_index=False))


def _hits(block: Block, items: _Items, least_words: int) -> list[tuple[int, int, int, int, int, int]]:
    """Verified hits: row, item, first word in the document and the item, length, equal words."""
    words = block.words()
    ends = np.searchsorted(words.doc, np.arange(len(block) + 1))
    places = []
    for (_, hashes, first, marks), (own, at) in zip(items.seeds, seeded(words.hash, words.doc), strict=True):
        near = np.flatnonzero(marks[own >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(hashes, own[near], "left"), np.searchsorted(hashes, own[near], "right")
        hit = np.repeat(np.arange(len(near)), high - low)
        inside = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        item_at = first[low[hit] + inside]
        item = np.searchsorted(items.bounds, item_at, side="right") - 1
        # The same item over the same place of a document is one case, however many seeds hit.
        places.append(np.stack([words.doc[at[near[hit]]], item, at[near[hit]] - item_at]))
    row, item, shift = np.unique(np.concatenate(places, axis=1), axis=1)
    start, end = items.bounds[item], items.bounds[item + 1]
    least = np.minimum(max(least_words, SHORTEST), end - start)
    low, high = np.maximum(start, ends[row] - shift), np.minimum(end, ends[row + 1] - shift)
    near = np.flatnonzero((end - start >= SHORTEST) & (5 * (high - low) >= 4 * least))
    near = near[5 * _equal_words(items.words, words.hash, low[near], high[near], shift[near]) >= 4 * least[near]]
    out = []
    for i in near.tolist():
        a, b, by, size = int(low[i]), int(high[i]), int(shift[i]), int(least[i])
        same = np.zeros(int(end[i] - start[i]), bool)
        same[a - start[i] : b - start[i]] = items.words[a:b] == words.hash[a + by : b + by]
        # The long enough stretch with the best balance, where a different word outweighs four equal ones.
        sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
        gains = sums[size:] - np.minimum.accumulate(sums)[: len(sums) - size]
        if gains.max() >= 0:
            stop = int(gains.argmax()) + size
            begin = stop - size - int(np.argmin(sums[: stop - size + 1][::-1]))
            equal = int(same[begin:stop].sum())
            begin, stop = max(begin + int(start[i]), a), min(stop + int(start[i]), b)
            out.append((int(row[i]), int(item[i]), begin + by - int(ends[row[i]]), begin - int(start[i]), stop - begin, equal))
    return out


def _equal_words(first: np.ndarray, second: np.ndarray, low: np.ndarray, high: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """For each range of ``first``, how many of its words ``second`` has ``shift`` places further on."""
    out = np.zeros(len(low), np.int64)
    sizes = high - low
    total = np.concatenate([[0], np.cumsum(sizes)])
    i = 0
    while i < len(low):
        j = max(i + 1, int(np.searchsorted(total, total[i] + _COMPARED_WORDS, side="right")) - 1)
        case = np.repeat(np.arange(i, j), sizes[i:j])
        at = np.arange(total[i], total[j]) - total[case] + low[case]
        out[i:j] = np.bincount(case[first[at] == second[at + shift[case]]] - i, minlength=j - i)
        i = j
    return out


def _finder(items: _Items, least_words: int) -> Mapper:
    names = ["doc_id", "item_id", "doc_start", "item_start", "length", "equal"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                hits = _hits(block, items, least_words)
                ids = block.rows.column("doc_id").to_pylist()
                columns = [[ids[h[0]] for h in hits], [items.ids[h[1]] for h in hits], *([h[k] for h in hits] for k in range(2, 6))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return find


def _dropper(items: _Items, least_words: int, text_col: str) -> Mapper:
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text_col):
                keep = np.ones(len(block), bool)
                keep[[h[0] for h in _hits(block, items, least_words)]] = False
                yield block.rows.filter(pa.array(keep))

    return drop
