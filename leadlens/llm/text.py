"""Hashing of words, lines and sentences over whole Arrow batches of text.

Texts of a batch lie one after another in a single byte buffer, so NumPy can cut and
hash all of them at once instead of looping over documents. Hashes are 64 bits wide
and depend on the bytes alone: they are equal in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; only a single longer document exceeds it.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a one-to-one mapping)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers for a seed."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


_BYTE = constants(256, 1)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    base = 0xD1342543DE82EF95
    inverse = pow(base, -1, 1 << 64)

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            k = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, k, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.inverse, k, 1 << 64))])
        return self.up, self.down


_POWERS = _Powers()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each byte span of ``data``; spans ascend and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, side="right")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = _POWERS.to(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE[data[low:high]] * up[: high - low], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(_BASE))


class Spans(NamedTuple):
    """Pieces of the texts of a block: index of the document, byte range, hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class Block:
    """Some consecutive rows of a batch with the bytes of their texts (null: empty)."""

    def __init__(self, rows: pa.RecordBatch, texts: pa.Array) -> None:
        self.rows = rows
        self.bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        low, high = int(self.bounds[0]), int(self.bounds[-1])
        self.data = np.frombuffer(raw, np.uint8)[low:high] if raw is not None and high > low else np.zeros(0, np.uint8)
        self.bounds = self.bounds - low

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def cut(self, inside: np.ndarray, lower: bool = False) -> Spans:
        """The longest runs of bytes marked in ``inside``, none across two documents."""
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        edges = self.bounds[:-1][np.diff(self.bounds) > 0]
        before[edges] = False
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:]
        after[edges[1:] - 1] = False
        start = np.flatnonzero(inside & ~before)
        end = np.flatnonzero(inside & ~after) + 1
        doc = np.searchsorted(self.bounds, start, side="right") - 1
        return Spans(doc, start, end, span_hashes(_LOWER[self.data] if lower else self.data, start, end))

    def words(self, lower: bool = True) -> Spans:
        """Runs without white space (space, tab, line and page breaks), A-Z lower-cased unless told otherwise."""
        return self.cut(~_BLANK[self.data], lower)


def blocks(batch: pa.RecordBatch, column: str) -> Iterator[Block]:
    """Cut a batch into blocks of about ``BLOCK_BYTES`` of text."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + BLOCK_BYTES, side="right")) - 1)
        j = min(j, len(texts))
        yield Block(batch.slice(i, j - i), texts.slice(i, j - i))
        i = j


def runs(words: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive words of a document, and the index of its first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(constants(size, 2)):
        total += words.hash[k : k + n] * factor
    first = np.flatnonzero(words.doc[:n] == words.doc[size - 1 :])
    return mix(total[first]), first


def shingle_sets(block: Block, size: int) -> list[np.ndarray]:
    """For each document its distinct runs of ``size`` words, sorted.

    A document with fewer words has its whole word sequence as the one run; one without
    words has none.
    """
    words = block.words()
    hashes, first = runs(words, size)
    ends = np.searchsorted(words.doc[first], np.arange(len(block) + 1))
    counts = np.bincount(words.doc, minlength=len(block))
    at = np.concatenate([[0], np.cumsum(counts)])
    out = []
    for i in range(len(block)):
        if 0 < counts[i] < size:
            own = words.hash[at[i] : at[i + 1]] * constants(int(counts[i]), 3)
            out.append(mix(own.sum(dtype=np.uint64, keepdims=True) + np.uint64(counts[i])))
        else:
            out.append(np.unique(hashes[ends[i] : ends[i + 1]]))
    return out


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal values of a sorted array begin, with its length at the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each range of word hashes; ranges may overlap."""
    up, down = _POWERS.to(len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * np.uint64(_BASE))
