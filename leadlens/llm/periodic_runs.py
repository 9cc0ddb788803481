"""Stretches of text that repeat themselves over and over, and texts without the repeats.

A run is a stretch of words in which words one period apart are identical. Segments of a text
are split at words that occur too rarely in their segment to be part of a run, again and again
until nothing changes, which leaves next to nothing of ordinary prose. What survives is scanned
for every lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.text import Spans, blocks, group_bounds, mix, runs

#: A run has at least so many words, and at least two periods.
LEAST_WORDS = 12
#: An occurrence of a word counts with the words around it: phrases of this length. In a run of
#: LEAST_WORDS words and two periods, every word lies in such a phrase that comes again.
PHRASE = 6
#: Segments that still change after so many rounds are scanned as they are.
ROUNDS = 64
#: Pairs of places that are compared at once.
PAIRS = 1 << 20


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every run of each text, and drop what a run says again.

    Words are separated by blanks and compared exactly. Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``runs`` (``start`` and ``length`` in words, ``period``; by start,
    then period) and ``text``, the words outside all repeats joined by one space: of each run only
    its first period stays. Runs are as long as their period allows and have their smallest period;
    they may overlap. A null or blank text has no words, no runs and an empty result text. Rows with
    null ids and repeated rows are treated like others; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_collapse, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch, "text"):
            words = block.words(lower=False)
            first = np.searchsorted(words.doc, np.arange(len(block) + 1))
            start, length, period = find_runs(words)
            again = np.zeros(len(words.doc) + 1, np.int64)
            np.add.at(again, start + period, 1)
            np.add.at(again, start + length, -1)
            kept = np.cumsum(again[:-1]) == 0
            raw, texts = block.data.tobytes(), []
            for i, (low, high) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True)):
                own = kept[first[i] : first[i + 1]]
                found = raw[low:high].split()
                texts.append(b" ".join(found if own.all() else compress(found, own.tolist())).decode())
            ends = np.searchsorted(start, first).astype(np.int32)
            structs = pa.StructArray.from_arrays([pa.array(start - first[words.doc[start]]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(ends), structs), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "runs", "text"],
            )


def find_runs(words: Spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in a sequence of words; none crosses documents."""
    found = [np.zeros((3, 0), np.int64)]
    for low, high in _segments(words):
        own = _scan(words.hash[low:high])
        own[0] += low
        found.append(own)
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def _segments(words: Spans) -> Iterator[tuple[int, int]]:
    """Ranges of words that hold all runs, split at words that are too rare in their range."""
    phrases = np.zeros(len(words.doc), np.uint64)
    hashes, first = runs(words, PHRASE)
    phrases[first] = hashes
    # The words in segments that may split further, and the number of each one's segment.
    at, segment = np.arange(len(words.doc)), words.doc
    for _ in range(ROUNDS):
        whole = np.flatnonzero(segment[: 1 - PHRASE] == segment[PHRASE - 1 :])
        _, name, count = np.unique(mix(phrases[at[whole]] + mix(segment[whole])), return_inverse=True, return_counts=True)
        again = whole[count[name] > 1]
        cover = np.zeros(len(at) + 1, np.int64)
        cover[again] += 1
        cover[again + PHRASE] -= 1
        stays = np.cumsum(cover[:-1]) > 0
        bounds = group_bounds(segment)[:-1]
        stable = np.logical_and.reduceat(stays, bounds) if len(at) else np.zeros(0, bool)
        ends = np.append(bounds[1:], len(at))
        yield from zip(at[bounds[stable]].tolist(), (at[ends[stable] - 1] + 1).tolist(), strict=True)
        left = stays & ~np.repeat(stable, ends - bounds)
        at, segment = at[left], segment[left]
        if not len(at):
            return
        cut = np.append(True, (np.diff(at) > 1) | (np.diff(segment) != 0))
        segment = np.cumsum(cut)
        long = np.bincount(segment)[segment] >= LEAST_WORDS
        at, segment = at[long], segment[long]
    bounds = group_bounds(segment)
    yield from ((int(at[a]), int(at[b - 1]) + 1) for a, b in zip(bounds[:-1], bounds[1:], strict=True))


def _scan(words: np.ndarray) -> np.ndarray:
    """Rows of starts, lengths and periods of the runs in one segment, by trying every lag.

    A run with period q covers two neighbouring multiples of q, so each lag is tried at its
    multiples only. From there the run reaches as far as the words on both sides agree, which
    names of ever longer phrases tell in a few steps. Work grows with n log² n.
    """
    n = len(words)
    names = [np.unique(words, return_inverse=True)[1]]
    while (size := 1 << len(names)) <= n:
        last = names[-1]
        names.append(np.unique(last[: n - size + 1] * np.int64(n + 1) + last[size // 2 : n - size // 2 + 1], return_inverse=True)[1])
    lags = np.arange(1, n // 2 + 1)
    places = np.cumsum((n - 1) // lags)
    found = [np.zeros((3, 0), np.int64)]
    low = 0
    while low < len(lags):
        high = max(low + 1, int(np.searchsorted(places, (places[low - 1] if low else 0) + PAIRS, side="right")))
        some = (n - 1) // lags[low:high]
        lag = np.repeat(lags[low:high], some)
        a = (np.arange(len(lag)) - np.repeat(np.cumsum(some) - some, some)) * lag
        same = names[0][a] == names[0][a + lag]
        a, lag = a[same], lag[same]
        ahead, back = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for level in range(len(names) - 1, -1, -1):
            step, name = 1 << level, names[level]
            x = a + ahead
            fits = np.flatnonzero(x + lag + step <= n)
            ahead[fits[name[x[fits]] == name[(x + lag)[fits]]]] += step
            x = a - back - step
            fits = np.flatnonzero(x >= 0)
            back[fits[name[x[fits]] == name[(x + lag)[fits]]]] += step
        length = ahead + back + lag
        full = length >= np.maximum(LEAST_WORDS, 2 * lag)
        found.append(np.stack([a - back, length, lag])[:, full])
        low = high
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort([period, length, start])
    start, length, period = start[order], length[order], period[order]
    # The same stretch also repeats at multiples of its period.
    first = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    return np.stack([start, length, period])[:, first]
