"""Quality of documents learned from heuristics instead of labels.

Simple labellers vote on each document or abstain. Expectation-maximisation estimates how
accurate each of them is from how they agree over all documents, which gives every
document a probability of being good. A linear model on hashed n-grams learns from these
and scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.features import BUCKETS, Mapper, batches_of, ngram_table, sampled, scores
from leadlens.llm.text import blocks

#: Documents on which the linear model is fitted, about.
SAMPLE_ROWS = 2000
#: Labellers: a measure of the text, above which value they vote for a bad document and up to
#: which for a good one (None: never). They overlap: each kind of junk is seen by two or more.
LABELLERS = {
    "symbols": (0.03, None),
    "bars": (0.02, None),
    "exclamations": (0.02, None),
    "capitals": (0.4, None),
    "repeated neighbours": (0.2, None),
    "repeated words": (0.3, None),
    "punctuation and symbols": (0.09, 0.04),
}
_SIZES = (1, 2, 3)
_CODES = np.arange(256, dtype=np.uint32)
_CODES[[0x20, *range(0x09, 0x0E)]] = 0


def _marked(symbols: str) -> np.ndarray:
    marks = np.zeros(256, bool)
    marks[[ord(c) for c in symbols]] = True
    return marks


_SYMBOLS, _CAPITALS, _LETTERS = _marked("#$%&*+<=>@\\^_`{}~"), _marked("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _marked("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_MARKS = ~(_LETTERS | _marked("0123456789")) & (np.arange(256) < 128) & (np.arange(256) > 32)


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every whole text from 0 (junk) to 1 (good prose); no labels are needed.

    Returns one row per row of ``docs``: ``doc_id``, ``votes`` (one of ``-``, ``0``, ``+`` per
    labeller), ``weak_label`` (probability from the votes), ``score`` (its mean with that of the
    linear model, which also sees what no labeller looks for) and ``kept`` (a score of 0.5 or
    more). Texts that are null or have no words get no votes,
    score 0 and are not kept. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    voted = texts.mapInArrow(_voter, "doc_id long, text string, votes string")
    # There are at most 3 ** labellers combinations of votes.
    patterns = {r["votes"]: r["count"] for r in voted.drop("text").groupBy("votes").count().collect()}
    labels = posteriors(patterns)
    rows = sampled(voted.where("votes != ''").withColumn("good", F.instr("votes", "-") == 0), "good", sample_rows)
    table, votes = ngram_table(rows.select("text", "votes"), _CODES, _SIZES, "votes")
    weights = _fit(table, np.array([labels[v] for v in votes]))
    return texts.mapInArrow(_scorer(weights, labels), "doc_id long, votes string, weak_label double, score double").withColumn("kept", F.col("score") >= 0.5)


def posteriors(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability of a good document for each combination of votes, given how often each occurs.

    Expectation-maximisation alternates between the labellers' accuracies and the
    probabilities; it starts from labellers that are right more often than not.
    """
    names = [p for p in patterns if p]
    if not names:
        return {}
    counts = np.array([patterns[p] for p in names], float)
    votes = np.array([["-0+".index(c) for c in p] for p in names])
    good, base = np.tile([0.02, 0.58, 0.4], (votes.shape[1], 1)), np.tile([0.4, 0.5, 0.1], (votes.shape[1], 1))
    share = 0.8
    columns = np.arange(votes.shape[1])
    for _ in range(rounds):
        up = np.log(share) + np.log(good[columns, votes]).sum(axis=1)
        down = np.log(1 - share) + np.log(base[columns, votes]).sum(axis=1)
        chance = 1 / (1 + np.exp(np.clip(down - up, -500, 500)))
        share = float(np.clip((chance * counts).sum() / counts.sum(), 0.01, 0.99))
        for k in columns:
            for value in range(3):
                good[k, value] = ((votes[:, k] == value) * chance * counts).sum() + 0.5
                base[k, value] = ((votes[:, k] == value) * (1 - chance) * counts).sum() + 0.5
            good[k] /= good[k].sum()
            base[k] /= base[k].sum()
    return {p: float(c) for p, c in zip(names, chance, strict=True)}


def _measures(block) -> tuple[np.ndarray, np.ndarray]:
    """The labellers' measures for each document, and its number of words."""
    words = block.words()
    counts = np.bincount(words.doc, minlength=len(block))
    size = np.maximum(np.diff(block.bounds), 1)
    sums = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[block.bounds])
    data = block.data
    again = np.zeros(len(words.hash), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
    order = np.lexsort((words.hash, words.doc))
    seen = np.zeros(len(order), bool)
    seen[1:] = (words.hash[order][1:] == words.hash[order][:-1]) & (words.doc[order][1:] == words.doc[order][:-1])
    per_word = lambda marks, docs: np.bincount(docs[marks], minlength=len(block)) / np.maximum(counts, 1)
    # Long texts repeat words anyway: what counts is beyond the share usual at their length.
    usual = 1 - np.minimum(1, 3 / np.maximum(counts, 1) ** 0.25)
    return np.stack(
        [
            sums(_SYMBOLS[data]) / size,
            sums(data == ord("|")) / size,
            sums(data == ord("!")) / size,
            sums(_CAPITALS[data]) / np.maximum(sums(_LETTERS[data]), 1),
            per_word(again, words.doc),
            per_word(seen, words.doc[order]) - usual,
            sums(_MARKS[data]) / (size + 100),
        ]
    ), counts


def _votes(block) -> list[str]:
    measures, counts = _measures(block)
    bounds = np.array([(bad, -np.inf if good is None else good) for bad, good in LABELLERS.values()])
    marks = np.where(measures > bounds[:, :1], "-", np.where(measures <= bounds[:, 1:], "+", "0"))
    return ["".join(v) if n else "" for v, n in zip(marks.T, counts, strict=True)]


def _voter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch, "text"):
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), block.rows.column("text"), pa.array(_votes(block), pa.string())], ["doc_id", "text", "votes"])


def _fit(table: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A logistic model by stochastic gradient descent; a row of weights per bucket, the last one 0."""
    weights = np.zeros((BUCKETS + 1, 1), np.float32)
    steps = list(batches_of(len(table), 64, 20))
    for i, rows in enumerate(steps):
        x = table[rows]
        error = 1 / (1 + np.exp(-x @ weights[:-1, 0])) - target[rows]
        weights[:-1, 0] -= 300 * (1 - i / len(steps)) * (x.T @ error / len(rows)).astype(np.float32)
    return weights


def _scorer(weights: np.ndarray, labels: dict[str, float]) -> Mapper:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                votes = _votes(block)
                mean, _ = scores(block, weights, _CODES, _SIZES)
                weak = np.array([labels.get(v, 0.0) for v in votes])
                chance = np.where([v != "" for v in votes], (weak + 1 / (1 + np.exp(-mean[:, 0]))) / 2, 0.0)
                yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(votes, pa.string()), pa.array(weak), pa.array(chance)], ["doc_id", "votes", "weak_label", "score"])

    return score
