"""Periodic runs against a check of every stretch and period, on small invented texts."""

from __future__ import annotations

import random

from leadlens.llm import periodic_runs as operator
from leadlens.llm.periodic_runs import periodic_runs


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(12, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def invented(seed: int) -> list[str]:
    """Words of a small vocabulary with a few repeated stretches, some inside others."""
    pick = random.Random(seed)
    words = [pick.choice("abcdefgh"[: pick.randint(1, 8)]) for _ in range(pick.randint(0, 60))]
    for _ in range(pick.randint(0, 4)):
        at, period = pick.randint(0, len(words)), pick.randint(1, 15)
        part = [pick.choice("abcdeXYZ") for _ in range(period)]
        words[at:at] = (part * 6)[: pick.randint(period, 6 * period)]
    return words


def check(table, texts):
    rows = {r["doc_id"]: r for r in periodic_runs(table).collect()}
    for i, text in enumerate(texts):
        words = text.split()
        expected = brute_force(words)
        again = {k for s, n, p in expected for k in range(s + p, s + n)}
        assert [tuple(r) for r in rows[i]["runs"]] == expected, text
        assert rows[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in again)
        assert rows[i]["n_words"] == len(words)


def test_all_runs_are_found(spark, monkeypatch):
    texts = [" \n".join(invented(seed)) for seed in range(600)]
    # Words that come twice, but apart: each split makes the next word rare.
    texts.append(" ".join(f"p{k} p{k}b p{k}c p{k}d p{k}e p{k}f p{k - 1} p{k - 1}b p{k - 1}c p{k - 1}d p{k - 1}e p{k - 1}f" for k in range(2, 90)))
    texts.append("Again again " * 40)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(table, texts)
    monkeypatch.setattr(operator, "PAIRS", 7)
    monkeypatch.setattr(operator, "ROUNDS", 1)
    check(table, texts)


def test_long_and_odd_texts(spark):
    long = "one two three " * 100_000
    rows = [(None, None, "x"), (1, "", "x"), (2, " \t\n", None), (3, long, "x"), (3, long, "x"), (None, "ä " * 12, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((r["doc_id"] or 0, r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in periodic_runs(table).collect())
    assert got == [(0, 0, [], ""), (0, 12, [(0, 12, 1)], "ä"), (1, 0, [], ""), (2, 0, [], "")] + 2 * [(3, 300_000, [(0, 300_000, 3)], "one two three")]
    assert periodic_runs(table.limit(0)).count() == 0
