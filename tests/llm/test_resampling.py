"""Drawing documents like a target against the written rule in plain Python, on small invented texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from leadlens.llm import resampling
from leadlens.llm.resampling import resample_towards

SCHEMA = "doc_id long, text string, score string, bucket int"


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, percent):
    """One tuple per row: id, words, features, weight, score, rank."""
    found = [(i, *features(text)) for i, text, *_ in docs]
    own, wanted = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 10_000) / ((own[b] + 1) * (wanted.total() + 10_000))))
    rows = []
    for i, n, f in found:
        weight, score = sum(map(gain, f)), None
        if i is not None:
            noise = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        rows.append([i, n, len(f), weight, score, None])
    order = sorted((r for r in rows if r[1] >= 20 and r[0] is not None), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(order[: percent * len(order) // 100], 1):
        row[5] = rank
    return Counter(map(tuple, rows))


def test_draw_follows_the_rule(spark, monkeypatch):
    pick = random.Random(1)
    vocabulary = ["Über", "ÉTÉ", "x1", "THE", "a", "end.", "it's", "日本", "b--c", "\x00", "\x7f"] + [f"w{i}" for i in range(60)]
    texts = [pick.choice([" ", "\n", "  "]).join(pick.choices(vocabulary, k=pick.randint(0, 90))) for _ in range(300)]
    docs = [(i, text, "x", i) for i, text in enumerate(texts)]
    docs += [(None, texts[3], None, None), (400, None, None, None), (401, "", "x", 1), (5, texts[5], "x", 5), (5, texts[5], "x", 5)]
    target = [" ".join(pick.choices(vocabulary[:20], k=50)) for _ in range(20)] + [None]
    table = spark.createDataFrame(docs, SCHEMA)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    assert Counter(map(tuple, resample_towards(table, wanted, percent=30).collect())) == expected(docs, target, 30)
    # Long texts are cut into pieces between words.
    monkeypatch.setattr(resampling, "PIECE", 25)
    assert Counter(map(tuple, resample_towards(table, wanted, percent=100).collect())) == expected(docs, target, 100)
    assert Counter(map(tuple, resample_towards(table, wanted.limit(0)).collect())) == expected(docs, [], 5)
    assert resample_towards(table.limit(0), wanted).count() == 0
