from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from feedpulse.llm import importance

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_features(text: str | None) -> tuple[int, list[int]]:
    data = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())
    found = WORD.findall(data)
    return len(found), [zlib.crc32(f) % 50 for f in found + [a + b" " + b for a, b in zip(found, found[1:])]]


@pytest.mark.parametrize("chunk", [1 << 20, 40])
def test_draw_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(importance.text_chunks, "__defaults__", (chunk,))
    rng = random.Random(5)
    vocabulary = ["cat", "Dog", "é", "x1", "漢字", "the", "a" * 300]
    joined = lambda k: "".join(w + rng.choice([" ", ", ", "\n--"]) for w in rng.choices(vocabulary, k=k))
    texts = [joined(rng.randint(0, 12)) for _ in range(300)] + [None, "", " .,", "end", "ends"] + ["dog cat dog"] * 40
    target = ["the dog", "Dog dog", None, ""]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight string")
    corpus = importance.bucket_counts(docs, buckets=50)
    wanted = importance.bucket_counts(spark.createDataFrame([(t,) for t in target], "text string"), buckets=50)
    have, want = Counter(b for t in texts for b in brute_features(t)[1]), Counter(b for t in target for b in brute_features(t)[1])
    assert corpus.tolist() == [have[b] for b in range(50)] and wanted.tolist() == [want[b] for b in range(50)]
    gain = [
        math.floor(1000 * math.log((want[b] + 1) * (have.total() + 50) / ((have[b] + 1) * (want.total() + 50)))) for b in range(50)
    ]
    scored = []
    for i, text in enumerate(texts):
        n_words, found = brute_features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"3:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    best = sorted((s for s in scored if s[1] >= 3), key=lambda s: (-s[4], s[0]))
    rank = {s[0]: i + 1 for i, s in enumerate(best[: len(best) * 30 // 100])}
    weighed = importance.weigh(docs, importance.gains(corpus, wanted))
    got = importance.resample(weighed, percent=30, seed=3, least_words=3).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
    assert sorted(map(tuple, got.collect())) == [(*s, rank.get(s[0])) for s in scored]
    assert len(rank) > 50


def test_ties_repeated_rows_and_empty_tables(spark):
    rows = [(None, 30, 5, 0), (None, 30, 5, 0), (1, 30, 5, 0), (1, 30, 5, 0), (2, 1, 1, 0)]
    weighed = spark.createDataFrame(rows, "doc_id long, n_words long, n_features long, weight long")
    got = importance.resample(weighed, percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
    assert [r["rank"] for r in got if r.doc_id == 2] == [None]
    empty = spark.createDataFrame([], "doc_id long, text string")
    gains = importance.gains(importance.bucket_counts(empty), importance.bucket_counts(empty))
    assert set(gains.tolist()) == {0}
    assert importance.resample(importance.weigh(empty, gains), percent=25).count() == 0
