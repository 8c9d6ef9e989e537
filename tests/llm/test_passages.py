from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedpulse.llm import passages


def brute_force(texts: list[str | None], width: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - width + 1):
            if seen[d[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        edges = [i for i in range(len(d) + 1) if (i and gone[i - 1]) != (i < len(d) and gone[i])]
        out.append((bytes(b for b, g in zip(d, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def sample_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice("ab cdé") for _ in range(n))
    shared = [prose(n) for n in (99, 100, 101, 180, 420)]
    texts = [prose(rng.randrange(30)).join(rng.sample(shared, rng.randrange(4))) + prose(rng.randrange(200)) for _ in range(60)]
    near = prose(600)
    texts += [near[:i] + "X" + near[i + 1 :] for i in (5, 100, 250, 251, 500)] + [near, near]
    return [*texts, None, "", "a" * 350, "a" * 99, "ab" * 80, shared[4] + shared[4]]


@pytest.mark.parametrize("shard", [passages.SHARD, 2])
def test_removed_runs_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(passages, "SHARD", shard)
    texts = sample_texts(shard)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = passages.drop_repeated_passages(docs.repartition(5), width=100).collect()
    got = {r.doc_id: (bytes(r.kept), [tuple(x) for x in r.removed]) for r in rows}
    assert got == dict(enumerate(brute_force(texts, 100)))


def test_equal_rows_and_null_ids(spark):
    text = "".join(random.Random(1).choices("abcdef ", k=300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "short")], "doc_id long, text string")
    rows = passages.drop_repeated_passages(docs, width=100).select(F.size("removed").alias("n")).collect()
    assert [r.n for r in rows] == [0, 0, 0]
    other = docs.unionByName(spark.createDataFrame([(None, text)], docs.schema))
    rows = passages.drop_repeated_passages(other, width=100).where(F.size("removed") > 0).collect()
    assert [(r.kept, r.removed[0].stop) for r in rows] == [(b"", 300)] * 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.drop_repeated_passages(docs).columns == ["doc_id", "text", "removed", "kept"]
    assert passages.drop_repeated_passages(docs).count() == 0
