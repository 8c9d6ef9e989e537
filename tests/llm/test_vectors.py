from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import similar_vectors, top_k

NAN, INF = float("nan"), float("inf")


def sample(seed: int, width: int = 12, count: int = 400) -> list[tuple[int, list | None]]:
    rng = np.random.default_rng(seed)
    bases = rng.normal(size=(30, width))
    rows = [(bases[rng.integers(30)] * rng.uniform(0.5, 2) + rng.normal(size=width) * rng.choice([0, 0.1, 0.25])) for _ in range(count)]
    vectors: list[list | None] = [r.astype(np.float32).tolist() for r in rows]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * width, [NAN] + [1.0] * (width - 1), [INF] * width, [None] + [1.0] * (width - 1), [1.0, 0.0], [2.0, 0.0]]
    return list(enumerate(vectors))


def usable(v: list | None) -> bool:
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("block", [8192, 32])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    rows = sample(block)
    name = {i: i for i, _ in rows}
    links = dict.fromkeys(name, 0)
    good = [(i, np.array(v, dtype=np.float64)) for i, v in rows if usable(v) and any(v)]
    for a, x in good:
        for b, y in good:
            if a != b and len(x) == len(y) and x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.95:
                links[a] += 1
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {k: new if v == old else v for k, v in name.items()}
    df = spark.createDataFrame([(i, v, 5) for i, v in rows], "vec_id long, embedding array<float>, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.similar_vectors(df).collect()}
    assert got == {i: (links[i], name[i]) for i, _ in rows}
    assert sum(links.values()) > 1000


@pytest.mark.parametrize("block", [8192, 50])
def test_top_scores_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK", block)
    rows = [(i, [None if x is None or not math.isfinite(x) else float(math.floor(4 * x)) for x in v] if v else v) for i, v in sample(3, width=5)]
    want = []
    for a, x in rows:
        if a % 20 == 0 and usable(x):
            scores = [(-int(np.dot(x, y)), b) for b, y in rows if b != a and usable(y) and len(y) == len(x)]
            want += [(a, i + 1, b, -s) for i, (s, b) in enumerate(sorted(scores)[:10])]
    df = spark.createDataFrame(rows + [(None, [1.0] * 5)], "vec_id long, embedding array<double>")
    got = top_k.top_k(df, F.col("vec_id") % 20 == 0, k=10).collect()
    assert sorted(map(tuple, got)) == want


def test_pivots_rule_out_most_vectors(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet").orderBy("vec_id").collect()
    rows = np.array([np.floor(np.array(r.embedding, dtype=np.float64) * 1024) for r in table if usable(r.embedding)])
    basis = top_k._pivots(list(rows[::3]))[rows.shape[1]]
    inside, outside = top_k._parts(rows, basis)
    seen = 0
    for i in range(0, len(rows), 20):
        scores = rows @ rows[i]
        bound = inside @ inside[i] + outside * outside[i] + 0.5
        assert (scores <= bound).all()
        best, looked_at = top_k._search(rows, rows[i], bound, 10)
        assert best[:, 1].tolist() == np.lexsort((np.arange(len(rows)), -scores))[:10].tolist()
        seen += looked_at
    assert seen < 0.4 * len(rows) * len(rows[::20])


@pytest.mark.parametrize("rows", [np.zeros((3, 4)), np.ones((5, 4)), np.eye(4)[:1]])
def test_pivots_of_few_or_equal_vectors(rows):
    basis = top_k._pivots(list(rows))[4]
    assert basis.shape == (4, min(int(rows.any()), 1))


def test_empty_tables(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k.top_k(df, F.lit(True)).count() == 0
    assert similar_vectors.similar_vectors(df).count() == 0
