from __future__ import annotations

import math

import numpy as np
import pytest

from feedpulse.llm import vector_codes

NAN, INF = float("nan"), float("inf")


def sample() -> list[tuple[int, list | None]]:
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 8))
    vectors: list = [(centres[rng.integers(40)] + rng.normal(size=8) * 0.05).astype(np.float32).tolist() for _ in range(600)]
    vectors[3:6] = [vectors[0]] * 3
    vectors += [None, [], [NAN] + [1.0] * 7, [INF] * 8, [None] + [1.0] * 7, [1.0] * 4]
    return list(enumerate(vectors))


def brute_nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def test_codes_equal_brute_force(spark):
    rows = sample()
    good = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    parts = np.split(np.array([v for _, v in good]), 2, axis=1)
    books = [p[:70].copy() for p in parts]
    for _ in range(3):
        for part, book in zip(parts, books):
            nearest, _ = brute_nearest(part, book)
            for k in set(nearest.tolist()):
                book[k] = part[nearest == k].sum(axis=0) // (nearest == k).sum()
    found = [brute_nearest(part, book) for part, book in zip(parts, books)]
    want = {i: (bytes([found[0][0][n], found[1][0][n]]), found[0][1][n] + found[1][1][n]) for n, (i, _) in enumerate(good)}

    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, code string").repartition(3)
    learned = vector_codes.learn(df, parts=2, entries=70, rounds=3, steps=64)
    assert learned.entries.tolist() == [b.tolist() for b in books]
    coded = vector_codes.encode(df, learned)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == want
    near = vector_codes.decode(coded, learned).first()
    assert near.approximation == [x / 64 for book, k in zip(books, near.code) for x in book[k].tolist()]


def test_masks_leave_few_entries_where_vectors_cluster():
    rng = np.random.default_rng(7)
    entries = rng.integers(-1000, 1000, size=(256, 8))
    vectors = entries[rng.integers(256, size=500)] + rng.integers(-20, 20, size=(500, 8))
    book = vector_codes.Codebook(entries)
    assert all((a == b).all() for a, b in zip(book.nearest(vectors), brute_nearest(vectors, entries)))
    masks = book.within(vectors, np.full(500, book.radius))
    assert np.unpackbits(masks.view(np.uint8), axis=1).sum(axis=1).mean() < 20


def test_empty_tables_and_wrong_lengths(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_codes.learn(empty) is None
    assert vector_codes.encode(empty, None).columns == ["vec_id", "embedding", "code", "error"]
    one = spark.createDataFrame([(None, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [r.error for r in vector_codes.encode(one, vector_codes.learn(one, parts=2)).collect()] == [0, 0]
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.learn(one, parts=3)
