from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedpulse.llm import pitman_yor


def tokens(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "</s>"]


def sample(seed: int, count: int) -> list[str | None]:
    """Texts in which each word narrows down the next."""
    rng = random.Random(seed)
    texts: list[str | None] = []
    for _ in range(count):
        words, last = [], 0
        for _ in range(rng.randrange(30)):
            last = (3 * last + rng.choice([1, 1, 1, 2, 5])) % 17 if rng.random() < 0.9 else rng.randrange(400)
            words.append(rng.choice(["W", "w"]) + str(last))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("frequent", [1 << 16, 5])
def test_counts_are_exact_and_the_model_beats_them(spark, monkeypatch, frequent):
    monkeypatch.setattr(pitman_yor, "FREQUENT", frequent)
    train, test = sample(1, 600) + [None, ""], sample(2, 200) + [None, "", "never seen words"]
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model = pitman_yor.learn(frame(train))
    counts = Counter(t for text in train for t in tokens(text))
    total, size = sum(counts.values()), len(counts)
    assert (model.tokens, model.vocabulary) == (total, size)
    rows = pitman_yor.score(frame(test), model).collect()
    assert len(rows) == len(test)
    for r in rows:
        own = tokens(test[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(own), sum(t in counts for t in own))
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + size + 1)) for t in own))
    assert sum(r.score for r in rows) > 0.8 * sum(r.base_score for r in rows)


def test_probabilities_sum_to_one(spark):
    train = spark.createDataFrame(list(enumerate(sample(3, 300))), "doc_id long, text string")
    model = pitman_yor.learn(train)
    words = {r.word: r for r in model.words.collect()}
    whole = sum(r.p for r in words.values()) + model.unseen
    assert whole == pytest.approx(1)
    more = Counter()
    for r in model.pairs.where("context != 0").collect():
        more[r.context] += 10**r.score - words[r.context].share * words[r.word].p
    assert len(more) == len(words) - 1  # every word but the end is a context
    for context, seen in more.items():
        assert 0 < words[context].share <= 1
        assert whole * words[context].share + seen == pytest.approx(1, abs=1e-5)


def test_every_word_is_a_context(spark):
    """Each of 200 equally frequent words tells which word follows it."""
    texts = [f"a{i} b{i}" for i in range(200)] * 5
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = pitman_yor.learn(frame(texts))
    right = pitman_yor.score(frame(texts[:200]), model).collect()
    wrong = pitman_yor.score(frame([f"a{i} b{(i + 1) % 200}" for i in range(200)]), model).collect()
    assert min(r.score for r in right) > max(r.score for r in wrong) + 1


def test_tables_lie_between_one_and_the_customers():
    customers = np.array([0, 1, 2, 50, 100_000])
    tables = pitman_yor._tables(customers, np.full(5, 2.0), 0.5, np.random.default_rng(1))
    assert (tables <= customers).all() and (tables[1:] >= 1).all() and tables[0] == 0


def test_nothing_to_learn(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = pitman_yor.learn(empty)
    some = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string")
    assert sorted(r.n_tokens for r in pitman_yor.score(some, model).collect()) == [1, 3]
    assert pitman_yor.score(empty, model).count() == 0


@pytest.mark.parametrize("frequent", [1 << 16, 5])
def test_texts_score_what_their_pairs_score(spark, monkeypatch, frequent):
    monkeypatch.setattr(pitman_yor, "FREQUENT", frequent)
    docs = spark.createDataFrame(list(enumerate(sample(4, 300))), "doc_id long, text string")
    model = pitman_yor.learn(docs)
    pairs = sum(r.n * r.score for r in model.pairs.collect())
    assert sum(r.score for r in pitman_yor.score(docs, model).collect()) == pytest.approx(pairs, rel=1e-6)
