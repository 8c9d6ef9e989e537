from __future__ import annotations

import random
import re

from feedpulse.llm.similar_texts import similar_texts


def brute_force(docs: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    def grams(text: str | None) -> set:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = {k: grams(t) for k, t in docs.items()}
    name = {k: k for k in docs}

    def root(k: int) -> int:
        while name[k] != k:
            k = name[k]
        return k

    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                name[y] = x
    return {k: (len(sets[k]), root(k)) for k in docs}


def sample(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "The", "of", "é", "x1", "cat", "dog,", "runs"]) + rng.choice("abcdefgh")
    texts: list[str | None] = [None, "", " \t\n", "one two", "One  TWO", "one two three", " ", "a b c d e"]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(20, 90))]
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n"]).join(copy))
            if rng.random() < 0.3:
                base = copy  # chains: the ends of a group need not be similar
    texts += texts[9:12]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_components_equal_brute_force(spark):
    for seed in (1, 2):
        docs = sample(seed)
        df = spark.createDataFrame([(k, t, "x") for k, t in docs.items()], "doc_id long, text string, component_id string")
        got = {r.doc.id: (r.n_shingles, r.component_id) for r in similar_texts(df.repartition(4)).collect()}
        assert got == brute_force(docs)


def test_repeated_rows_and_null_ids(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "q r s t u v"), (3, "q r s t u v"), (4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(str((r.doc.id, r.n_shingles, r.component_id)) for r in similar_texts(df).collect())
    assert got == ["(3, 2, None)", "(4, 0, 4)", "(7, 2, 7)", "(7, 2, 7)", "(None, 2, None)"]


def test_empty_table(spark):
    assert similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_heads_are_deleted_before_whole_sets_are_compared(spark, monkeypatch):
    from glob import glob

    from feedpulse.llm import similar_texts as module
    from feedpulse.session import work_root

    root = work_root(spark).removeprefix("file:")
    stored = lambda: {p for p in glob(f"{root}/feedpulse/similar_texts/*") if "head" in spark.read.parquet(p).columns}
    before, compare, seen = stored(), module._verified, []

    def verified(*args):
        seen.append(stored() - before)
        return compare(*args)

    monkeypatch.setattr(module, "_verified", verified)
    docs = spark.createDataFrame([(i, "a b c d e f g h i j") for i in range(3)], "doc_id long, text string")
    assert {r.component_id for r in similar_texts(docs).collect()} == {0}
    assert seen == [set(), set()]
