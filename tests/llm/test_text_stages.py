from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from feedpulse.llm import languages, packing, site_lines


def test_site_lines_equal_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        lines = [rng.choice(["menu", "Menu", "", "  ", "about us"]) for _ in range(rng.randrange(4))]
        lines += [f"text {rng.randrange(400)}" for _ in range(rng.randrange(6))]
        rows.append((i, rng.choice(["a", "a", "b", None]), "\n".join(lines), "x"))
    rows += [(900, "a", None, "x"), (901, "new", "menu\nmenu", "x"), rows[0], (None, "b", "", "x")]
    pages, seen = Counter(), defaultdict(Counter)
    for _, site, text, _ in rows:
        if text is not None:
            pages[site] += 1
            seen[site].update(set(text.split("\n")))
    want = []
    for i, site, text, _ in rows:
        lines = text.split("\n") if text is not None else []
        kept = [x for x in lines if not x.strip(" ") or seen[site][x] < max(5, 0.1 * pages[site])]
        want.append((i, site, "\n".join(kept) if text is not None else None, "x", len(lines) - len(kept)))
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, line string")
    got = site_lines.drop_site_lines(df)
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert sum(r[-1] for r in want) > 200
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_small_sites_lose_what_stands_on_all_pages(spark):
    rows = [("one", "menu\na"), *[("two", f"menu\n{x}") for x in "ab"], *[("four", f"menu\n{x}") for x in "aabc"]]
    got = site_lines.drop_site_lines(spark.createDataFrame(rows, "source string, text string")).collect()
    assert sorted((r.source, r.text) for r in got) == sorted((s, t if s == "one" else t[5:]) for s, t in rows)


def test_packing_holds_every_piece_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 200)
    rng = random.Random(5)
    texts = ["é" * int(rng.expovariate(1 / 40)) for _ in range(500)] + [None, "", "x" * 1000, "x" * 256]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1)], "doc_id long, text string, sequence int")
    rows = packing.pack(df, [64, 128, 256]).collect()
    pieces, used, where, size = defaultdict(list), Counter(), set(), {}
    for r in rows:
        pieces[r.doc.id].append((r.start, r.length))
        used[r.sequence] += r.length
        where.add((r.sequence, r.position))
        assert size.setdefault(r.sequence, r.capacity) == r.capacity
    assert len(where) == len(rows)
    for i, t in enumerate(texts):
        ends = sorted(pieces[i])
        assert [s for s, _ in ends] == [sum(n for _, n in ends[:k]) for k in range(len(ends))]
        assert sum(n for _, n in ends) == len(t or "")
    assert all(used[s] <= c and c == min(x for x in (64, 128, 256) if x >= used[s]) for s, c in size.items())
    assert sum(used.values()) / sum(size.values()) > 0.95
    assert packing.pack(df.limit(0), [64]).count() == 0


def test_best_fit_fills_gaps():
    sequence, _, capacity = packing.best_fit(np.array([90, 60, 40, 10, 0]), [50, 100])
    assert [set(np.flatnonzero(sequence == s)) - {4} for s in (0, 1)] == [{0, 3}, {1, 2}]
    assert set(capacity) == {100}


def total_length(sizes: list[int], opened: list[int], permitted: list[int]) -> int:
    """The length of all sequences after each shrinks to the shortest permitted one."""
    sizes = sorted(sizes, reverse=True)
    sequence, _, _ = packing.best_fit(np.array(sizes), opened)
    filled = Counter()
    for number, size in zip(sequence.tolist(), sizes):
        filled[number] += size
    return sum(min(x for x in permitted if x >= n) for n in filled.values())


def test_shorter_sequences_open_where_they_waste_less():
    rng = random.Random(9)
    sizes, lengths = [rng.randrange(3000, 9000) for _ in range(5000)], [10_000, 15_000, 18_000]
    joint, longest = (total_length(sizes, opened, lengths) for opened in (lengths, lengths[-1:]))
    assert joint < 1.01 * sum(sizes) < 1.03 * sum(sizes) < longest


def least_length(sizes: list[int], lengths: list[int]) -> int:
    """The shortest total over all ways to divide the pieces into sequences."""

    def divide(left: list[int], filled: list[int]) -> int:
        if not left:
            return sum(min(x for x in lengths if x >= n) for n in filled)
        ways = [[*filled[:i], n + left[0], *filled[i + 1 :]] for i, n in enumerate(filled) if n + left[0] <= lengths[-1]]
        return min(divide(left[1:], way) for way in [*ways, [*filled, left[0]]])

    return divide(sizes, [])


def test_packing_comes_close_to_the_best_division():
    rng, found, best = random.Random(10), 0, 0
    for _ in range(60):
        sizes, lengths = [rng.randrange(1, 18_000) for _ in range(7)], [6_000, 10_000, 18_000]
        own, least = total_length(sizes, lengths, lengths), least_length(sizes, lengths)
        assert least <= own <= 1.5 * least
        found, best = found + own, best + least
    assert found < 1.08 * best


def best_path(scores: np.ndarray) -> float:
    best = scores[0].copy()
    for row in scores[1:]:
        best = np.maximum(best, best.max() - languages.SWITCH) + row
    return best.max()


def test_paths_reach_the_best_score():
    rng = np.random.default_rng(6)
    sizes = np.array([3, 0, 40, 1, 40, 17])
    first = np.cumsum(sizes) - sizes
    scores = rng.normal(scale=9, size=(sizes.sum(), 3))
    path = languages._best_paths(scores, first, sizes)
    for f, n in zip(first, sizes):
        if n:
            own = path[f : f + n]
            value = scores[np.arange(f, f + n), own].sum() - languages.SWITCH * (own[1:] != own[:-1]).sum()
            assert abs(value - best_path(scores[f : f + n])) < 1e-9


def test_single_languages_are_best_paths():
    rng = np.random.default_rng(8)
    sizes = np.array([30, 0, 25, 60, 1, 40])
    first, text = np.cumsum(sizes) - sizes, np.repeat(np.arange(6), sizes)
    scores = rng.normal(scale=4, size=(sizes.sum(), 3)) + np.array([5, 0, 0])
    scores[text == 3] = rng.normal(scale=12, size=(60, 3))
    path, mixed = languages._single_languages(scores, text, first, sizes)
    assert 3 in mixed and len(mixed) < 5
    for i in set(range(6)) - set(mixed.tolist()) - {1}:
        own = np.flatnonzero(text == i)
        assert abs(scores[own, path[own]].sum() - best_path(scores[own])) < 1e-9


def test_languages_and_spans(spark):
    rng = random.Random(7)
    vocabulary = {"en": "the of and with this that from have".split(), "de": "der und die nicht eine für auch über".split(), "ru": "это что как они быть все так его".split()}
    prose = lambda lang, n: " ".join(rng.choices(vocabulary[lang], k=n))
    rows = [(i, prose(lang, 30), lang) for i, lang in enumerate(["en", "de", "ru"] * 20)]
    model = languages.learn(spark.createDataFrame([*rows, (None, None, "en"), (None, "x", None)], "doc_id long, text string, lang string"))
    english, german = prose("en", 40), prose("de", 40)
    odd = [(None, None), (1, ""), (2, " 12 !"), (3, f"{english} {german}"), (4, "ЭТО " * 3), (5, "漢字"), (6, prose("de", 9))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in odd], "doc_id long, text string, language int")
    got = {r.doc_id: r for r in languages.label(docs, model).collect()}
    assert [got[i].language for i in (None, 1, 2, 4, 6)] == ["und", "und", "und", "ru", "de"]
    assert got[5].language in vocabulary and got[2].language_spans == [] and got[6].language_share == 1
    cut = len(english.encode())
    assert [tuple(s) for s in got[3].language_spans] == [(0, cut, "en"), (cut + 1, len(f"{english} {german}".encode()), "de")]
    assert languages.label(docs, languages.learn(docs.limit(0).withColumn("lang", F.lit("x")))).where("language = 'und'").count() == len(odd)
