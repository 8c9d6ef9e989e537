from __future__ import annotations

import pyarrow as pa

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows: list[tuple[int | None, str]]):
    return spark.createDataFrame([(i, t, "en", "site", len(t)) for i, t in rows], SCHEMA)


def words(name: str, count: int) -> str:
    return " ".join(f"{name}{i}" for i in range(count))


def test_different_texts_stay_when_ids_are_null_or_shared(spark):
    rows = [(None, words("a", 40)), (None, words("b", 40)), (7, words("c", 40)), (7, words("d", 40)), (8, words("d", 41))]
    kept = corpus_pipeline.keep_one_of_similar(spark, documents(spark, rows), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted((str(i), t) for i, t in rows[:4])


def test_rows_listed_more_than_once_stay_once(spark):
    rows = [(1, words("a", 40)), (1, words("a", 40)), (None, words("b", 40)), (None, words("b", 40)), (2, "")]
    kept = corpus_pipeline.keep_one_of_similar(spark, documents(spark, rows), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == [("1", rows[0][1]), ("2", ""), ("None", rows[2][1])]


def test_passages_of_over_50_words_go_however_short(spark):
    letters = lambda first, count: " ".join(chr(first + i) for i in range(count))
    long, short = letters(0x4E00, 51), letters(0x5E00, 50)
    tiny = " ".join("abcdefghijklmnopqrstuvwxyz"[i * i % 26] for i in range(51))
    rows = [(i, f"{words(f'p{i}', 9)}x {text} y{words(f'q{i}', 9)}") for i, text in enumerate([long, long, short, short, tiny, tiny])]
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, documents(spark, rows), "").collect()}
    assert [text in left[i] for i, text in enumerate([long, long, short, short, tiny, tiny])] == [False, False, True, True, False, False]
    assert all(left[i] == rows[i][1] for i in (2, 3))


def test_long_texts_reach_python_a_few_at_a_time(spark):
    session = spark.newSession()
    docs = session.range(24, numPartitions=1).selectExpr("id AS doc_id", "repeat('word ', 200000) AS text", "'en' AS lang", "'site' AS source", "1000000L AS n_chars")
    corpus_pipeline.keep_known_languages(session, docs, "")
    size = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches)
    sizes = docs.select("text").mapInArrow(size, "size long").collect()
    assert max(r["size"] for r in sizes) < 8_000_000
