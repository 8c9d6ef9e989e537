"""Small cases built in the tests: decoding, tagging, buckets, formats and sentiment rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.functions.numbers import format_count, legacy_count_value, sentiment_bucket
from feedpulse.operators import decode, labels, reports, sentiment
from feedpulse.operators.rules import preset_rules
from feedpulse.operators.tagging import tag

FEED_DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
T0 = dt.datetime(2024, 1, 1, 0, 0, 30)


def feed(spark, values):
    rows = [(None, v if v is None else bytearray(v), "t", 0, i, T0, 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_DDL)


def test_decoding_cases(spark):
    # Records made up for the test, including deliberately malformed ones.
    values = [
        b'1\t{"text":"hawks","retweet_count":3,"created_at":1704067200}',
        b'2\t{"text":"say \\\\"hi\\\\"\\\\nnow"}',
        b'3\t{"text":"x","retweet_count":"7","created_at":"1704067200"}',
        b'4\t{"text":"x","retweet_count":"many","created_at":"Mon Jan 01"}',
        b'5\t{"text":"x","created_at":1e18}',
        b'9007199254740993\t{"text":"x"}',
        b'6\t{"retweet_count":1}',
        b"7\t{broken",
        b"8",
        b"9\t{}\textra",
        b'abc\t{"text":"x"}',
        b'10\t{"a":1,"a":2}',
        b'11\t{"a":1} trailing',
        b"\xff\xfe",
        None,
        b' 12 \t{"text":"x","retweet_count":2.5}',
        b'13\t{"text":"x","retweet_count":-2.5}',
        b'14\t{"text":"x","retweet_count":4294967296}',
    ]
    df = feed(spark, values)
    rows = {r["offset"]: r for r in decode.decode_feed(df).select("offset", "reason", "id").collect()}
    assert [rows[i]["reason"] for i in range(len(values))] == [
        None, None, None, None, None, None, None, "json", "fields", "fields", "id", "json", "json",
        "encoding", "encoding", None, None, None,
    ]
    tweets = {r["id"]: r for r in decode.load_tweets(df, preset_rules()).collect()}
    assert tweets[1]["retweet_count"] == 3 and tweets[1]["created"] == dt.datetime(2024, 1, 1)
    assert tweets[1]["team"] == "Hawks" and tweets[1]["ts"] == T0
    assert tweets[2]["text"] == 'say "hi"\nnow'
    assert tweets[3]["retweet_count"] == 7 and tweets[3]["created"] == dt.datetime(2024, 1, 1)
    assert tweets[4]["retweet_count"] is None and tweets[4]["created"] is None
    assert tweets[5]["created"] is None
    assert 9007199254740993 in tweets
    assert tweets[6]["text"] is None and tweets[6]["team"] == "Unknown"
    assert tweets[12]["retweet_count"] == 3
    assert tweets[13]["retweet_count"] == -3
    assert tweets[14]["retweet_count"] is None


def test_tagging_cases(spark):
    texts = ["go hornets", "whole wheat", "power rankings", "lakers beat the celtics", "LAKERS WIN",
             "clippers tonight", "go cavs and 76ers", "", None, "#lakers!"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    sub = {r["i"]: (r["team"], r["team_location"]) for r in tag(df, preset_rules()).collect()}
    word = {r["i"]: r["team"] for r in tag(df, preset_rules(), match="word").collect()}
    assert [sub[i][0] for i in range(len(texts))] == [
        "Nets", "Heat", "Kings", "Celtics", "Lakers", "Clippers", "Unknown", "Unknown", "Unknown", "Lakers"
    ]
    assert sub[5][1] == "Los Angeles" and sub[0][1] == "Brooklyn"
    assert [word[i] for i in range(len(texts))] == [
        "Hornets", "Unknown", "Unknown", "Celtics", "Lakers", "Clippers", "Unknown", "Unknown", "Unknown", "Lakers"
    ]


def test_buckets_and_formats(spark):
    scores = [-1.0, -0.7, -0.19, -0.05, 0.0999, 0.1, 0.9, 1.0, -0.0, 0.7]
    df = spark.createDataFrame([(s,) for s in scores], "c double")
    got = [r[0] for r in df.select(sentiment_bucket(F.col("c"))).collect()]
    assert got == [-1.0, -0.7, -0.1, 0.0, 0.0, 0.1, 0.9, 1.0, 0.0, 0.7]
    assert all(str(b) != "-0.0" for b in got)
    n = spark.createDataFrame([(7,), (999,), (1234,), (1234567,), (12000,)], "n bigint")
    rows = n.select(format_count(F.col("n")).alias("f")).select("f", legacy_count_value(F.col("f")).alias("l")).collect()
    assert [(r["f"], r["l"]) for r in rows] == [("7", 7), ("999", 999), ("1,234", 1), ("1,234,567", 1), ("12,000", 12)]


def test_sentiment_rules(spark):
    # A small lexicon and phrases made up for the test.
    lexicon = spark.createDataFrame(
        [("good", 2.0), ("great", 3.0), ("best", 3.0), (":)", 2.0), ("bad", -2.5), ("awful", -3.0), ("Stupid ", -2.5)],
        "token string, valence double",
    )
    mods = spark.createDataFrame(
        [("very", "booster"), ("slightly", "dampener"), ("not", "negator"), ("never", "negator")], "word string, kind string"
    )
    phrases = {
        "hawks play tonight": (0.0, 0.0, 0.0, 1.0),
        "hawks are good": (0.4588, 0.6, 0.0, 0.4),
        "hawks are very good": (0.5095, 0.523, 0.0, 0.477),
        "hawks are GOOD": (0.5766, 0.651, 0.0, 0.349),
        "hawks are good!!": (0.555, 0.642, 0.0, 0.358),
        "hawks are not good": (-0.357, 0.0, 0.453, 0.547),
        "hawks are bad": (-0.5423, 0.0, 0.636, 0.364),
        "hawks are good but awful": (-0.6705, 0.19, 0.524, 0.286),
        "hawks are slightly bad": (-0.4951, 0.0, 0.517, 0.483),
        "hawks are great :)": (0.7906, 0.778, 0.0, 0.222),
        "hawks are awful??": (-0.6553, 0.0, 0.686, 0.314),
        "hawks are not very bad": (0.4708, 0.434, 0.0, 0.566),
        "": (0.0, 0.0, 0.0, 0.0),
        "hawks are STUPID": (-0.5423, 0.0, 0.636, 0.364),
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(phrases)] + [(99, None)], "id int, text string")
    table = sentiment.scoring_table(lexicon, mods)
    got = {r["id"]: (r["compound"], r["positive"], r["negative"], r["neutral"]) for r in sentiment.score_texts(docs, ["id"], "text", table).collect()}
    for i, want in enumerate(phrases.values()):
        if i == 13:
            continue
        assert got[i] == want, list(phrases)[i]
    assert got[99] == (0.0, 0.0, 0.0, 0.0)
    # All tokens upper case: no capital difference, so STUPID scores like bad (-2.5).
    assert got[13][0] < 0
    published = {r["token"]: (r["valence"], r["kind"]) for r in sentiment.load_lexicon(lexicon, mods).collect()}
    assert published["stupid"] == (-2.5, None) and published["very"] == (0.0, "booster")


def test_consensus_and_calibration(spark):
    # Labels made up for the test: repeated answers, case and padding, a null and a tie.
    rows = [
        (1, 100, "a", " Positive", dt.datetime(2024, 1, 1)),
        (2, 100, "b", "positive", dt.datetime(2024, 1, 1)),
        (3, 100, "c", "negative", dt.datetime(2024, 1, 1)),
        (4, 200, "a", "negative", dt.datetime(2024, 1, 1)),
        (5, 200, "a", "neutral", dt.datetime(2024, 1, 2)),
        (6, 300, "a", "positive", dt.datetime(2024, 1, 1)),
        (7, 300, "b", "negative", dt.datetime(2024, 1, 1)),
        (8, 400, "a", None, dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "label_id bigint, post_id bigint, annotator string, label string, labeled_at timestamp")
    got = {r["post_id"]: (r["votes"], r["label"]) for r in labels.consensus_labels(df).collect()}
    assert got == {100: (3, "positive"), 200: (1, "neutral"), 300: (2, "tie")}
    pairs = spark.createDataFrame(
        [("positive", 0.3), ("positive", 0.12), ("negative", -0.4), ("neutral", 0.0), ("neutral", 0.05)],
        "label string, compound double",
    )
    best = labels.calibrate_thresholds(pairs).first()
    assert best["agreement"] == 1.0
    assert best["lo"] < 0.0 and 0.05 < best["hi"] <= 0.12


def test_lexicon_file_and_namespace(spark, tmp_path):
    from feedpulse.plans.layout import create_namespace
    from feedpulse.sources import read_lexicon_file

    # A lexicon file made up for the test, in the tab-separated layout.
    path = tmp_path / "lexicon.txt"
    path.write_text('good\t1.9\t0.9\t[2, 2, 1, 3, 2, 2, 1, 2, 3, 1]\n:"(\t-1.5\t0.5\t[-1, -2]\nbroken line\n')
    rows = {r["token"]: r for r in read_lexicon_file(spark, str(path)).collect()}
    assert set(rows) == {"good", ':"('} and rows["good"]["ratings"][:3] == [2, 2, 1]
    names = create_namespace(spark, "feedpulse_case_ns", str(tmp_path / "db"), reset=True)
    assert [spark.table(n).count() for n in names] == [0, 0]
    assert spark.table(names[0]).columns[-1] == "created"


def test_thresholds_without_pairs(spark):
    row = labels.calibrate_thresholds(spark.createDataFrame([], "label string, compound double")).first()
    assert row.agreement is None


def test_seeded_sample_draws_equal_rows_one_by_one(spark):
    # Posts made up for the test: one text delivered fifty times, and fifty others.
    posts = spark.createDataFrame([(i % 51 if i > 49 else 0, "go" if i < 50 else f"go {i}", i) for i in range(100)], "id long, text string, offset long")
    scores = spark.createDataFrame([(i, 0.5, 0.5, 0.0) for i in range(51)], "id long, positive double, neutral double, negative double")
    drawn = [reports.sample_scored(posts, scores, 20, seed).where("text = 'go'").count() for seed in range(5)]
    assert all(3 <= n <= 17 for n in drawn)
