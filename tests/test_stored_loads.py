"""Loads that store their tables: both parts of a load can be read back, and readers of a stream's
table see complete micro-batches only."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import functions as F

from feedpulse.operators import analytics, decode
from feedpulse.operators.rules import preset_rules
from feedpulse.plans import layout, loads
from feedpulse.streaming import storage


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_batch_loads_store_rows_and_quarantine(spark, data_dir, tmp_path):
    for load, rejected, name in (
        (loads.load_tweets, loads.rejected_records, "tweets"),
        (loads.load_tweet_sentiment, loads.rejected_score_lines, "sentiment"),
    ):
        path = str(tmp_path / name)
        returned = load(spark, data_dir, path)
        table = spark.read.parquet(path)
        assert rows(table.where("reason IS NULL").select(returned.columns)) == rows(returned)
        want = rejected(spark, data_dir)
        assert rows(table.where("reason IS NOT NULL").select(want.columns)) == rows(want)
        count = returned.count()
        assert load(spark, data_dir, path).count() == 2 * count  # a second load appends


def test_views_show_complete_micro_batches_only(spark, tmp_path):
    tweets, scores = str(tmp_path / "tweets"), str(tmp_path / "scores")
    # Rows made up for the test.
    post = spark.createDataFrame(
        [(1, dt.datetime(2026, 4, 18, 12, 0), "{}", "go", 0, "Los Angeles", "Lakers")],
        "id bigint, ts timestamp, tweet string, text string, retweet_count int, team_location string, team string",
    )
    score = spark.createDataFrame([(1, 0.5, 0.5, 0.0, 0.5)], "id bigint, compound double, positive double, negative double, neutral double")
    storage.write_microbatch(post, tweets, 0)
    storage.write_microbatch(score, scores, 0)
    layout.register_report_views(spark, storage.complete_rows(tweets), storage.complete_rows(scores), preset_rules())
    assert spark.table("tweet_scores").count() == 1
    post.write.parquet(f"{tweets}/microbatch=1")  # as a load leaves it that stops before the end
    assert spark.table("tweet_scores").count() == 1
    assert storage.read_appended(spark, tweets, post.schema).count() == 1
    storage.write_microbatch(post, tweets, 1)
    assert spark.table("tweet_scores").count() == 2
    assert storage.read_appended(spark, tweets, post.schema).count() == 2


def test_author_is_an_integer(spark):
    # Payloads made up for the test.
    users = ['{"id":123}', '{"id":123.0}', '{"id":"123"}', '{"id":9007199254740993}', "{}", '{"id":99999999999999999999}']
    docs = spark.createDataFrame([(i, f'[{{"user":{u}}}]') for i, u in enumerate(users)], "i int, j string")
    got = docs.select("i", analytics.author_id(F.parse_json("j")).alias("a")).orderBy("i").collect()
    assert [r.a for r in got] == [123, None, None, 9007199254740993, None, None]


def test_sums_by_language_keep_fine_scores(spark):
    tweets = spark.createDataFrame([(1, "en"), (1, "en"), (2, "en")], "id bigint, lang string")
    scores = spark.createDataFrame([(1, 0.00000012), (2, 0.00000001)], "id bigint, compound double")
    row = analytics.sentiment_by_language(tweets, scores).first()
    assert (row.tweet_count, row.compound_sum) == (3, 0.00000025)


def test_all_rows_hold_each_record_once(spark, odd):
    records = spark.read.parquet(f"{odd}/feed_records.parquet")
    every = decode.all_rows(records, preset_rules())
    assert every.count() == records.select(decode.RECORD_KEY).distinct().count()
