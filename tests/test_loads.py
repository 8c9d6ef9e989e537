"""The loads against the brute-force decoder, on the regular and the odd tables."""

from __future__ import annotations

import collections

from feedpulse.operators.decode import REJECT_COLUMNS, TWEET_COLUMNS
from feedpulse.operators.score_lines import REJECT_LINE_COLUMNS, SENTIMENT_COLUMNS
from feedpulse.plans import loads

import brute


def rows_of(df, columns):
    return collections.Counter(tuple(r[c] for c in columns) for r in df.collect())


def expected(rows, columns):
    return collections.Counter(tuple(r[c] for c in columns) for r in rows)


def test_load_tweets_matches_brute_force(spark, data_dir):
    df = loads.load_tweets(spark, data_dir)
    assert df.columns == TWEET_COLUMNS
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {
        "id": "bigint",
        "ts": "timestamp",
        "tweet": "string",
        "text": "string",
        "retweet_count": "int",
        "team_location": "string",
        "team": "string",
        "created": "timestamp_ntz",
    }
    got = rows_of(df, TWEET_COLUMNS)
    want = expected(brute.load_tweets(data_dir), TWEET_COLUMNS)
    assert got == want


def test_rejected_records_match_brute_force(spark, data_dir):
    df = loads.rejected_records(spark, data_dir)
    assert df.columns == REJECT_COLUMNS
    got = rows_of(df, REJECT_COLUMNS)
    want = expected(brute.rejected_records(data_dir), REJECT_COLUMNS)
    assert got == want
    assert set(r[3] for r in got) <= {"encoding", "fields", "id", "json"}


def test_tweets_and_rejects_cover_every_record_once(spark, data_dir):
    n_valid = loads.load_tweets(spark, data_dir).count()
    n_rejected = loads.rejected_records(spark, data_dir).count()
    assert n_valid + n_rejected == len(brute.distinct_records(data_dir))


def test_load_tweet_sentiment_matches_brute_force(spark, data_dir):
    good, bad = brute.score_lines(data_dir)
    df = loads.load_tweet_sentiment(spark, data_dir)
    assert df.columns == SENTIMENT_COLUMNS
    assert rows_of(df, SENTIMENT_COLUMNS) == expected(good, SENTIMENT_COLUMNS)
    rej = loads.rejected_score_lines(spark, data_dir)
    assert rej.columns == REJECT_LINE_COLUMNS
    assert rows_of(rej, REJECT_LINE_COLUMNS) == expected(bad, REJECT_LINE_COLUMNS)
