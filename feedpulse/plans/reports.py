"""The report jobs over tweets joined to their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import reports
from feedpulse.operators.rules import keyword_columns
from feedpulse.plans.loads import (
    COUNT_COLUMNS,
    SCORE_COMPOUND_COLUMNS,
    SCORE_ID_COLUMNS,
    TEAM_COLUMNS,
    sentiment_frame,
    team_rules,
    tweets_frame,
)


def tweet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets rows joined to score rows on post id (k tweets rows x m scores = k*m rows)."""
    return reports.tweet_scores(tweets_frame(spark, data_dir), sentiment_frame(spark, data_dir))


def tweets_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows per team, Unknown included, the count formatted as '1,234'."""
    tweets = tweets_frame(spark, data_dir, columns=TEAM_COLUMNS)
    return reports.tweets_per_team(tweets, sentiment_frame(spark, data_dir, columns=SCORE_ID_COLUMNS))


def tweets_per_sentiment_per_team_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows per arrival minute, sentiment bucket and team, the count formatted."""
    tweets = tweets_frame(spark, data_dir, columns=COUNT_COLUMNS)
    return reports.sentiment_timeseries(tweets, sentiment_frame(spark, data_dir, columns=SCORE_COMPOUND_COLUMNS))


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment bucket by team cross-tab, one ``<keyword>_tweets`` column per team rule."""
    rules = team_rules(spark, data_dir)
    tweets = tweets_frame(spark, data_dir, columns=TEAM_COLUMNS, rules=rules)
    scores = sentiment_frame(spark, data_dir, columns=SCORE_COMPOUND_COLUMNS)
    return reports.sentiment_histogram(tweets, scores, keyword_columns(rules))


def sentiment_histogram_legacy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment histogram as an engine that sums formatted counts would report it."""
    rules = team_rules(spark, data_dir)
    tweets = tweets_frame(spark, data_dir, columns=COUNT_COLUMNS, rules=rules)
    scores = sentiment_frame(spark, data_dir, columns=SCORE_COMPOUND_COLUMNS)
    return reports.sentiment_histogram_legacy_counts(tweets, scores, keyword_columns(rules))


def timeseries_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival minute by team cross-tab of joined rows."""
    rules = team_rules(spark, data_dir)
    tweets = tweets_frame(spark, data_dir, columns=COUNT_COLUMNS, rules=rules)
    scores = sentiment_frame(spark, data_dir, columns=SCORE_ID_COLUMNS)
    return reports.timeseries_histogram(tweets, scores, keyword_columns(rules))


def timeseries_histogram_by_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation minute by team cross-tab, so replays and late posts land in their own minute."""
    rules = team_rules(spark, data_dir)
    return reports.timeseries_histogram(
        tweets_frame(spark, data_dir, columns=["id", "created", "team"], rules=rules),
        sentiment_frame(spark, data_dir, columns=SCORE_ID_COLUMNS),
        keyword_columns(rules),
        time_col="created",
        bucket_name="created_bucket",
    )


def sample_scored_tweets(spark: SparkSession, data_dir: str, n: int = 10, seed: int | None = None) -> DataFrame:
    """Ten random joined posts: text without line feeds, then positive, neutral, negative."""
    tweets = tweets_frame(spark, data_dir, columns=["id", "text"], with_record_key=True)
    return reports.sample_scored(tweets, sentiment_frame(spark, data_dir), n, seed)
