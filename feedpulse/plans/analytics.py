"""Operational, audience and replace-on-key reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.parsing import json_string
from feedpulse.operators import analytics, history, latest, reports
from feedpulse.operators.decode import TWEET_COLUMNS, doc_path
from feedpulse.operators.rules import Rule, keyword_columns
from feedpulse.operators.score_lines import SENTIMENT_COLUMNS
from feedpulse.plans.loads import (
    COUNT_COLUMNS,
    SCORE_COMPOUND_COLUMNS,
    SCORE_ID_COLUMNS,
    SCORE_LINE_CHECKS_SQL,
    sentiment_frame,
    team_rules,
    tweets_frame,
)
from feedpulse.sources import read_feed

# Order that decides which delivery of a post is the newest (or the first).
DELIVERY_ORDER = ["timestamp", "partition", "offset"]
# Order that decides which score line of a post is the newest.
SCORE_ORDER = ["loaded_at", "batch_id", "line_no"]


def latest_tweets(
    spark: SparkSession, data_dir: str, columns: list[str] = TWEET_COLUMNS, rules: list[Rule] | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One tweets row per post id: the newest delivery (record timestamp, then partition, offset).
    ``extra`` is as for ``tweets_frame``.

    Copies of a record are identical, so the per-id pick also removes them; no separate
    shuffle for copies is needed.
    """
    tweets = tweets_frame(
        spark,
        data_dir,
        columns=[*columns, "timestamp"],
        with_record_key=True,
        distinct=False,
        rules=rules,
        extra=extra,
    )
    return latest.pick_per_key(tweets, "id", DELIVERY_ORDER, newest=True, columns=columns)


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score row per post id: the line loaded last (then larger batch_id, line_no)."""
    rows = sentiment_frame(spark, data_dir, keep=("loaded_at",))
    return latest.pick_per_key(rows, "id", SCORE_ORDER, newest=True, columns=SENTIMENT_COLUMNS)


def latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweets table reduced to the newest delivery of each post (replace-on-key)."""
    return latest_tweets(spark, data_dir)


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each post with the time it was valid, for reports as of a past moment."""
    columns = ["id", "timestamp", "text", "retweet_count"]
    return history.post_history(tweets_frame(spark, data_dir, columns=columns, with_record_key=True))


def latest_score_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment table reduced to the newest score of each post (replace-on-key)."""
    return latest_scores(spark, data_dir)


def tweets_per_team_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per team with one tweets row and one score per post id on both sides."""
    posts = latest_tweets(spark, data_dir, ["id", "team"])
    scores = latest_scores(spark, data_dir).select("id")
    return posts.join(scores, "id").groupBy("team").agg(F.count(F.lit(1)).alias("tweet_count"))


def sentiment_histogram_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment histogram over one row per post id on both sides."""
    rules = team_rules(spark, data_dir)
    posts = latest_tweets(spark, data_dir, ["id", "ts", "team"], rules=rules)
    return reports.sentiment_histogram(posts, latest_scores(spark, data_dir), keyword_columns(rules))


def tweets_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows per team location."""
    tweets = tweets_frame(spark, data_dir, columns=["id", "team_location"])
    return analytics.tweets_per_location(tweets, sentiment_frame(spark, data_dir, columns=SCORE_ID_COLUMNS))


def team_sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team over joined rows: volume, summed compound, positive and negative row counts."""
    tweets = tweets_frame(spark, data_dir, columns=["id", "team"])
    return analytics.team_sentiment_totals(tweets, sentiment_frame(spark, data_dir, columns=SCORE_COMPOUND_COLUMNS))


def team_minute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets per arrival minute and team, without scores."""
    return analytics.team_minute_volume(tweets_frame(spark, data_dir, columns=["ts", "team"]))


def retweet_totals_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweet sums per team over the newest delivery of each post."""
    return analytics.retweet_totals_per_team(latest_tweets(spark, data_dir, ["id", "team", "retweet_count"]))


def top_retweeted_per_team(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most retweeted posts of each team, over the newest delivery of each post."""
    posts = latest_tweets(spark, data_dir, ["id", "team", "retweet_count", "text"])
    return analytics.top_retweeted_per_team(posts, k)


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and summed compound per declared language over joined rows."""
    lang = {"lang": json_string(F.col("doc"), doc_path("lang"))}
    tweets = tweets_frame(spark, data_dir, extra=lang, columns=["id", "lang"])
    return analytics.sentiment_by_language(tweets, sentiment_frame(spark, data_dir, columns=SCORE_COMPOUND_COLUMNS))


def _with_author(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    author = {"author_id": analytics.author_id(F.col("doc"))}
    return tweets_frame(spark, data_dir, extra=author, columns=columns)


def author_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and distinct posts per author, exposing accounts that dominate the feed."""
    return analytics.author_volume(_with_author(spark, data_dir, ["id", "ts", "author_id"]))


def hashtag_volume_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses of each hashtag per arrival minute and team, for trend panels."""
    tags = {"hashtags": analytics.hashtags(F.col("doc"))}
    return analytics.hashtag_volume_per_team(tweets_frame(spark, data_dir, extra=tags, columns=["ts", "team", "hashtags"]))


def approx_distinct_authors_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per team (HyperLogLog++, 1% relative standard deviation)."""
    return analytics.approx_distinct_authors_per_team(_with_author(spark, data_dir, ["team", "author_id"]))


def approx_compound_quantiles_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of compound per team over joined rows."""
    tweets = tweets_frame(spark, data_dir, columns=["id", "team"])
    scores = sentiment_frame(spark, data_dir, columns=SCORE_COMPOUND_COLUMNS)
    return analytics.approx_compound_quantiles_per_team(tweets, scores)


def arrival_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets per whole minute of delay between creation and arrival."""
    return analytics.arrival_lag_histogram(tweets_frame(spark, data_dir, columns=["ts", "created"]))


def unscored_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tweets whose id has no score yet."""
    tweets = tweets_frame(spark, data_dir, columns=COUNT_COLUMNS)
    return analytics.unscored_tweets(tweets, sentiment_frame(spark, data_dir, columns=SCORE_ID_COLUMNS))


def orphan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores whose id matches no stored tweet."""
    scores = sentiment_frame(spark, data_dir, columns=["batch_id", "line_no", "id", "compound"])
    return analytics.orphan_scores(tweets_frame(spark, data_dir, columns=["id"]), scores)


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids delivered more than once, with payload variety and joined-row impact."""
    digest = {"digest": F.unhex(F.sha2("tweet", 256))}
    tweets = tweets_frame(spark, data_dir, extra=digest, columns=["id", "ts", "digest"])
    return analytics.repeated_ids(tweets, sentiment_frame(spark, data_dir, columns=SCORE_ID_COLUMNS))


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets, times and rejects per topic partition, for restarts and audits."""
    return analytics.partition_progress(read_feed(spark, data_dir))


def score_coverage_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute, how many tweets already have a score."""
    tweets = tweets_frame(spark, data_dir, columns=["id", "ts"])
    return analytics.score_coverage_by_minute(tweets, sentiment_frame(spark, data_dir, columns=SCORE_ID_COLUMNS))


# DuckDB statement of latest_score_per_id over a view ``score_lines``.
LATEST_SCORE_PER_ID_SQL = f"""
SELECT batch_id, line_no, id, compound, positive, negative, neutral
FROM ({SCORE_LINE_CHECKS_SQL}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, batch_id DESC, line_no DESC) = 1
"""
