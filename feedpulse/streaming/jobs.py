"""Stream jobs over a folder of input tables: each takes ``(spark, data_dir)``, reads the tables'
files as streams up to the newest one, and returns the stored result.

Tables and checkpoints go to ``run_dir``, by default a new folder below the work root. A later call
with the same folder continues from its checkpoints and reads only files that have come since.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.operators import analytics
from feedpulse.operators.transform import hide_mentions
from feedpulse.plans.layout import TWEET_SENTIMENT_DDL, TWEETS_DDL
from feedpulse.plans.loads import team_rules
from feedpulse.plans.scoring import lexicon_table
from feedpulse.session import new_run_dir
from feedpulse.sources import feed_stream, read_feed, read_modifiers, score_line_stream, table_files
from feedpulse.streaming import application, loads, overdue, reports, storage


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_stream(spark, table_files(data_dir, "feed_records"))


def _score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_line_stream(spark, table_files(data_dir, "score_lines"))


def _finish(*queries: StreamingQuery) -> None:
    """Wait until the queries have read all there is. If one fails, the others stop."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _schema(spark: SparkSession, columns: str) -> T.StructType:
    return spark.createDataFrame([], columns).schema


def stream_load_tweets(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The typed tweets table, loaded from the topic as a stream."""
    run = run_dir or new_run_dir(spark, "stream_load_tweets")
    _finish(loads.start_tweet_load(_feed(spark, data_dir), team_rules(spark, data_dir), run, f"{run}/checkpoint"))
    return storage.read_appended(spark, f"{run}/tweets", _schema(spark, TWEETS_DDL))


def stream_rejected_records(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The invalid records that the streaming load of the tweets table puts into quarantine."""
    run = run_dir or new_run_dir(spark, "stream_rejected_records")
    _finish(loads.start_tweet_load(_feed(spark, data_dir), team_rules(spark, data_dir), run, f"{run}/checkpoint"))
    return storage.read_appended(spark, f"{run}/rejected_records", _schema(spark, application.STREAM_TABLES["rejected_records"]))


def stream_load_tweet_sentiment(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The typed score rows, loaded from the scorer's lines as a stream."""
    run = run_dir or new_run_dir(spark, "stream_load_tweet_sentiment")
    _finish(loads.start_sentiment_load(_score_lines(spark, data_dir), run, f"{run}/checkpoint"))
    return storage.read_appended(spark, f"{run}/tweet_sentiment", _schema(spark, TWEET_SENTIMENT_DDL))


def load_tweets_from_latest(
    spark: SparkSession, data_dir: str, run_dir: str | None = None,
    created: dt.datetime = dt.datetime(2026, 4, 18, 12, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """The tweets rows of a load that skips the backlog, as the topic held it when the load was
    ``created``. A later call with the same ``run_dir`` doesn't skip anything again."""
    run = run_dir or new_run_dir(spark, "load_tweets_from_latest")
    rules = team_rules(spark, data_dir)
    _finish(
        loads.start_tweet_load_from_latest(_feed(spark, data_dir), read_feed(spark, data_dir), created, rules, run, f"{run}/checkpoint")
    )
    return storage.read_appended(spark, f"{run}/tweets", _schema(spark, TWEETS_DDL))


def _keyed(spark: SparkSession, data_dir: str, keep: str, run: str) -> DataFrame:
    _finish(loads.start_keyed_tweets(_feed(spark, data_dir), team_rules(spark, data_dir), run, f"{run}/checkpoint", keep=keep))
    return storage.read_ranges(spark, f"{run}/keyed", _schema(spark, TWEETS_DDL))


def upsert_tweets(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """A tweets table keyed by id, in which a newer delivery of a post replaces the stored one."""
    return _keyed(spark, data_dir, "newest", run_dir or new_run_dir(spark, "upsert_tweets"))


def dedupe_deliveries(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """A tweets table keyed by id that keeps the first delivery of each post."""
    return _keyed(spark, data_dir, "first", run_dir or new_run_dir(spark, "dedupe_deliveries"))


def stream_score_tweets(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Our own sentiment scores for every post of the topic, as it streams in."""
    run = run_dir or new_run_dir(spark, "stream_score_tweets")
    _finish(loads.start_scoring(_feed(spark, data_dir), lexicon_table(spark, data_dir), run, f"{run}/checkpoint"))
    return storage.read_appended(spark, f"{run}/tweet_sentiment", _schema(spark, application.STREAM_TABLES["tweet_sentiment"]))


def stream_transformed(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame], run_dir: str | None = None
) -> DataFrame:
    """The table that the topic fills through the caller's ``transform`` (see
    ``loads.start_transformed_load``)."""
    run = run_dir or new_run_dir(spark, "stream_transformed")
    _finish(loads.start_transformed_load(_feed(spark, data_dir), transform, run, f"{run}/checkpoint"))
    posts = loads.decoded(read_feed(spark, data_dir), None).drop("reason", "value")
    return storage.read_appended(spark, f"{run}/transformed", transform(posts).schema)


def stream_redact_posts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The posts of the topic in a table that doesn't say who is mentioned in them."""
    return stream_transformed(spark, data_dir, hide_mentions, run_dir)


def stream_team_minute_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running counts of tweets per arrival minute and team."""
    run = run_dir or new_run_dir(spark, "stream_team_minute_counts")
    _finish(reports.start_team_minute_counts(_feed(spark, data_dir), team_rules(spark, data_dir), run, f"{run}/checkpoint"))
    return storage.read_latest(spark, f"{run}/minute_counts", reports.MINUTE_COUNT_SCHEMA)


def stream_tweet_scores(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Tweets joined to their scores, as both stream in."""
    run = run_dir or new_run_dir(spark, "stream_tweet_scores")
    rules = team_rules(spark, data_dir)
    _finish(reports.start_joined_scores(_feed(spark, data_dir), _score_lines(spark, data_dir), rules, run, f"{run}/checkpoint"))
    tweet_scores = "id bigint, tweet string, text string, retweet_count int, ts timestamp, team string, compound double, positive double, negative double, neutral double"
    return storage.read_appended(spark, f"{run}/tweet_scores", _schema(spark, tweet_scores))


def _joined_counts(spark: SparkSession, data_dir: str, run: str) -> str:
    rules = team_rules(spark, data_dir)
    _finish(reports.start_joined_counts(_feed(spark, data_dir), _score_lines(spark, data_dir), rules, run, f"{run}/checkpoint"))
    return run


def stream_sentiment_histogram(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The running sentiment bucket by team cross-tab of joined rows."""
    run = _joined_counts(spark, data_dir, run_dir or new_run_dir(spark, "stream_sentiment_histogram"))
    return reports.running_sentiment_histogram(spark, run, team_rules(spark, data_dir))


def stream_tweets_per_team(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The running number of joined rows per team."""
    run = _joined_counts(spark, data_dir, run_dir or new_run_dir(spark, "stream_tweets_per_team"))
    return reports.running_tweets_per_team(spark, run)


def stream_watermarked_windows(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Posts per team in those one-minute windows of creation time that the watermark has closed."""
    run = run_dir or new_run_dir(spark, "stream_watermarked_windows")
    _finish(reports.start_watermarked_windows(_feed(spark, data_dir), team_rules(spark, data_dir), run, f"{run}/checkpoint"))
    return storage.read_appended(spark, f"{run}/windows", reports.MINUTE_COUNT_SCHEMA)


def stream_overdue_scores(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, wait: dt.timedelta = dt.timedelta(minutes=10)
) -> DataFrame:
    """The posts whose score hasn't come within ``wait``, to notice a stuck scorer."""
    run = run_dir or new_run_dir(spark, "stream_overdue_scores")
    _finish(overdue.start_score_waits(_feed(spark, data_dir), _score_lines(spark, data_dir), run, f"{run}/checkpoint"))
    return overdue.overdue_posts(spark, run, wait)


def live_report_views(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The time-series view, kept current while posts and scores stream into their tables."""
    run = run_dir or new_run_dir(spark, "live_report_views")
    final, _ = reports.run_live_views(spark, _feed(spark, data_dir), _score_lines(spark, data_dir), team_rules(spark, data_dir), run)
    return final


def topic_to_reports(spark: SparkSession, data_dir: str, lexicon_file: str, run_dir: str | None = None) -> DataFrame:
    """The whole application from one topic (see ``application``), with its lexicon in a file: the mean
    of our own sentiment per arrival minute and team, from the database that the streams fill.

    The database is named after the last part of ``run_dir``."""
    run = run_dir or new_run_dir(spark, "topic_to_reports")
    database = "feed_" + re.sub(r"\W", "_", run.rstrip("/").rsplit("/", 1)[-1])
    _finish(
        *application.start_application(
            _feed(spark, data_dir), team_rules(spark, data_dir), lexicon_file, read_modifiers(spark, data_dir), database, run
        )
    )
    return analytics.minute_team_sentiment(spark.table(f"{database}.tweets"), spark.table(f"{database}.tweet_sentiment"))
