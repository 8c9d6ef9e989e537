"""Stored tables: clustered layouts, the end-to-end batch load and SQL views for ad-hoc queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import reports
from feedpulse.operators.rules import Rule, keyword_columns
from feedpulse.plans.loads import load_tweet_sentiment, load_tweets, sentiment_frame, team_rules, tweets_frame
from feedpulse.session import new_run_dir


BUCKETS = 64
"""Buckets of a clustered table, unless a job is told otherwise. A bucket is one file and one task of a join:
on large tables, choose so many that a bucket has a few hundred megabytes."""


def write_bucketed(df: DataFrame, name: str, path: str, buckets: int, key: str = "id") -> DataFrame:
    """Store ``df`` as table ``name`` at ``path``, hash-bucketed and sorted by ``key``.

    Rows are first hash-partitioned by ``key`` into the same number of partitions, which uses
    the same hash as bucketing, so each task writes exactly one bucket and every bucket is a
    single sorted file.
    """
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(name)
    )
    return df.sparkSession.table(name)


def cluster_tables_by_id(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Store tweets and tweet_sentiment bucketed and sorted by post id in matching layouts, and
    join them from storage; equal bucketing lets the join run bucket by bucket, with no shuffle.

    Returns the joined rows (the same rows as ``tweet_scores``).
    """
    run = new_run_dir(spark, "cluster_tables_by_id")
    suffix = uuid.uuid4().hex[:12]
    tweets = write_bucketed(tweets_frame(spark, data_dir), f"tweets_by_id_{suffix}", f"{run}/tweets", buckets)
    scores = write_bucketed(
        sentiment_frame(spark, data_dir), f"tweet_sentiment_by_id_{suffix}", f"{run}/tweet_sentiment", buckets
    )
    return reports.tweet_scores(tweets, scores)


def feed_to_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch flow: load the tweets and sentiment tables (with quarantines) into a
    fresh folder, then report the sentiment histogram from the stored tables.

    A rerun writes a new folder, so running twice gives the same tables and rows.
    """
    tweets, scores = load_tweets(spark, data_dir), load_tweet_sentiment(spark, data_dir)
    return reports.sentiment_histogram(tweets, scores, keyword_columns(team_rules(spark, data_dir)))


VIEW_NAMES = [
    "tweet_scores",
    "tweets_per_team",
    "tweets_per_sentiment_per_team_timeseries",
    "sentiment_histogram",
    "timeseries_histogram",
]


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def view_statements(tweets: str, sentiment: str, rules: list[Rule], scores: str = "tweet_scores") -> dict[str, str]:
    """SQL that defines the five report views over two tables, views or subqueries; ``scores`` is the
    name under which the others find the view ``tweet_scores``.

    A subquery that reads ``parquet.`path``` lists the folder again in every query, so the views
    see rows appended since they were created.
    """
    minute = "timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), 60))"
    bucket = "CAST(CAST(try_cast(compound AS DECIMAL(10,4)) * 10 AS BIGINT) AS DOUBLE) / 10"
    cells = ",\n       ".join(
        f"CAST(SUM(IF(team = {_sql_text(label)}, 1, 0)) AS BIGINT) AS {name}"
        for name, label in keyword_columns(rules)
    )
    return {
        "tweet_scores": f"""
SELECT t.id, t.tweet, t.text, t.retweet_count, t.ts, t.team,
       s.compound, s.positive, s.negative, s.neutral
FROM {tweets} AS t
JOIN {sentiment} AS s ON t.id = s.id""",
        "tweets_per_team": f"""
SELECT format_number(COUNT(*), 0) AS tweet_scores, team
FROM {scores} GROUP BY team""",
        "tweets_per_sentiment_per_team_timeseries": f"""
SELECT {minute} AS ts_bucket, {bucket} AS sentiment_bucket,
       format_number(COUNT(*), 0) AS tweet_volume, team
FROM {scores} GROUP BY 1, 2, team""",
        "sentiment_histogram": f"""
SELECT {bucket} AS sentiment_bucket,
       {cells}
FROM {scores} GROUP BY 1 ORDER BY 1""",
        "timeseries_histogram": f"""
SELECT {minute} AS ts_bucket,
       {cells}
FROM {scores} GROUP BY 1 ORDER BY 1""",
    }


def register_report_views(spark: SparkSession, tweets: str, sentiment: str, rules: list[Rule], database: str | None = None) -> list[str]:
    """Create or replace the five report views: as temporary views of this session, or in
    ``database``, where every session finds them. Returns their names."""
    kind, prefix = ("TEMPORARY VIEW", "") if database is None else ("VIEW", f"{database}.")
    for name, body in view_statements(tweets, sentiment, rules, f"{prefix}tweet_scores").items():
        spark.sql(f"CREATE OR REPLACE {kind} {prefix}{name} AS {body}")
    return [prefix + name for name in VIEW_NAMES]


def report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tables, register them as ``tweets`` and ``tweet_sentiment`` and the five report
    views over them, and return how many rows each view gives when queried."""
    load_tweets(spark, data_dir).createOrReplaceTempView("tweets")
    load_tweet_sentiment(spark, data_dir).createOrReplaceTempView("tweet_sentiment")
    names = register_report_views(spark, "tweets", "tweet_sentiment", team_rules(spark, data_dir))
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count") for name in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


TWEETS_DDL = (
    "id BIGINT, ts TIMESTAMP, tweet STRING, text STRING, retweet_count INT, "
    "team_location STRING, team STRING, created TIMESTAMP_NTZ"
)
TWEET_SENTIMENT_DDL = (
    "batch_id BIGINT, line_no INT, id BIGINT, compound DOUBLE, positive DOUBLE, negative DOUBLE, neutral DOUBLE"
)


BATCH_TABLES = {"tweets": TWEETS_DDL, "tweet_sentiment": TWEET_SENTIMENT_DDL}


def create_namespace(
    spark: SparkSession, database: str, location: str, reset: bool = False, tables: dict[str, str] = BATCH_TABLES,
    partition: str | None = None,
) -> list[str]:
    """Create ``database`` with empty typed tables stored as Parquet below ``location``: those of the
    batch loads, or others given by name and columns. ``partition`` is a further column that divides
    each table. What exists already stays as it is.

    ``reset=True`` first drops the database with everything in it; it is off by default because
    it deletes the tables' data. Returns the qualified table names.
    """
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    more, by = ("", "") if partition is None else (f", {partition}", f" PARTITIONED BY ({partition.split()[0]})")
    for name, columns in tables.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}{more}) USING parquet{by}")
    return [f"{database}.{name}" for name in tables]
