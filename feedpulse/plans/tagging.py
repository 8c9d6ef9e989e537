"""Tagging variants: whole-word matching and alternative rule sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import reports
from feedpulse.operators.rules import Rule
from feedpulse.operators.tagging import tag
from feedpulse.plans.loads import COUNT_COLUMNS, sentiment_frame, team_rules, tweets_frame
from feedpulse.session import new_run_dir
from feedpulse.streaming import storage

TAG_COLUMNS = ["partition", "offset", "id", "team", "team_location"]


def tag_team_whole_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team per valid record when keywords must stand as whole words ('go hornets' is Hornets,
    'whole wheat' is Unknown); rule order still decides between several matches."""
    tweets = tweets_frame(spark, data_dir, match="word", columns=["id", "team", "team_location"], with_record_key=True)
    return tweets.select(*TAG_COLUMNS)


def tag_with_rule_set(spark: SparkSession, data_dir: str, rule_set: str = "teams_aliases") -> DataFrame:
    """Team per valid record using another rule set of the rule table (default: with aliases)."""
    tweets = tweets_frame(
        spark, data_dir, rule_set=rule_set, columns=["id", "team", "team_location"], with_record_key=True
    )
    return tweets.select(*TAG_COLUMNS)


def tweets_per_team_whole_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team view with whole-word tagging; Hornets can appear."""
    tweets = tweets_frame(spark, data_dir, match="word", columns=COUNT_COLUMNS)
    return reports.tweets_per_team(tweets, sentiment_frame(spark, data_dir))


def retag_table(spark: SparkSession, path: str, rules: list[Rule], match: str = "substring") -> DataFrame:
    """Give every row of the versioned tweets table at ``path`` the team and location that ``rules`` give
    its text, and count the rows by their team before and after.

    The new rows become a new version of the table, which readers see once all of it is written. Until
    then, and if the job fails, they see the old one, whose files stay.
    """
    version = storage.committed_version(spark, path)
    if version is None:
        raise ValueError(f"there is no table at {path}")
    old = storage.read_version(spark, path, version)
    storage.write_version(tag(old, rules, match=match).select(old.columns), path, version + 1)
    moves = tag(old.select(F.col("team").alias("old_team"), "text"), rules, match=match)
    return moves.groupBy("old_team", F.col("team").alias("new_team")).agg(F.count(F.lit(1)).alias("tweets"))


def retag_stored_tweets(
    spark: SparkSession, data_dir: str, rule_set: str = "teams_aliases", path: str | None = None
) -> DataFrame:
    """Switch a stored tweets table to another rule set and show which posts moved (see
    ``retag_table``). Without ``path``, the feed is first loaded into a new table."""
    if path is None:
        path = new_run_dir(spark, "retag_stored_tweets")
        storage.write_version(tweets_frame(spark, data_dir), path, 0)
    return retag_table(spark, path, team_rules(spark, data_dir, rule_set))
