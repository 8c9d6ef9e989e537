"""Jobs about authors: whose fans they are and who listens to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import analytics, authors, discussion
from feedpulse.plans.analytics import latest_scores, latest_tweets
from feedpulse.plans.loads import team_rules


def fan_rivalries(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the fans of each team talk about every team, to tell rivalry from general mood."""
    rules = team_rules(spark, data_dir)
    author = {"author_id": analytics.author_id(F.col("doc"))}
    posts = latest_tweets(spark, data_dir, ["id", "team", "author_id"], rules=rules, extra=author)
    return authors.fan_rivalries(posts, latest_scores(spark, data_dir), rules)


def influential_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors by how much the discussion turns to them (PageRank over replies and quotes)."""
    extra = {"author_id": analytics.author_id(F.col("doc")), "linked_ids": discussion.linked_ids(F.col("doc"))}
    return authors.influential_authors(latest_tweets(spark, data_dir, ["id", "author_id", "linked_ids"], extra=extra))
