"""Jobs about what is discussed: threads, copied texts, bursts, matchups and sentiment words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import analytics, discussion, sentiment, tagging
from feedpulse.plans.analytics import latest_scores, latest_tweets, team_minute_volume
from feedpulse.plans.loads import team_rules, tweets_frame
from feedpulse.sources import read_lexicon


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations: posts that reply and quote links connect, with the teams they are about."""
    links = {"linked_ids": discussion.linked_ids(F.col("doc"))}
    return discussion.reply_threads(latest_tweets(spark, data_dir, ["id", "team", "linked_ids"], extra=links))


def copied_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that are posted again and again, such as promotional bursts."""
    extra = {"template": discussion.text_template(F.col("text")), "author_id": analytics.author_id(F.col("doc"))}
    # Copies of a record change neither distinct counts nor the first and last time.
    rows = tweets_frame(spark, data_dir, extra=extra, columns=["template", "id", "author_id", "ts"], distinct=False)
    return discussion.copied_posts(rows)


def team_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's volume per minute against its last hour, so that bursts stand out."""
    return discussion.team_volume_spikes(team_minute_volume(spark, data_dir))


def team_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that name two teams as whole words, by pair of teams, with their newest sentiment."""
    rules = team_rules(spark, data_dir)
    teams = {"teams": tagging.all_labels(F.col("text"), rules, match="word")}
    posts = tweets_frame(spark, data_dir, extra=teams, columns=["id", "teams"], distinct=False, rules=rules)
    return discussion.team_matchups(posts, latest_scores(spark, data_dir))


def team_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon words that people use about each team, to explain its sentiment."""
    posts = tweets_frame(spark, data_dir, columns=["id", "team", "text"], distinct=False)
    return discussion.team_sentiment_words(posts, sentiment.lexicon_valences(read_lexicon(spark, data_dir)))
