"""The whole application over one topic: two independent streams fill typed tables of a database, one
with the posts and one with our own sentiment scores for them, and five report views join both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedpulse.operators.rules import Rule
from feedpulse.operators.sentiment import scoring_table
from feedpulse.plans.layout import TWEETS_DDL, create_namespace, register_report_views
from feedpulse.sources import read_lexicon_file, rejected_lexicon_lines
from feedpulse.streaming import storage
from feedpulse.streaming.loads import start_scoring, start_tweet_load

STREAM_TABLES = {
    "tweets": TWEETS_DDL,
    "tweet_sentiment": (
        "topic STRING, partition INT, offset BIGINT, id BIGINT, "
        "compound DOUBLE, positive DOUBLE, negative DOUBLE, neutral DOUBLE"
    ),
    "rejected_records": "topic STRING, partition INT, offset BIGINT, reason STRING, value BINARY",
    "rejected_lexicon_lines": "line STRING, reason STRING",
}


def create_application(spark: SparkSession, database: str, location: str, rules: list[Rule]) -> None:
    """Create ``database`` below ``location`` with its tables and the report views over them."""
    create_namespace(spark, database, location, tables=STREAM_TABLES, partition="microbatch BIGINT")
    register_report_views(spark, f"{database}.tweets", f"{database}.tweet_sentiment", rules, database)


def start_application(
    source: DataFrame,
    rules: list[Rule],
    lexicon_file: str,
    modifiers: DataFrame,
    database: str,
    location: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start, or continue, the two loads of an application; returns their running queries.

    ``source`` is the stream of the topic, which each load reads on its own and at its own pace, with
    its checkpoint below ``location``. The scoring lexicon is read from ``lexicon_file`` at each start;
    lines of no use are listed in ``rejected_lexicon_lines``. Invalid records go to
    ``rejected_records``. A post appears in the reports once both loads have it.
    """
    spark = source.sparkSession
    create_application(spark, database, f"{location}/tables", rules)
    write = storage.into_database(database)
    write(rejected_lexicon_lines(spark, lexicon_file), "rejected_lexicon_lines", 0)
    scoring = scoring_table(read_lexicon_file(spark, lexicon_file), modifiers)
    posts = start_tweet_load(source, rules, write, f"{location}/checkpoints/tweets", f"{database}_tweets", trigger)
    try:
        scores = start_scoring(source, scoring, write, f"{location}/checkpoints/tweet_sentiment", f"{database}_scores", trigger)
    except Exception:
        posts.stop()
        raise
    return [posts, scores]
