"""Sentiment jobs: the lexicon, scoring posts and documents, comparing with the external
scorer, and exporting scores in the scorer's line format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import analytics, decode, latest, sentiment
from feedpulse.operators.score_lines import LINE_KEY
from feedpulse.plans.analytics import DELIVERY_ORDER, latest_scores
from feedpulse.plans.loads import SCORE_COMPOUND_COLUMNS, sentiment_frame, tweets_frame
from feedpulse.session import new_run_dir
from feedpulse.operators.transform import PYTHON_TEXT_SCHEMA, apply_transform, text_in_python
from feedpulse.sources import read_documents, read_feed, read_lexicon, read_modifiers

# Compound thresholds that turn a score into a positive, neutral or negative label.
POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05


def lexicon_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring table built from the ``sentiment_lexicon`` and ``modifier_words`` tables."""
    return sentiment.scoring_table(read_lexicon(spark, data_dir), read_modifiers(spark, data_dir))


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring lexicon: one row per lower-cased token, modifier words attached by kind."""
    return sentiment.load_lexicon(read_lexicon(spark, data_dir), read_modifiers(spark, data_dir))


def score_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Our own sentiment scores for every valid distinct feed record that has a text.

    Records are identified by partition and offset (post ids repeat across deliveries).
    """
    records = tweets_frame(spark, data_dir, columns=["id", "text"], with_record_key=True)
    records = records.filter(F.col("text").isNotNull())
    return sentiment.score_texts(records, ["topic", "partition", "offset", "id"], "text", lexicon_table(spark, data_dir))


def document_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores for long multi-line documents, one score set per document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return sentiment.score_texts(docs, ["doc_id"], "text", lexicon_table(spark, data_dir))


def label_of(compound: str, positive_at: float = POSITIVE_AT, negative_at: float = NEGATIVE_AT):
    c = F.col(compound)
    return F.when(c >= positive_at, "positive").when(c <= negative_at, "negative").otherwise("neutral")


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post id scored by both: our compound (newest delivery) next to the external
    scorer's (newest line), their difference and whether the derived labels agree."""
    records = tweets_frame(spark, data_dir, columns=["id", "text", "timestamp"], with_record_key=True, distinct=False)
    newest = latest.pick_per_key(records, "id", DELIVERY_ORDER, columns=["id", "text", "partition", "offset"])
    ours = sentiment.score_texts(
        newest.filter(F.col("text").isNotNull()), ["id"], "text", lexicon_table(spark, data_dir)
    ).select("id", F.col("compound").alias("our_compound"))
    theirs = latest_scores(spark, data_dir).select("id", F.col("compound").alias("scorer_compound"))
    both = ours.join(theirs, "id")
    return both.select(
        "id",
        "our_compound",
        "scorer_compound",
        (F.col("our_compound") - F.col("scorer_compound")).alias("compound_diff"),
        label_of("our_compound").alias("our_label"),
        label_of("scorer_compound").alias("scorer_label"),
        (label_of("our_compound") == label_of("scorer_compound")).alias("labels_agree"),
    )


def score_drift_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute, how far our compound lies from the external scorer's on average."""
    posts = tweets_frame(spark, data_dir, columns=["id", "text", "ts"], with_record_key=True).where("text is not null")
    keys = [c for c in posts.columns if c != "text"]
    ours = sentiment.score_texts(posts, keys, "text", lexicon_table(spark, data_dir))
    return analytics.score_drift_by_minute(ours, sentiment_frame(spark, data_dir, columns=SCORE_COMPOUND_COLUMNS))


def score_line(df: DataFrame) -> DataFrame:
    """``batch_id``, ``line_no`` and the scorer's line: id and the four scores joined by TABs.

    A DOUBLE cast to text is the shortest decimal that reads back as the same DOUBLE.
    """
    parts = [F.col("id").cast("string")] + [F.col(c).cast("string") for c in sentiment.SCORE_COLUMNS]
    return df.select(*LINE_KEY, F.concat_ws("\t", *parts).alias("line"))


def export_tweet_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sentiment table back out as the scorer's tab-separated lines.

    Files go to ``out_dir`` (default: a new folder under the work root); lines are ordered by
    ``batch_id`` and ``line_no`` within each file. Returns the lines with their ``batch_id``
    and ``line_no``.
    """
    lines = score_line(sentiment_frame(spark, data_dir))
    target = out_dir or f"{new_run_dir(spark, 'export_tweet_sentiment')}/lines"
    lines.sortWithinPartitions(*LINE_KEY).select("line").write.mode("overwrite").text(target)
    return lines


def custom_transform(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None, path: str | None = None
) -> DataFrame:
    """Load the topic through the caller's code: appends what ``transform`` makes of the valid distinct
    records to the table at ``path`` (default: a new one below the work folder) and returns the table.

    ``transform`` gets the record key, ``timestamp`` and the tweets columns but for the tags;
    ``streaming.loads.start_transformed_load`` runs the same code on a stream. By default, Python code
    reads the texts (``text_in_python``) and the lexicon job scores them.
    """
    if transform is None:
        table = lexicon_table(spark, data_dir)
        keys = ["topic", "partition", "offset", "id"]

        def transform(posts: DataFrame) -> DataFrame:
            texts = apply_transform(posts.select(*keys, "tweet"), text_in_python, PYTHON_TEXT_SCHEMA)
            return sentiment.score_texts(texts.where("text IS NOT NULL"), keys, "text", table)

    posts = decode.derive_tweet_columns(decode.decode_feed(read_feed(spark, data_dir)).where("reason IS NULL"), None)
    rows = transform(posts.select(*decode.RECORD_KEY, "timestamp", *decode.POST_COLUMNS).distinct())
    path = path or new_run_dir(spark, "custom_transform")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
