"""Jobs over human sentiment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators import classifier, labels, latest, sentiment
from feedpulse.plans.analytics import DELIVERY_ORDER
from feedpulse.plans.loads import LOAD_TWEET_SENTIMENT_SQL, sentiment_frame, tweets_frame
from feedpulse.plans.scoring import lexicon_table
from feedpulse.session import materialize
from feedpulse.sources import read_post_labels


def consensus_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One consensus label per labelled post: majority of annotators' latest labels, or tie."""
    return labels.consensus_labels(read_post_labels(spark, data_dir))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion table of human consensus labels against the scorer's predicted labels."""
    return labels.label_agreement(consensus_labels(spark, data_dir), sentiment_frame(spark, data_dir))


def calibrate_compound_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compound thresholds that best reproduce the human labels."""
    pairs = (
        consensus_labels(spark, data_dir)
        .filter(F.col("label") != "tie")
        .join(sentiment_frame(spark, data_dir).select(F.col("id").alias("post_id"), "compound"), "post_id")
    )
    return labels.calibrate_thresholds(pairs)


def labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training examples: consensus labels (ties left out) with the text of their post's
    newest delivery, as the text's lexicon scores."""
    consensus = consensus_labels(spark, data_dir).filter(F.col("label") != "tie")
    rows = tweets_frame(spark, data_dir, columns=["id", "text", "timestamp"], with_record_key=True, distinct=False)
    # The few labelled posts are found first, so that no other text reaches a shuffle of its own.
    rows = rows.join(consensus.select(F.col("post_id").alias("id"), "label"), "id")
    examples = latest.pick_per_key(rows, "id", DELIVERY_ORDER, columns=["id", "text", "label"]).filter(F.col("text").isNotNull())
    return sentiment.score_texts(examples, ["id", "label"], "text", lexicon_table(spark, data_dir))


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a sentiment classifier from the human labels and label every stored post.

    Returns one row per tweets row with text: id, ts and the predicted label.
    """
    model = classifier.train(materialize(labelled_texts(spark, data_dir)))
    posts = tweets_frame(spark, data_dir, columns=["id", "ts", "text"], with_record_key=True).filter(
        F.col("text").isNotNull()
    )
    # The scores carry what the result needs of a post, so no post is joined to its scores.
    keys = ["topic", "partition", "offset", "id", "ts"]
    featured = sentiment.score_texts(posts, keys, "text", lexicon_table(spark, data_dir))
    return classifier.predict(model, featured).select("id", "ts", "predicted")


# DuckDB statement of consensus_labels over a view ``post_labels``.
CONSENSUS_LABELS_SQL = r"""
WITH n AS (
    SELECT post_id, annotator, label_id, labeled_at,
           lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label
    FROM post_labels WHERE label IS NOT NULL
), l AS (
    SELECT * FROM n
    QUALIFY row_number() OVER (PARTITION BY post_id, annotator ORDER BY labeled_at DESC, label_id DESC) = 1
), c AS (
    SELECT post_id, label, count(*) AS k FROM l GROUP BY post_id, label
), r AS (
    SELECT post_id, sum(k) AS votes, max(k) AS top FROM c GROUP BY post_id
)
SELECT r.post_id, CAST(r.votes AS BIGINT) AS votes,
       CASE WHEN count(*) > 1 THEN 'tie' ELSE min(c.label) END AS label
FROM r JOIN c ON c.post_id = r.post_id AND c.k = r.top
GROUP BY r.post_id, r.votes
"""

# DuckDB statement of label_agreement over views ``post_labels`` and ``score_lines``.
LABEL_AGREEMENT_SQL = f"""
WITH consensus AS ({CONSENSUS_LABELS_SQL}),
scores AS ({LOAD_TWEET_SENTIMENT_SQL})
SELECT c.label,
       CASE WHEN s.compound >= 0.05 THEN 'positive' WHEN s.compound <= -0.05 THEN 'negative' ELSE 'neutral' END AS predicted,
       CAST(count(*) AS BIGINT) AS pairs
FROM consensus c JOIN scores s ON s.id = c.post_id
WHERE c.label <> 'tie'
GROUP BY 1, 2
"""
