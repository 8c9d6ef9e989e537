"""Explicit schemas and batch readers for the input tables.

Nothing is inferred: every read names its schema, so a file with an unexpected layout fails
at the scan instead of producing silently different columns, and Parquet column pruning and
filter pushdown apply from the first operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.parsing import numeric_text, strip_space
from feedpulse.session import table_path

# The topic as Kafka hands it to Spark; landed files keep the same columns.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Output lines of the external sentiment scorer, one row per loaded line.
SCORE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

POST_LABEL_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("sd", T.DoubleType()),
        T.StructField("ratings", T.ArrayType(T.IntegerType())),
    ]
)

MODIFIER_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("kind", T.StringType())]
)

TAG_RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("rule_set", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic records (``feed_records``)."""
    return _read(spark, data_dir, "feed_records", FEED_SCHEMA)


def read_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw scorer output lines (``score_lines``)."""
    return _read(spark, data_dir, "score_lines", SCORE_LINE_SCHEMA)


def read_post_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human sentiment labels (``post_labels``)."""
    return _read(spark, data_dir, "post_labels", POST_LABEL_SCHEMA)


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sentiment lexicon (``sentiment_lexicon``)."""
    return _read(spark, data_dir, "sentiment_lexicon", LEXICON_SCHEMA)


def read_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booster, dampener and negator words (``modifier_words``)."""
    return _read(spark, data_dir, "modifier_words", MODIFIER_SCHEMA)


def read_tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered keyword rules (``tag_rules``)."""
    return _read(spark, data_dir, "tag_rules", TAG_RULE_SCHEMA)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long free-text documents (``documents``)."""
    return _read(spark, data_dir, "documents", DOCUMENT_SCHEMA)


def lexicon_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a tab-separated lexicon file with their fields: token, mean valence, standard
    deviation and the raw ratings as a bracketed list, without header, quoting or escapes.

    ``reason`` says why a line is of no use: it has no ``token``, or no finite number as ``valence``.
    """
    fields = F.split("value", "\t")
    number = lambda i: numeric_text(F.get(fields, F.lit(i))).try_cast("double")
    finite = lambda c: F.when(F.abs(c) < float("inf"), c)
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.get(fields, F.lit(0)).alias("token"), finite(number(1)).alias("valence"),
        F.coalesce(finite(number(2)), F.lit(0.0)).alias("sd"), F.from_json(F.get(fields, F.lit(3)), "array<int>").alias("ratings"),
    )
    reason = F.when(strip_space(F.col("token")) == "", "token").when(F.col("valence").isNull(), "valence")
    return lines.withColumn("reason", reason)


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """The usable lines of a lexicon file, in the columns of ``sentiment_lexicon``."""
    return lexicon_file_lines(spark, path).where("reason IS NULL").select("token", "valence", "sd", "ratings")


def rejected_lexicon_lines(spark: SparkSession, path: str) -> DataFrame:
    """The ``line`` and ``reason`` of each line of a lexicon file that ``read_lexicon_file`` leaves out."""
    return lexicon_file_lines(spark, path).where("reason IS NOT NULL").select("line", "reason")
