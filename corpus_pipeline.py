"""The corpus pipeline: from raw documents to packed training sequences, in five stages.

Every stage is a function ``(spark, docs, data_dir)``. It works on all that the stage before it
kept, and its result is written and read again, so that a lost executor costs no more than the
stage at work. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import languages, packing, passages, similar_texts, site_lines
from feedpulse.llm.documents import identity
from feedpulse.llm.jobs import SEQUENCE_LENGTHS
from feedpulse.session import bound_batches, stored, table_path

LEAST_SHARE = 0.5
"""A document goes if no language has at least this share of its words."""

PASSAGE_WORDS = 51
"""Repeated passages go from this many words on, however short the words are."""


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Label every document with its language, and drop those without text in any one language.

    The labels that the documents have are what the language model learns from."""
    bound_batches(spark)
    labelled = languages.label(docs, languages.learn(docs))
    kept = labelled.where((F.col("language") != "und") & (F.col("language_share") >= LEAST_SHARE))
    return kept.withColumn("lang", F.col("language")).select(docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the lines that stand on a tenth of a source's documents, and documents left blank."""
    return _with_text(site_lines.drop_site_lines(docs, ratio=0.1), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of documents with similar word sequences, keep that with the smallest id.

    A document that is listed more than once stays once."""
    bound_batches(spark)
    groups = similar_texts.similar_texts(docs, percent=80, n=5)
    first = groups.where(F.col("doc") == F.col("first")).select(F.col("doc").alias("__doc"))
    kept = docs.withColumn("__doc", identity("doc_id", "text")).join(first, "__doc", "left_semi")
    return kept.dropDuplicates(["__doc"]).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words that also stand elsewhere, and drop documents left blank.

    A character of which a cut leaves only some bytes goes too."""
    bound_batches(spark)
    cut = passages.drop_repeated_passages(docs, width=2 * PASSAGE_WORDS - 1, least_words=PASSAGE_WORDS)
    whole = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")))
    return _with_text(cut.withColumn("text", whole), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The text of every training sequence, piece by piece, with the document of each piece."""
    places = packing.pack(docs, SEQUENCE_LENGTHS)
    texts = docs.select(identity("doc_id", "text").alias("doc"), "text")
    return places.join(texts, "doc").select(
        "sequence", "capacity", "position", F.col("doc.id").alias("doc_id"), "start", "length",
        F.substring("text", F.col("start") + 1, F.col("length")).alias("text"),
    )


def _with_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    kept = changed.where(F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


STAGES = [
    ("language", keep_known_languages),
    ("site lines", drop_site_lines),
    ("similar texts", keep_one_of_similar),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
