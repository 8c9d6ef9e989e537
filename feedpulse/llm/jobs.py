"""Batch jobs over a folder of corpus tables: each takes ``(spark, data_dir)`` and returns one
row per document, page or vector with what the operator decided about it."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import byte_pairs, importance, languages, packing, passages, pieces, pitman_yor, similar_texts, similar_vectors, site_lines, top_k, vector_codes, warc
from feedpulse.session import bound_batches, stored, table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that also start elsewhere."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs, width=400).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word sequences, directly or in steps."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return similar_texts.similar_texts(docs, percent=80, n=5).select("doc.id", "n_shingles", "component_id").withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector, on a scale of 1024 steps."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, data_dir, "embeddings").where(finite).select("vec_id", scaled.alias("embedding"))
    return top_k.top_k(vectors, F.col("vec_id") % 100 == 0, k=10).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between vectors of cosine 0.95 or more, and which vector stays for each group."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return similar_vectors.similar_vectors(vectors, cosine=0.95).select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


SEQUENCE_LENGTHS = (8192, 16384, 32768)
"""Permitted lengths of training sequences, in characters."""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of those that have a label."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.learn(docs.where(~held_out).select("text", "lang"))
    return languages.label(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("language_share").alias("score"), "language_spans"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document, or each piece of a long one, stands in the training sequences."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack(docs, SEQUENCE_LENGTHS).select(
        F.col("doc.id").alias("doc_id"), "start", "length", "sequence", "position", "capacity"
    )


def texts_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that stand on a tenth of the pages of their source."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return site_lines.drop_site_lines(docs, site_column="source", ratio=0.1)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back, equal ones as revisits of the first."""
    index = warc.write_archives(_table(spark, data_dir, "pages"))
    return warc.read_records(index).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of each document's text, and whether decoding them gives the text back."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = pieces.default_model()
    docs = docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))  # stands for the text in later steps
    restored = F.sha2("decoded", 256) == F.col("digest")
    return pieces.decode(pieces.encode(docs, model).drop("text"), model).select(
        "doc_id", F.size("pieces").alias("n_pieces"), restored.alias("restored"), "pieces"
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of each document under a model of six sevenths of the corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = pitman_yor.learn(docs.where(~held_out))
    return pitman_yor.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they look like the texts of ``benchmark``."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    corpus = importance.bucket_counts(docs)
    gains = importance.gains(corpus, importance.bucket_counts(_table(spark, data_dir, "benchmark")))
    weighed = importance.weigh(docs, gains).drop("text")
    return importance.resample(weighed, percent=25, seed=7, least_words=20).select(
        "doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"), "n_words"
    )


def byte_pair_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The byte-level tokens of each document's text, with digests of them and of the decoded text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = byte_pairs.default_model()
    coded = byte_pairs.decode(byte_pairs.encode(docs, model).drop("text"), model)
    return coded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of four bytes for each vector, and what it loses by vector and by label."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.learn(vectors, parts=4, entries=256, rounds=4, steps=1024)
    numbers = [] if books is None else books.entries.reshape(-1).tolist()
    digest = hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    coded = stored(vector_codes.encode(vectors, books).drop("embedding"), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("__label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
