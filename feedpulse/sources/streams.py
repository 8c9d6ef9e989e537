"""Streaming sources with the same columns as the batch tables.

The production source is Kafka (``kafka_feed_stream``); it needs the Kafka connector on the
classpath, which this library does not bundle. Landed topic files (Parquet with the Kafka
record columns) are read with ``feed_stream``: new files become new micro-batches, and a
restarted query reads only files it has not committed yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedpulse.session import table_path
from feedpulse.sources.tables import FEED_SCHEMA, SCORE_LINE_SCHEMA


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows of Parquet files as they appear under ``path``, a folder or a pattern.

    A micro-batch takes all new files, or at most ``files_per_trigger``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of topic records from landed Parquet files."""
    return file_stream(spark, landing_dir, FEED_SCHEMA, files_per_trigger)


def score_line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of scorer output lines from landed Parquet files."""
    return file_stream(spark, landing_dir, SCORE_LINE_SCHEMA, files_per_trigger)


def table_files(data_dir: str, name: str) -> str:
    """A pattern for the files of an input table, which may be one file or a folder. A file stream
    takes a single file only by a pattern."""
    return table_path(data_dir, name)[:-1] + "[t]"


def kafka_feed_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of topic records straight from Kafka.

    ``starting_offsets="latest"`` skips the backlog; it only applies to a new checkpoint, so a
    restarted query continues where it stopped. Produces the same columns as ``feed_stream``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*FEED_SCHEMA.fieldNames())
