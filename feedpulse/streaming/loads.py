"""Continuous loads from the topic (or its landed files) into stored tables.

Every job here is a Structured Streaming query with its own checkpoint. Records are decoded
by the same operators as the batch loads. Copies of a record (same topic, partition and
offset, as re-landed files produce) are removed with a stateful ``dropDuplicates`` on the
record key, so a copy arriving in any later micro-batch is recognised; that state grows with
the number of records seen. When copies are known to arrive within a bounded delay, pass
``copies_within`` (for example ``"6 hours"``): the state is then bounded by a watermark on the
record timestamp.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.operators import decode, latest, score_lines, sentiment
from feedpulse.operators.rules import Rule
from feedpulse.operators.score_lines import LINE_KEY, REJECT_LINE_COLUMNS, SENTIMENT_COLUMNS
from feedpulse.sources.tables import FEED_SCHEMA
from feedpulse.streaming import storage

DELIVERY_ORDER = ["timestamp", "partition", "offset"]
KEYED_COLUMNS = [*decode.TWEET_COLUMNS, "timestamp", "partition", "offset"]


def _start(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None,
    trigger: dict | None,
    output_mode: str = "append",
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def decoded(source: DataFrame, rules: list[Rule] | None, match: str = "substring", columns: list[str] | None = None) -> DataFrame:
    """The records of a stream with their key and ``timestamp``, the tweets columns (or only
    ``columns``) for valid ones, and the ``reason`` and raw ``value`` of invalid ones."""
    rows = decode.derive_tweet_columns(decode.decode_feed(source), rules, match)
    kept = columns or (decode.POST_COLUMNS if rules is None else decode.TWEET_COLUMNS)
    raw = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return rows.select(*decode.RECORD_KEY, "timestamp", "reason", raw, *kept)


def decoded_records(
    source: DataFrame, rules: list[Rule] | None, match: str = "substring", copies_within: str | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Every distinct record of a stream, decoded."""
    rows = decoded(source, rules, match, columns)
    if copies_within:
        return rows.withWatermark("timestamp", copies_within).dropDuplicatesWithinWatermark(decode.RECORD_KEY)
    return rows.dropDuplicates(decode.RECORD_KEY)


def _writer(target: str | storage.Writer) -> storage.Writer:
    return storage.into_folders(target) if isinstance(target, str) else target


def _split_sink(
    target: str | storage.Writer, name: str, rows: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Write what ``rows`` makes of a micro-batch's valid records to the table ``name``, and the invalid
    ones to ``rejected_records``."""
    write = _writer(target)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write(rows(batch.filter(F.col("reason").isNull()).drop("reason", "value")), name, batch_id)
        write(batch.filter(F.col("reason").isNotNull()).select(*decode.REJECT_COLUMNS), "rejected_records", batch_id)
        batch.unpersist()

    return sink


def start_tweet_load(
    source: DataFrame,
    rules: list[Rule],
    target: str | storage.Writer,
    checkpoint: str,
    name: str | None = None,
    trigger: dict | None = None,
    copies_within: str | None = None,
) -> StreamingQuery:
    """Load the topic into the table ``tweets`` and invalid records into ``rejected_records``; each
    distinct record exactly once, across restarts and replayed micro-batches. ``target`` is the folder
    that holds the tables, or a writer for other tables."""
    stream = decoded_records(source, rules, copies_within=copies_within)
    sink = _split_sink(target, "tweets", lambda rows: rows.select(*decode.TWEET_COLUMNS))
    return _start(stream, sink, checkpoint, name, trigger)


def start_transformed_load(
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    target: str | storage.Writer,
    checkpoint: str,
    table: str = "transformed",
    name: str | None = None,
    trigger: dict | None = None,
    copies_within: str | None = None,
) -> StreamingQuery:
    """Load the topic through the caller's code: what ``transform`` makes of the valid records goes to
    ``table``, invalid records to ``rejected_records``, as in ``start_tweet_load``.

    ``transform`` gets a batch DataFrame with the record key, ``timestamp`` and the tweets columns but
    for the tags, and returns any rows that follow from it alone, so that a replay gives the same ones.
    It may aggregate, join, or run Python on Arrow batches (``operators.transform``)."""
    stream = decoded_records(source, None, copies_within=copies_within)
    return _start(stream, _split_sink(target, table, transform), checkpoint, name, trigger)


def start_offsets(spark: SparkSession, snapshot: DataFrame, start_time, path: str) -> DataFrame:
    """Per topic partition, the last offset whose record is older than ``start_time``.

    Computed once, from the topic as it is when the job is created, and stored at ``path``;
    a restarted job reads the stored offsets instead of seeking again.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        (
            snapshot.filter(F.col("timestamp") < F.lit(start_time))
            .groupBy("topic", "partition")
            .agg(F.max("offset").alias("start_after"))
            .write.mode("overwrite")
            .parquet(path)
        )
        return spark.read.parquet(path)


def start_tweet_load_from_latest(
    source: DataFrame,
    snapshot: DataFrame,
    start_time,
    rules: list[Rule],
    out_dir: str,
    checkpoint: str,
    name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The tweets load, skipping the backlog: per partition, only records after the offsets
    that were latest when the job was created (``start_time``); partitions that appear later
    load in full. With Kafka, ``startingOffsets="latest"`` on a new checkpoint does the same."""
    spark = source.sparkSession
    starts = start_offsets(spark, snapshot, start_time, f"{out_dir}/_start_offsets")
    after = source.join(starts, ["topic", "partition"], "left").filter(
        F.col("start_after").isNull() | (F.col("offset") > F.col("start_after"))
    ).select(*FEED_SCHEMA.fieldNames())
    return start_tweet_load(after, rules, out_dir, checkpoint, name, trigger)


def start_sentiment_load(
    source: DataFrame, out_dir: str, checkpoint: str, name: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Load scorer lines into ``<out_dir>/tweet_sentiment`` and malformed lines into
    ``<out_dir>/rejected_score_lines``; each distinct (batch_id, line_no) exactly once."""
    parsed = score_lines.parse_score_lines(source).select(*SENTIMENT_COLUMNS, "reason", "line").dropDuplicates(LINE_KEY)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        storage.write_microbatch(batch.filter(F.col("reason").isNull()).select(*SENTIMENT_COLUMNS), f"{out_dir}/tweet_sentiment", batch_id)
        storage.write_microbatch(
            batch.filter(F.col("reason").isNotNull()).select(*REJECT_LINE_COLUMNS), f"{out_dir}/rejected_score_lines", batch_id
        )
        batch.unpersist()

    return _start(parsed, sink, checkpoint, name, trigger)


def start_keyed_tweets(
    source: DataFrame,
    rules: list[Rule],
    out_dir: str,
    checkpoint: str,
    keep: str = "newest",
    name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain ``<out_dir>/keyed`` with one row per post id, merging every micro-batch.

    ``keep="newest"`` replaces a stored row by a newer delivery (record timestamp, then
    partition, then offset); ``keep="first"`` keeps the earliest delivery and drops later ones.
    A micro-batch reads and replaces only the id ranges that its posts fall into, computed from the
    versions before it, so replays and restarts change nothing. Invalid records go to
    ``rejected_records``.
    """
    newest = keep == "newest"
    path = f"{out_dir}/keyed"

    def merge(batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter(F.col("reason").isNull()).select(*KEYED_COLUMNS)
        ranges = storage.touched_ranges(valid)
        if ranges:
            stored = storage.read_ranges(batch.sparkSession, path, valid.schema, ranges, before=batch_id)
            both = stored.unionByName(valid)
            merged = latest.pick_per_key(both, "id", DELIVERY_ORDER, newest=newest, columns=KEYED_COLUMNS)
            storage.write_ranges(merged, path, batch_id, ranges)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rejected = batch.filter(F.col("reason").isNotNull()).select(*decode.REJECT_COLUMNS)
        storage.write_microbatch(rejected, f"{out_dir}/rejected_records", batch_id)
        merge(batch, batch_id)
        batch.unpersist()

    return _start(decoded_records(source, rules), sink, checkpoint, name, trigger)


def start_scoring(
    source: DataFrame,
    table: DataFrame,
    target: str | storage.Writer,
    checkpoint: str,
    name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Score every valid distinct record's text with the lexicon job, one micro-batch at a
    time, into the table ``tweet_sentiment`` (idempotent per micro-batch), where the report views
    find them as they find an external scorer's. ``table`` is the scoring table."""
    keys, write = [*decode.RECORD_KEY, "id"], _writer(target)

    def sink(batch: DataFrame, batch_id: int) -> None:
        texts = batch.filter(F.col("reason").isNull() & F.col("text").isNotNull()).select(*keys, "text")
        write(sentiment.score_texts(texts, keys, "text", table), "tweet_sentiment", batch_id)

    return _start(decoded_records(source, None, columns=["id", "text"]), sink, checkpoint, name, trigger)
