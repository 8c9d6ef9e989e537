"""Reports kept current while the feed streams in. Late records are never dropped: no report
here uses a watermark except ``start_watermarked_windows``, whose purpose is to close windows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.numbers import format_count, sentiment_bucket
from feedpulse.functions.time import epoch_ntz
from feedpulse.operators import decode, reports, score_lines
from feedpulse.operators.rules import Rule, keyword_columns
from feedpulse.operators.score_lines import LINE_KEY
from feedpulse.plans.layout import register_report_views
from feedpulse.streaming import storage
from feedpulse.streaming.loads import _start, decoded, decoded_records, start_sentiment_load, start_tweet_load

MINUTE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("team", T.StringType()),
        T.StructField("tweet_count", T.LongType()),
    ]
)
BUCKET_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("sentiment_bucket", T.DoubleType()),
        T.StructField("team", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


ID_COUNT_SCHEMA = "id bigint, is_score boolean, team string, sentiment_bucket double, n bigint"


def start_team_minute_counts(
    source: DataFrame, rules: list[Rule], out_dir: str, checkpoint: str, name: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Tweets per one-minute arrival window and team, the complete table rewritten each
    micro-batch into ``<out_dir>/minute_counts``. Counts live in Spark's checkpointed state,
    without a watermark, so a record counts in its window however late it comes."""
    valid = decoded_records(source, rules, columns=["ts", "team"]).filter(F.col("reason").isNull())
    counts = valid.groupBy(F.window("ts", "1 minute").alias("w"), "team").agg(F.count(F.lit(1)).alias("tweet_count"))
    table = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "team", "tweet_count"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        storage.write_version(batch, f"{out_dir}/minute_counts", batch_id)

    return _start(table, sink, checkpoint, name, trigger, output_mode="complete")


def _fold(batch_counts: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """Add a micro-batch's counts to the newest committed running counts; write a version."""
    prev = storage.previous_version(batch_counts.sparkSession, path, batch_id)
    total = batch_counts if prev is None else prev.select(*keys, "n").unionByName(batch_counts)
    storage.write_version(total.groupBy(*keys).agg(F.sum("n").alias("n")), path, batch_id)


def distinct_scores(source: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each distinct valid score line of a stream."""
    valid = score_lines.parse_score_lines(source).filter(F.col("reason").isNull())
    return valid.select(*LINE_KEY, *columns).dropDuplicates(LINE_KEY).select(*columns)


def start_joined_scores(
    tweet_source: DataFrame,
    score_source: DataFrame,
    rules: list[Rule],
    out_dir: str,
    checkpoint: str,
    name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Pairs of a tweets row and a score row with equal id, into ``<out_dir>/tweet_scores``.

    Both sides are kept in Spark's join state without a watermark, so a pair is emitted once,
    when the later of its two rows arrives, however far apart they are. The state holds whole posts, as
    the pairs do; to count pairs, use ``start_joined_counts``.
    """
    tweets = decoded_records(tweet_source, rules).filter(F.col("reason").isNull())
    scores = distinct_scores(score_source, ["id", "compound", "positive", "negative", "neutral"])
    pairs = tweets.join(scores, "id").select(*reports.TWEET_SCORE_COLUMNS)
    return _start(pairs, lambda batch, n: storage.write_microbatch(batch, f"{out_dir}/tweet_scores", n), checkpoint, name, trigger)


def start_joined_counts(
    tweet_source: DataFrame,
    score_source: DataFrame,
    rules: list[Rule],
    out_dir: str,
    checkpoint: str,
    name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the number of joined rows per sentiment bucket and team in ``<out_dir>/bucket_counts``, as
    posts and scores arrive in any order and at any distance.

    Instead of rows, ``<out_dir>/id_counts`` keeps how often each id has come with which team and
    with which sentiment bucket. New rows meet these counts, which gives the number of new pairs
    without building them, however often an id repeats. A micro-batch touches only the id ranges that its
    rows fall into. Each result is computed from the versions before it, so replays add nothing.
    """
    posts = decoded_records(tweet_source, rules, columns=["id", "team"]).filter(F.col("reason").isNull())
    scores = distinct_scores(score_source, ["id", "compound"])
    arrivals = posts.select("id", F.lit(False).alias("is_score"), "team", F.lit(None).cast("double").alias("sentiment_bucket")).unionByName(
        scores.select("id", F.lit(True).alias("is_score"), F.lit(None).cast("string").alias("team"), sentiment_bucket(F.col("compound")).alias("sentiment_bucket"))
    )
    keys = ["id", "is_score", "team", "sentiment_bucket"]
    ids, buckets = f"{out_dir}/id_counts", f"{out_dir}/bucket_counts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).persist()
        ranges = storage.touched_ranges(new)
        if ranges:
            old = storage.read_ranges(spark, ids, spark.createDataFrame([], ID_COUNT_SCHEMA).schema, ranges, before=batch_id)
            counts = old.withColumn("fresh", F.lit(0)).unionByName(new.withColumn("fresh", F.col("n")))
            counts = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("fresh").alias("fresh")).persist()
            # All pairs, less those of rows that were there before.
            post = counts.where("NOT is_score").select("id", "team", F.col("n").alias("p"), (F.col("n") - F.col("fresh")).alias("old_p"))
            score = counts.where("is_score").select("id", "sentiment_bucket", F.col("n").alias("s"), (F.col("n") - F.col("fresh")).alias("old_s"))
            pairs = post.join(score, "id").select("sentiment_bucket", "team", F.expr("p * s - old_p * old_s").alias("n")).where("n > 0")
            _fold(pairs, buckets, batch_id, ["sentiment_bucket", "team"])
            storage.write_ranges(counts.drop("fresh"), ids, batch_id, ranges)
            counts.unpersist()
        new.unpersist()

    return _start(arrivals, sink, checkpoint, name, trigger)


def running_tweets_per_team(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current joined rows per team, formatted as the team view."""
    counts = storage.read_latest(spark, f"{out_dir}/bucket_counts", BUCKET_COUNT_SCHEMA).groupBy("team").agg(F.sum("n").alias("n"))
    return counts.select(format_count(F.col("n")).alias("tweet_scores"), "team")


def running_sentiment_histogram(spark: SparkSession, out_dir: str, rules: list[Rule]) -> DataFrame:
    """The current sentiment bucket by team cross-tab."""
    counts = storage.read_latest(spark, f"{out_dir}/bucket_counts", BUCKET_COUNT_SCHEMA)
    return reports.crosstab(counts, "sentiment_bucket", keyword_columns(rules))


def start_watermarked_windows(
    source: DataFrame,
    rules: list[Rule],
    out_dir: str,
    checkpoint: str,
    delay: str = "10 minutes",
    name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Posts per team in one-minute windows of creation time, emitted once a window closes.

    The watermark trails the newest creation time by ``delay``; a window is final when the
    watermark passes its end, and posts created before the watermark are dropped. A creation time
    later than the arrival counts as the arrival, so a wrong clock can't close windows. Closed windows
    are appended to ``<out_dir>/windows``.
    """
    valid = decoded(source, rules, columns=["ts", "created", "team"]).filter(F.col("reason").isNull() & F.col("created").isNotNull())
    created_us = F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col("created"))
    created_ts = F.least(F.timestamp_micros(created_us), F.col("ts"))
    events = valid.withColumn("created_ts", created_ts).withWatermark("created_ts", delay)
    # Copies of a record share its time, so their state can go when the watermark passes it.
    events = events.dropDuplicates([*decode.RECORD_KEY, "created_ts"])
    counts = (
        events.groupBy(F.window("created_ts", "1 minute").alias("w"), "team")
        .agg(F.count(F.lit(1)).alias("tweet_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "team", "tweet_count")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        storage.write_microbatch(batch, f"{out_dir}/windows", batch_id)

    return _start(counts, sink, checkpoint, name, trigger)


def run_live_views(
    spark: SparkSession,
    tweet_source: DataFrame,
    score_source: DataFrame,
    rules: list[Rule],
    out_dir: str,
    polls: int = 3,
    interval_seconds: float = 1.0,
    timeout_seconds: float = 600.0,
) -> tuple[DataFrame, list[int]]:
    """Run the tweets and sentiment loads as two independent streams (own checkpoints, own
    pace) while the report views are queried repeatedly, then let both finish.

    The views read the loads' folders at every query, so each answer covers exactly the
    micro-batches that both loads have written in full. Returns the final time-series view and the row counts
    seen by the polls.
    """
    trigger = {"processingTime": "1 second"}
    tq = start_tweet_load(tweet_source, rules, out_dir, f"{out_dir}/_checkpoints/tweets", trigger=trigger)
    sq = start_sentiment_load(score_source, out_dir, f"{out_dir}/_checkpoints/sentiment", trigger=trigger)
    seen = []

    def has_rows(q: StreamingQuery) -> bool:
        return any(p.get("numInputRows", 0) > 0 for p in q.recentProgress)

    try:
        deadline = time.monotonic() + timeout_seconds
        while not (has_rows(tq) and has_rows(sq)):
            if time.monotonic() > deadline:
                raise TimeoutError(f"a load has committed nothing within {timeout_seconds} seconds")
            time.sleep(interval_seconds)
        register_report_views(spark, storage.complete_rows(f"{out_dir}/tweets"), storage.complete_rows(f"{out_dir}/tweet_sentiment"), rules)
        for _ in range(polls):
            seen.append(spark.table("tweets_per_sentiment_per_team_timeseries").count())
            time.sleep(interval_seconds)
        tq.processAllAvailable()
        sq.processAllAvailable()
    finally:
        tq.stop()
        sq.stop()
    return spark.table("tweets_per_sentiment_per_team_timeseries"), seen
