"""Posts whose score doesn't come in time, watched over the streams of posts and scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.operators import score_lines
from feedpulse.streaming import storage
from feedpulse.streaming.loads import _start, decoded

WAITS = "id bigint, first struct<timestamp:timestamp,partition:int,offset:bigint,has_text:boolean>, scored_at timestamp"


def start_score_waits(
    tweet_source: DataFrame,
    score_source: DataFrame,
    out_dir: str,
    checkpoint: str,
    name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep in ``<out_dir>/score_waits`` for each id its first delivery and when its first score was loaded.

    Both are minima, so copies, replays and the order in which the streams deliver their rows change
    nothing, and Spark keeps no state. A micro-batch touches only the id ranges that its rows fall into.
    """
    posts = decoded(tweet_source, None, columns=["id", "text"]).where("reason IS NULL").select(
        "id", F.struct("timestamp", "partition", "offset", F.col("text").isNotNull().alias("has_text")).alias("first"),
        F.lit(None).cast("timestamp").alias("scored_at"),
    )
    scores = score_lines.parse_score_lines(score_source).where("reason IS NULL").select(
        "id", F.lit(None).cast(posts.schema["first"].dataType).alias("first"), F.col("loaded_at").alias("scored_at")
    )
    path = f"{out_dir}/score_waits"

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.min("first").alias("first"), F.min("scored_at").alias("scored_at"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = earliest(batch).persist()
        ranges = storage.touched_ranges(new)
        if ranges:
            old = storage.read_ranges(batch.sparkSession, path, new.schema, ranges, before=batch_id)
            storage.write_ranges(earliest(old.unionByName(new)), path, batch_id, ranges)
        new.unpersist()

    return _start(posts.unionByName(scores), sink, checkpoint, name, trigger)


def overdue_posts(
    spark: SparkSession, out_dir: str, wait: dt.timedelta = dt.timedelta(minutes=10), now: dt.datetime | None = None
) -> DataFrame:
    """Each post with text that had no score when ``wait`` had passed since its first delivery.

    A score exactly at that moment is in time; a later one doesn't take the post back. ``now`` leaves out
    posts whose wait isn't over by then; without it, every wait counts as over.
    """
    waits = storage.read_ranges(spark, f"{out_dir}/score_waits", spark.createDataFrame([], WAITS).schema)
    due = F.col("first.timestamp") + F.lit(wait)
    overdue = waits.where(F.col("first.has_text") & (F.col("scored_at").isNull() | (F.col("scored_at") > due)))
    if now is not None:
        overdue = overdue.where(due < F.lit(now))
    return overdue.select("id", F.col("first.timestamp").alias("arrived_at"))
