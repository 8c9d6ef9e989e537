"""Versions of posts over their deliveries, with the time each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import stored


def post_history(deliveries: DataFrame) -> DataFrame:
    """Every version of each post: its number, when it was valid, its text and retweet count, and how
    many deliveries have it. ``valid_to`` is null for the last version.

    ``deliveries`` has one row per delivery, with ``id``, ``timestamp``, ``partition``, ``offset`` (their
    order), ``text`` and ``retweet_count``. A delivery starts a version if either value differs from the
    delivery before; null equals null.

    A post that is delivered very often is cut into hours, and each hour into runs of equal deliveries.
    Only the first and last values of the hours are compared in one place per post, so no task has to
    sort all deliveries of a post.
    """
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    rows = deliveries.select("id", hour, "timestamp", "partition", "offset", F.struct("text", "retweet_count").alias("value"))
    in_order = Window.partitionBy("id", "hour").orderBy("timestamp", "partition", "offset")
    changed = ~F.col("value").eqNullSafe(F.lag("value").over(in_order))
    runs = (
        rows.withColumn("changed", changed.cast("int"))
        .withColumn("run", F.sum("changed").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "hour", "run")
        .agg(F.min("timestamp").alias("start"), F.first("value").alias("value"), F.count(F.lit(1)).alias("deliveries"))
    )
    runs = stored(runs, "post_history")

    hours = runs.groupBy("id", "hour").agg(
        F.max("run").alias("runs"), F.min_by("value", "run").alias("first"), F.max_by("value", "run").alias("last")
    )
    by_hour = Window.partitionBy("id").orderBy("hour")
    hours = hours.withColumn("continues", F.col("first").eqNullSafe(F.lag("last").over(by_hour)).cast("int"))
    up_to_here = F.sum(F.col("runs") - F.col("continues")).over(by_hour.rowsBetween(Window.unboundedPreceding, 0))
    hours = hours.select("id", "hour", (up_to_here - F.col("runs")).alias("before"))

    # Each run also tells the version before it when that one ended.
    version = F.col("before") + F.col("run")
    own = F.struct(version.alias("version"), F.col("start").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), "value", "deliveries")
    previous = F.struct(
        (version - 1).alias("version"), F.lit(None).cast("timestamp").alias("valid_from"), F.col("start").alias("valid_to"),
        F.lit(None).alias("value"), F.lit(0).cast("long").alias("deliveries"),
    )
    return (
        runs.join(hours, ["id", "hour"])
        .select("id", F.inline(F.array(own, previous)))
        .where("version > 0")
        .groupBy("id", F.col("version").cast("int").alias("version"))
        .agg(
            F.min("valid_from").alias("valid_from"), F.min("valid_to").alias("valid_to"),
            F.first("value", ignorenulls=True).alias("value"), F.sum("deliveries").alias("deliveries"),
        )
        .select("id", "version", "valid_from", "valid_to", "value.text", "value.retweet_count", "deliveries")
    )
