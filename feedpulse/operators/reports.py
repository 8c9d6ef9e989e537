"""Reports over the join of tweets and their sentiment scores.

``tweet_scores`` is the inner equi-join on post id: an id with k tweets rows and m score rows
yields k*m rows. Reports that only count joined rows never build that product. Each side is
first reduced to one row per (id, grouping values) with its row count, using Spark's partial
(map-side) aggregation, and the join multiplies the two counts. A post id delivered a million
times then costs a million input rows, not a million squared joined rows, and no task receives
more than one row per (id, group) from each map task.

All joins of posts and scores ask for a merge join. Spark knows the size of either side only from
compressed files, in which score lines take a fraction of their rows' memory, and would otherwise
gather all of them on its driver for a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.numbers import format_count, legacy_count_value, sentiment_bucket
from feedpulse.functions.text import delete_line_feeds
from feedpulse.functions.time import cut_to_minute, minute_of_ntz

TWEET_SCORE_COLUMNS = [
    "id",
    "tweet",
    "text",
    "retweet_count",
    "ts",
    "team",
    "compound",
    "positive",
    "negative",
    "neutral",
]


def tweet_scores(tweets: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Every (tweets row, score row) pair with equal id; ids on one side only drop out."""
    scores = sentiment.select("id", "compound", "positive", "negative", "neutral")
    return tweets.join(scores.hint("merge"), "id", "inner").select(*TWEET_SCORE_COLUMNS)


def joined_counts(
    tweets: DataFrame,
    sentiment: DataFrame,
    tweet_groups: dict[str, Column],
    score_groups: dict[str, Column],
) -> DataFrame:
    """Number of ``tweet_scores`` rows per combination of grouping values, as column ``n``.

    ``tweet_groups`` are computed from tweets rows, ``score_groups`` from score rows. Equivalent
    to grouping the full join, but each side is pre-aggregated per id first (see module doc).
    """
    t = (
        tweets.select("id", *[c.alias(k) for k, c in tweet_groups.items()])
        .groupBy("id", *tweet_groups)
        .agg(F.count(F.lit(1)).alias("_nt"))
    )
    s = (
        sentiment.select("id", *[c.alias(k) for k, c in score_groups.items()])
        .groupBy("id", *score_groups)
        .agg(F.count(F.lit(1)).alias("_ns"))
    )
    return (
        t.join(s.hint("merge"), "id", "inner")
        .groupBy(*tweet_groups, *score_groups)
        .agg(F.sum(F.col("_nt") * F.col("_ns")).alias("n"))
    )


def crosstab(
    counts: DataFrame,
    row_key: str,
    columns: list[tuple[str, str]],
    label_col: str = "team",
    weight_col: str = "n",
) -> DataFrame:
    """One row per ``row_key`` value, one BIGINT column per ``(name, label)``: summed weight of
    rows with that label, 0 if none, sorted by ``row_key``.

    Conditional sums rather than ``pivot``: the columns are fixed by the rule set (not by the
    data), empty cells are 0 rather than NULL, a key whose rows carry only unlisted labels
    still gets its row of zeros, and the whole table is a single aggregation.
    """
    w = F.col(weight_col)
    aggs = [
        F.sum(F.when(F.col(label_col) == F.lit(label), w).otherwise(F.lit(0))).cast("bigint").alias(name)
        for name, label in columns
    ]
    return counts.groupBy(row_key).agg(*aggs).orderBy(row_key)


def tweets_per_team(tweets: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Joined rows per team, count shown with thousands separators."""
    counts = joined_counts(tweets, sentiment, {"team": F.col("team")}, {})
    return counts.select(format_count(F.col("n")).alias("tweet_scores"), "team")


def team_bucket_minute_counts(tweets: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Joined rows per (arrival minute, sentiment bucket, team) as ``n``."""
    return joined_counts(
        tweets,
        sentiment,
        {"ts_bucket": cut_to_minute(F.col("ts")), "team": F.col("team")},
        {"sentiment_bucket": sentiment_bucket(F.col("compound"))},
    )


def sentiment_timeseries(tweets: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Joined rows per minute, sentiment bucket and team, count shown with separators."""
    return team_bucket_minute_counts(tweets, sentiment).select(
        "ts_bucket",
        "sentiment_bucket",
        format_count(F.col("n")).alias("tweet_volume"),
        "team",
    )


def sentiment_histogram(
    tweets: DataFrame, sentiment: DataFrame, columns: list[tuple[str, str]]
) -> DataFrame:
    """Sentiment bucket by team cross-tab of joined rows (true counts)."""
    counts = joined_counts(
        tweets,
        sentiment,
        {"team": F.col("team")},
        {"sentiment_bucket": sentiment_bucket(F.col("compound"))},
    )
    return crosstab(counts, "sentiment_bucket", columns)


def sentiment_histogram_legacy_counts(
    tweets: DataFrame, sentiment: DataFrame, columns: list[tuple[str, str]]
) -> DataFrame:
    """Sentiment histogram summed from the formatted per-minute volumes, read back leniently.

    Each (minute, bucket, team) count of 1,000 or more contributes only its leading digit group,
    as when an engine coerces '1,234' to 1.
    """
    counts = team_bucket_minute_counts(tweets, sentiment).withColumn(
        "n", legacy_count_value(format_count(F.col("n")))
    )
    return crosstab(counts, "sentiment_bucket", columns)


def timeseries_histogram(
    tweets: DataFrame,
    sentiment: DataFrame,
    columns: list[tuple[str, str]],
    time_col: str = "ts",
    bucket_name: str = "ts_bucket",
) -> DataFrame:
    """Minute by team cross-tab of joined rows. ``time_col`` picks arrival (``ts``) or creation
    (``created``) time; rows with a NULL time are left out."""
    col = F.col(time_col)
    minute = minute_of_ntz(col) if time_col == "created" else cut_to_minute(col)
    counts = joined_counts(
        tweets.filter(col.isNotNull()), sentiment, {bucket_name: minute, "team": F.col("team")}, {}
    )
    return crosstab(counts, bucket_name, columns)


def sample_scored(tweets: DataFrame, sentiment: DataFrame, n: int = 10, seed: int | None = None) -> DataFrame:
    """``n`` joined rows drawn uniformly without replacement, line feeds removed from the text.
    A ``seed`` makes the draw depend on the rows alone, so it repeats on any cluster. Equal rows are then
    drawn together, unless ``tweets`` and ``sentiment`` have further columns that tell them apart.

    Ordering by a random number and keeping the first ``n`` plans as a top-k: each task keeps
    its own best ``n`` and only those reach the final merge, so no full sort happens.
    """
    joined = tweets.join(sentiment.hint("merge"), "id", "inner")
    drawn = F.rand() if seed is None else F.xxhash64(F.lit(seed), *joined.columns)
    return (
        joined
        .select(
            delete_line_feeds(F.col("text")).alias("text"),
            "positive",
            "neutral",
            "negative",
            drawn.alias("_r"),
        )
        .orderBy("_r")
        .limit(n)
        .drop("_r")
    )
