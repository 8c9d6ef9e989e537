"""Operational and audience reports beyond the five core views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.parsing import json_string
from feedpulse.functions.time import cut_to_minute, epoch_ntz
from feedpulse.operators.decode import DOC_ROOT, decode_feed
from feedpulse.operators.reports import joined_counts


def json_integer(doc: Column, path: str) -> Column:
    """The JSON integer at ``path`` as BIGINT; NULL when absent, not an integer or too large."""
    value = F.try_variant_get(doc, path, "variant")
    # A DECIMAL is a number written with a point, such as 123.0, or one beyond 64 bits.
    is_integer = F.schema_of_variant(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(is_integer, F.try_variant_get(doc, path, "bigint"))


def author_id(doc: Column) -> Column:
    """Author of a post: the integer at key ``user.id`` of its payload."""
    return json_integer(doc, f"{DOC_ROOT}.user.id")


def hashtags(doc: Column) -> Column:
    """The hashtags of a post in lower case: the non-empty strings at key ``text`` of the entries of
    its payload's list ``entities.hashtags``. NULL without such a list."""
    entries = F.try_variant_get(doc, f"{DOC_ROOT}.entities.hashtags", "array<variant>")
    return F.filter(F.transform(entries, lambda e: F.lower(json_string(e, "$.text"))), lambda t: t != "")


def hashtag_volume_per_team(tweets: DataFrame) -> DataFrame:
    """Uses of each hashtag per arrival minute and team; each use within a post counts."""
    return (
        tweets.select(cut_to_minute(F.col("ts")).alias("ts_bucket"), "team", F.explode("hashtags").alias("hashtag"))
        .groupBy("ts_bucket", "team", "hashtag").agg(F.count(F.lit(1)).alias("hashtag_count"))
    )


def score_drift_by_minute(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Mean absolute difference between two scorers per arrival minute, over all pairs of a post's
    scores. Equal scores of an id are counted before the join, so a repeated id doesn't build all pairs."""
    own = ours.groupBy("id", cut_to_minute(F.col("ts")).alias("ts_bucket"), "compound").agg(F.count(F.lit(1)).alias("_n"))
    other = theirs.groupBy("id", F.col("compound").alias("_other")).agg(F.count(F.lit(1)).alias("_m"))
    pairs = F.col("_n") * F.col("_m")
    total = F.sum(F.abs(F.col("compound") - F.col("_other")) * pairs)
    return own.join(other, "id").groupBy("ts_bucket").agg(F.sum(pairs).alias("pairs"), (total / F.sum(pairs)).alias("mean_abs_difference"))


def team_sentiment_totals(tweets: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per team over joined rows: volume, summed compound, and positive and negative row counts.

    Sums are exact decimals (order-independent) before the final conversion to DOUBLE.
    """
    t = tweets.groupBy("id", "team").agg(F.count(F.lit(1)).alias("_nt"))
    s = sentiment.groupBy("id").agg(
        F.count(F.lit(1)).alias("_ns"),
        F.sum(F.col("compound").cast("decimal(38,18)")).alias("_cs"),
        F.count_if(F.col("compound") > 0).alias("_pc"),
        F.count_if(F.col("compound") < 0).alias("_nc"),
    )
    nt = F.col("_nt")
    return (
        t.join(s, "id")
        .groupBy("team")
        .agg(
            F.sum(nt * F.col("_ns")).alias("tweet_count"),
            F.sum(nt.cast("decimal(10,0)") * F.col("_cs").cast("decimal(27,18)")).cast("double").alias("compound_sum"),
            F.sum(nt * F.col("_pc")).alias("positive_count"),
            F.sum(nt * F.col("_nc")).alias("negative_count"),
        )
    )


def minute_team_sentiment(tweets: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Joined rows per arrival minute and team, and the mean of their compound.

    Scores are summed per id before the join, as exact decimals, so a repeated id doesn't build all
    pairs and the order of rows doesn't matter."""
    t = tweets.groupBy("id", cut_to_minute(F.col("ts")).alias("ts_bucket"), "team").agg(F.count(F.lit(1)).alias("_nt"))
    s = sentiment.groupBy("id").agg(
        F.count(F.lit(1)).alias("_ns"), F.sum(F.col("compound").cast("decimal(10,6)")).cast("decimal(20,6)").alias("_cs")
    )
    pairs, total = F.sum(F.col("_nt") * F.col("_ns")), F.sum(F.col("_nt").cast("decimal(10,0)") * F.col("_cs"))
    return t.join(s, "id").groupBy("ts_bucket", "team").agg(
        pairs.alias("tweet_count"), (total.cast("double") / pairs).alias("mean_compound")
    )


def tweets_per_location(tweets: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Joined rows per team location (Los Angeles counts Clippers and Lakers)."""
    return joined_counts(tweets, sentiment, {"team_location": F.col("team_location")}, {}).select(
        "team_location", F.col("n").alias("tweet_count")
    )


def team_minute_volume(tweets: DataFrame) -> DataFrame:
    """Tweets rows per (arrival minute, team); repeated deliveries count each time."""
    return (
        tweets.groupBy(cut_to_minute(F.col("ts")).alias("ts_bucket"), "team")
        .agg(F.count(F.lit(1)).alias("tweet_count"))
    )


def retweet_totals_per_team(latest: DataFrame) -> DataFrame:
    """Per team over one row per post: rows, summed retweets (BIGINT, 0 if none) and NULL counts."""
    return latest.groupBy("team").agg(
        F.count(F.lit(1)).alias("tweet_count"),
        F.coalesce(F.sum(F.col("retweet_count").cast("bigint")), F.lit(0)).cast("bigint").alias("retweet_sum"),
        F.count_if(F.col("retweet_count").isNull()).alias("null_retweets"),
    )


def top_retweeted_per_team(latest: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most retweeted posts of each team (ties to the smaller id), ranked 1..k.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the shuffle, so each
    map task forwards at most ``k`` rows per team, however large one team is.
    """
    w = Window.partitionBy("team").orderBy(F.col("retweet_count").desc(), F.col("id").asc())
    return (
        latest.filter(F.col("retweet_count").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("team", "rank", "id", "retweet_count", "text")
    )


def sentiment_by_language(tweets: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per declared language (``lang`` of the payload) over joined rows: volume, summed compound."""
    t = tweets.groupBy("id", "lang").agg(F.count(F.lit(1)).alias("_nt"))
    s = sentiment.groupBy("id").agg(
        F.count(F.lit(1)).alias("_ns"), F.sum(F.col("compound").cast("decimal(38,18)")).alias("_cs")
    )
    return (
        t.join(s, "id")
        .groupBy("lang")
        .agg(
            F.sum(F.col("_nt") * F.col("_ns")).alias("tweet_count"),
            F.sum(F.col("_nt").cast("decimal(10,0)") * F.col("_cs").cast("decimal(27,18)")).cast("double").alias("compound_sum"),
        )
    )


def author_volume(tweets: DataFrame) -> DataFrame:
    """Per author: deliveries, distinct posts, first and last arrival. NULL authors form a group."""
    return tweets.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("id").alias("distinct_posts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def arrival_lag_histogram(tweets: DataFrame) -> DataFrame:
    """Tweets per whole minute between creation and arrival (floor; negative if created later)."""
    created_us = F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col("created"))
    lag_us = F.unix_micros(F.col("ts")) - created_us
    minute_us = F.lit(60_000_000)
    lag_minutes = ((lag_us - F.pmod(lag_us, minute_us)) / minute_us).cast("bigint")
    return (
        tweets.filter(F.col("created").isNotNull())
        .groupBy(lag_minutes.alias("lag_minutes"))
        .agg(F.count(F.lit(1)).alias("tweet_count"))
    )


def unscored_tweets(tweets: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Tweets rows whose id has no score row (every such row, repeats included)."""
    return tweets.join(sentiment.select("id"), "id", "left_anti").select("id", "ts", "team")


def orphan_scores(tweets: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Score rows whose id matches no tweets row."""
    return sentiment.join(tweets.select("id"), "id", "left_anti").select(
        "batch_id", "line_no", "id", "compound"
    )


def repeated_ids(tweets: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Post ids with more than one tweets row: deliveries, distinct payloads, first and last
    arrival, and the joined rows they produce (deliveries x score rows).

    Payloads are compared by their ``digest``, so that the JSON text doesn't reach a shuffle.
    """
    per_payload = tweets.groupBy("id", "digest").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    per_id = (
        per_payload.groupBy("id")
        .agg(
            F.sum("_n").alias("deliveries"),
            F.count(F.lit(1)).alias("distinct_payloads"),
            F.min("_first").alias("first_ts"),
            F.max("_last").alias("last_ts"),
        )
        .filter(F.col("deliveries") > 1)
    )
    scores = sentiment.groupBy("id").agg(F.count(F.lit(1)).alias("_ns"))
    return per_id.join(scores, "id", "left").select(
        "id",
        "deliveries",
        "distinct_payloads",
        "first_ts",
        "last_ts",
        (F.col("deliveries") * F.coalesce(F.col("_ns"), F.lit(0))).alias("joined_rows"),
    )


def partition_progress(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, offset range, gaps, time range and rejects."""
    per_record = (
        decode_feed(records)
        .select("topic", "partition", "offset", "timestamp", F.col("reason").isNotNull().alias("_rejected"))
        .distinct()
    )
    return (
        per_record.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.count_if("_rejected").alias("rejected"),
        )
        .select(
            "topic",
            "partition",
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
            "first_timestamp",
            "last_timestamp",
            "rejected",
        )
    )


def score_coverage_by_minute(tweets: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per arrival minute: tweets rows, rows whose id has a score, and the rest."""
    scored_ids = sentiment.select("id").distinct().withColumn("_scored", F.lit(True))
    return (
        tweets.join(scored_ids, "id", "left")
        .groupBy(cut_to_minute(F.col("ts")).alias("ts_bucket"))
        .agg(F.count(F.lit(1)).alias("tweets"), F.count_if(F.col("_scored").isNotNull()).alias("scored"))
        .withColumn("unscored", F.col("tweets") - F.col("scored"))
    )


def approx_distinct_authors_per_team(tweets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per team (HyperLogLog++, relative standard deviation ``rsd``)."""
    return tweets.groupBy("team").agg(
        F.approx_count_distinct("author_id", rsd).alias("approx_authors")
    )


def approx_compound_quantiles_per_team(tweets: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per team over joined rows: their number ``n``, and the median and 90th percentile of compound.

    Rows are counted per team and compound before they are ranked, so an id that both sides repeat
    costs its own rows and not their product. Scores have four decimals, which leaves a team at most
    20,001 values to rank; a scorer with more decimals gives more, and the same results. The values
    are those at rank ``ceil(p * n)``, without interpolation.
    """
    counts = joined_counts(tweets, sentiment, {"team": F.col("team")}, {"compound": F.col("compound")})
    team = Window.partitionBy("team")
    upto = F.sum("n").over(team.orderBy("compound").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select("team", "compound", F.sum("n").over(team).alias("total"), upto.alias("upto"))

    def value_at(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("compound")))

    return ranked.groupBy("team").agg(F.max("total").alias("n"), value_at(50).alias("q50"), value_at(90).alias("q90"))
