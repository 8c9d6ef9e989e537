"""Physical plans: co-located joins, pruned scans, no Python in the hot path, broadcast lexicon."""

from __future__ import annotations

from feedpulse.plans import layout, reports, scoring


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_tables_join_without_exchange(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(layout.cluster_tables_by_id(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_reports_over_stored_tables_do_not_read_the_payload(spark, sf0001):
    df = layout.feed_to_histogram(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scans and not any("tweet:" in line for line in scans)


def test_no_python_evaluation_in_the_jobs(spark, sf0001):
    for df in (
        reports.sentiment_histogram(spark, sf0001),
        reports.tweet_scores(spark, sf0001),
        scoring.score_tweets(spark, sf0001),
    ):
        plan = executed_plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


def test_lexicon_is_broadcast(spark, sf0001):
    plan = executed_plan(scoring.score_tweets(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 4


def test_top_k_is_limited_per_task_before_the_shuffle(spark, sf0001):
    from feedpulse.plans import analytics

    plan = executed_plan(analytics.top_retweeted_per_team(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_a_hot_post_id_is_counted_without_building_its_pairs(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from feedpulse.operators import reports as ops

    # Rows made up for the test: one post id delivered 2,000 times and scored 2,000 times.
    k = 2000
    tweets = spark.range(k).select(
        F.lit(7).cast("bigint").alias("id"),
        F.lit(dt.datetime(2026, 4, 18, 12, 0)).alias("ts"),
        F.lit("Lakers").alias("team"),
    ).union(spark.createDataFrame([(8, dt.datetime(2026, 4, 18, 12, 0), "Heat")], "id bigint, ts timestamp, team string"))
    scores = spark.range(k).select(F.lit(7).cast("bigint").alias("id"), F.lit(0.5).alias("compound")).union(
        spark.createDataFrame([(8, -0.2)], "id bigint, compound double")
    )
    got = {r["team"]: r["tweet_scores"] for r in ops.tweets_per_team(tweets, scores).collect()}
    assert got == {"Lakers": "4,000,000", "Heat": "1"}
    plan = executed_plan(ops.tweets_per_team(tweets, scores))
    assert "HashAggregate" in plan


def test_the_parsed_payload_does_not_shrink_the_size_that_joins_are_planned_by(spark):
    from feedpulse.operators import decode
    from feedpulse.operators.rules import preset_rules

    size = lambda df: int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    records = spark.range(1000).selectExpr(
        "cast(null as binary) key", "cast(concat(id, '\\t', '{}') as binary) value", "'t' topic", "0 partition",
        "id offset", "timestamp '2026-01-01' timestamp", "0 timestampType",
    )
    posts = decode.tweets_with_record_key(records, preset_rules(), columns=["id", "text"])
    assert size(posts) > size(records) / 10


def test_a_sample_does_not_broadcast_many_posts(spark):
    from feedpulse.operators import decode, reports as ops
    from feedpulse.operators.rules import preset_rules

    records = spark.range(1000).selectExpr(
        "cast(null as binary) key", "cast(concat(id, '\\t', '{}') as binary) value", "'t' topic", "0 partition",
        "id offset", "timestamp '2026-01-01' timestamp", "0 timestampType",
    )
    scores = spark.range(1000).selectExpr("id", "0D compound", "0D positive", "1D neutral", "0D negative")
    posts = decode.tweets_with_record_key(records, preset_rules(), columns=["id", "text"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")
    try:
        plan = ops.sample_scored(posts, scores)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_posts_and_scores_are_never_gathered_for_a_broadcast(spark):
    from feedpulse.operators import reports as ops

    posts = spark.range(9).selectExpr(
        "id", "'' tweet", "'' text", "0 retweet_count", "timestamp '2026-01-01' ts", "'Heat' team"
    )
    scores = spark.range(9).selectExpr("id", "0D compound", "0D positive", "1D neutral", "0D negative")
    for job in (ops.sample_scored, ops.tweet_scores, ops.tweets_per_team):
        plan = job(posts, scores)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_posts_are_classified_in_one_pass_over_the_feed(spark, sf0001):
    from feedpulse.plans import labels

    plan = labels.train_sentiment_classifier(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet [value#") == 1
