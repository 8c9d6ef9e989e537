"""What people discuss, with whom and in which words: threads of posts, copied texts, matchups of
teams and the words behind their sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.parsing import UNICODE_SPACE
from feedpulse.operators.analytics import json_integer
from feedpulse.operators.components import components
from feedpulse.operators.decode import doc_path
from feedpulse.operators.sentiment import STRIP_PUNCTUATION
from feedpulse.presets import UNKNOWN
from feedpulse.session import stored


def linked_ids(doc: Column) -> Column:
    """The ids of the posts that a post answers and quotes, as far as its payload has them."""
    return F.array_compact(
        F.array(json_integer(doc, doc_path("in_reply_to_status_id")), json_integer(doc, doc_path("quoted_status.id")))
    )


def reply_threads(posts: DataFrame) -> DataFrame:
    """Threads of at least two posts that reply and quote links connect, in either direction and over
    any number of steps: the smallest id, the number of posts and of those about no known team, and the
    teams of the others.

    ``posts`` has one row per ``id`` with its ``team`` and ``linked_ids``. Posts that only others link
    to connect them, but don't count.
    """
    posts = stored(posts.select("id", "team", "linked_ids"), "reply_threads")
    links = posts.select(F.col("id").alias("a"), F.explode("linked_ids").alias("b"))
    known = F.when(F.col("team") != UNKNOWN, F.col("team"))
    return (
        posts.join(components(links), F.col("id") == F.col("node"))
        .groupBy("component")
        .agg(
            F.min("id").alias("thread_id"),
            F.count(F.lit(1)).alias("posts"),
            F.count_if(known.isNull()).alias("unknown_posts"),
            F.sort_array(F.collect_set(known)).alias("teams"),
        )
        .where("posts > 1")
        .drop("component")
    )


def team_volume_spikes(volume: DataFrame) -> DataFrame:
    """Each team's tweets per minute next to those of its last hour, and the ratio of the minute to that
    hour's mean minute; null after an hour without any.

    The window is a range of time, so minutes without a row count as 0. It runs over one row per minute
    and team, as ``analytics.team_minute_volume`` gives them, not over tweets.
    """
    minute = F.unix_seconds("ts_bucket")
    last_hour = Window.partitionBy("team").orderBy(minute).rangeBetween(-3600, -60)
    before = F.coalesce(F.sum("tweet_count").over(last_hour), F.lit(0))
    return volume.select("ts_bucket", "team", "tweet_count", before.alias("last_hour_count")).withColumn(
        "ratio", F.try_divide(F.col("tweet_count") * 60, "last_hour_count")
    )


def team_matchups(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """Posts that name two teams, by pair of teams, and how many of them are positive and negative.

    ``posts`` has an ``id`` and the ``teams`` that the post names, in the order of their rules; ids may
    repeat. ``scores`` has one ``compound`` per id. A post has a pair for any two of its teams, so the
    number of rules bounds the pairs of a post."""
    rest = lambda i: F.slice("teams", i + 2, F.size("teams"))
    pairs = F.transform("teams", lambda a, i: F.transform(rest(i), lambda b: F.struct(a.alias("team_a"), b.alias("team_b"))))
    named = posts.where(F.size("teams") > 1).select("id", F.inline(F.flatten(pairs))).distinct()
    return (
        named.join(scores.select("id", "compound"), "id", "left")
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("compound") > 0).alias("positive_posts"),
            F.count_if(F.col("compound") < 0).alias("negative_posts"),
        )
    )


def team_sentiment_words(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The lexicon tokens that are used about each team, with the number of posts that use them.

    ``lexicon`` has one ``valence`` per ``token``. A word between white space uses the token that equals
    it in lower case; if there is none, the one that equals it without punctuation at its ends. So ``:)``
    stays a token, and ``WIN!!`` is ``win``. A post counts once per token, however often it is delivered.
    """
    words = F.array_distinct(F.split(F.lower("text"), f"{UNICODE_SPACE}+"))
    rows = tweets.select("id", "team", F.explode(words).alias("word")).where("word != ''")
    rows = rows.withColumn("bare", F.regexp_replace("word", STRIP_PUNCTUATION, ""))
    whole = lexicon.select(F.col("token").alias("whole"), F.col("valence").alias("whole_valence"))
    bare = lexicon.select("token", "valence")
    # A word that is a token itself has no second lookup: a null key never matches.
    found = rows.join(whole, F.col("word") == F.col("whole"), "left").join(
        bare, F.when(F.col("whole").isNull(), F.col("bare")) == F.col("token"), "left"
    )
    token, valence = F.coalesce("whole", "token"), F.coalesce("whole_valence", "valence")
    used = found.select("team", token.alias("token"), valence.alias("valence"), "id").where("token IS NOT NULL").distinct()
    return used.groupBy("team", "token", "valence").agg(F.count(F.lit(1)).alias("posts")).select("team", "token", "posts", "valence")


def text_template(text: Column) -> Column:
    """A text in lower case without links and with single spaces, so that copies of it are equal."""
    without_links = F.regexp_replace(F.lower(text), r"https?://\P{IsWhite_Space}*", "")
    return F.trim(F.regexp_replace(without_links, f"{UNICODE_SPACE}+", " "))


def copied_posts(tweets: DataFrame) -> DataFrame:
    """Texts that several posts share but for case, links and spacing: how many posts and authors have
    them, and from when to when.

    Distinct ids and authors are counted in two steps, of which the first deals rows by text and id, so
    even a text that makes up half the feed is spread over all tasks.
    """
    return (
        tweets.groupBy("template")
        .agg(
            F.count_distinct("id").alias("posts"),
            F.count_distinct("author_id").alias("authors"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where("template != '' AND posts > 1")
    )
