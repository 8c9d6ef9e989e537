"""What an author left in stored posts: their own posts, and quotes of them in the posts of others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.analytics import author_id, json_integer
from feedpulse.operators.decode import DOC_ROOT, doc_path, evaluate_once


def parsed_posts(tweets: DataFrame) -> DataFrame:
    """Tweets rows with their payload as ``doc``."""
    return evaluate_once(tweets, "doc", F.try_parse_json(F.concat(F.lit("["), F.col("tweet"), F.lit("]"))))


def posts_of(tweets: DataFrame, author: int) -> DataFrame:
    """The distinct ids under which the author has posted."""
    return parsed_posts(tweets).where(author_id(F.col("doc")) == author).select("id").distinct()


def mark_posts(tweets: DataFrame, ids: DataFrame, author: int) -> DataFrame:
    """Parsed tweets rows with ``erased`` (the id is among the author's ``ids``) and ``changed`` (another
    post that quotes one of these ids or the author)."""
    doc = F.col("doc")
    rows = parsed_posts(tweets).withColumns({
        "quoted_id": json_integer(doc, doc_path("quoted_status.id")),
        "quotes_author": F.coalesce(json_integer(doc, doc_path("quoted_status.user.id")) == author, F.lit(False)),
    })
    own = ids.select(F.col("id").alias("own_id"))
    quoted = ids.select(F.col("id").alias("own_quoted"))
    # Posts without a quote are dealt by their own id, as null keys would all meet in one task.
    rows = rows.join(own, F.col("id") == F.col("own_id"), "left").join(
        quoted, F.coalesce("quoted_id", "id") == F.col("own_quoted"), "left"
    )
    erased = F.col("own_id").isNotNull()
    quotes = F.col("quotes_author") | (F.col("quoted_id").isNotNull() & F.col("own_quoted").isNotNull())
    return rows.withColumns({"erased": erased, "changed": ~erased & quotes})


def without_key(doc: Column, key: str) -> Column:
    """The JSON text of a payload without one of its top-level keys; the rest keeps its meaning."""
    entries = F.try_variant_get(doc, DOC_ROOT, "map<string,variant>")
    return F.to_json(F.map_filter(entries, lambda name, _: name != key))
