"""Authors as fans of teams and as voices that others answer and quote."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators.rules import Rule
from feedpulse.session import materialize, stored

DAMPING = 0.85


def fan_rivalries(posts: DataFrame, scores: DataFrame, rules: list[Rule]) -> DataFrame:
    """How the fans of each team talk about every team: distinct fans, posts and their mean compound.

    ``posts`` has one row per ``id`` with its ``author_id`` and ``team``, ``scores`` one ``compound`` per
    ``id``. An author is a fan of the team that most of their posts have, scored or not; between equal
    teams, the first in ``rules`` wins. Posts without an author or a team of the rules take no part.

    Posts are summed per author and team before fans are told apart, so that an author with very many
    posts brings one row per team.
    """
    teams = list(dict.fromkeys(r.label for r in rules))
    place = F.array_position(F.array(*map(F.lit, teams)), F.col("team"))
    known = posts.where(F.col("author_id").isNotNull() & F.col("team").isin(teams)).select("id", "author_id", "team")
    per_author = (
        known.join(scores.select("id", F.col("compound").cast("decimal(28,18)").alias("compound")), "id", "left")
        .groupBy("author_id", "team")
        .agg(F.count(F.lit(1)).alias("all_posts"), F.count("compound").alias("posts"), F.sum("compound").alias("total"))
    )
    favourite = F.max_by("team", F.struct("all_posts", -place)).over(Window.partitionBy("author_id"))
    return (
        per_author.withColumn("fan_team", favourite)
        .where("posts > 0")
        .groupBy("fan_team", "team")
        .agg(
            F.count(F.lit(1)).alias("fans"),
            F.sum("posts").alias("posts"),
            (F.sum("total").cast("double") / F.sum("posts")).alias("mean_compound"),
        )
    )


def citations(posts: DataFrame) -> DataFrame:
    """``(author, cited)`` once for each two authors of whom the first links to a post of the second.
    ``posts`` has one row per ``id`` with its ``author_id`` and ``linked_ids``."""
    links = posts.select(F.col("author_id").alias("author"), F.explode("linked_ids").alias("id")).distinct()
    cited = posts.select("id", F.col("author_id").alias("cited"))
    return links.hint("merge").join(cited, "id").where("author != cited").select("author", "cited").distinct()


def influential_authors(posts: DataFrame, precision: float = 2e-4) -> DataFrame:
    """Every author with the number of authors who cite them and their PageRank; ranks sum to 1.

    An author starts with one unit of attention. What reaches an author is passed on, damped, in equal
    parts to those they cite, until no author receives more than ``precision`` of a unit. All attention
    still to come is then below that part of each rank. The rank that authors without citations would
    spread evenly raises all others alike, so dividing by the sum accounts for it, and a discussion
    without circles ends after as many steps as its longest chain.

    All joins are by a shuffle: with a broadcast in each step, the authors would pass through Spark's
    driver again and again.
    """
    posts = stored(posts.where("author_id IS NOT NULL").select("id", "author_id", "linked_ids"), "influential_authors")
    links = stored(citations(posts), "influential_authors")
    shares = links.groupBy("author").agg((F.lit(DAMPING) / F.count(F.lit(1))).alias("share"))
    links = stored(links.hint("merge").join(shares, "author"), "influential_authors")
    authors = posts.select("author_id").distinct()
    passed = materialize(authors.select("author_id", F.lit(1.0).alias("attention")))
    received = passed
    while (passed.agg(F.max("attention")).first()[0] or 0.0) > precision:
        passed = materialize(
            links.hint("merge").join(passed, F.col("author") == F.col("author_id"))
            .groupBy(F.col("cited").alias("author_id"))
            .agg(F.sum(F.col("attention") * F.col("share")).alias("attention"))
        )
        received = received.unionByName(passed)
    ranks = stored(received.groupBy("author_id").agg(F.sum("attention").alias("attention")), "influential_authors")
    total = ranks.agg(F.sum("attention")).first()[0]
    cited = links.groupBy(F.col("cited").alias("author_id")).agg(F.count(F.lit(1)).alias("cited_by"))
    return ranks.hint("merge").join(cited, "author_id", "left").select(
        "author_id", F.coalesce("cited_by", F.lit(0)).alias("cited_by"), (F.col("attention") / F.lit(total)).alias("rank")
    )
