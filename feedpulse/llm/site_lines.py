"""Removal of lines that repeat over the pages of a site: menus, notices and other boilerplate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.documents import without


def drop_site_lines(
    pages: DataFrame, site_column: str = "source", text_column: str = "text", ratio: float = 0.1, least: int = 5
) -> DataFrame:
    """Every page without the lines that stand on at least ``ratio`` of the site's pages and on
    at least ``least`` of them; ``n_dropped`` counts the lines that a page has lost. A site with
    fewer pages than that loses the lines that stand on all of them, if it has two or more.

    Pages count once per line, however often they repeat it, and equal rows are separate pages.
    Lines end at line feeds and are compared whole; blank lines always stay. A null text stays
    null and is no page of its site; pages with a null site form a site of their own. An input
    column named ``n_dropped`` is replaced.

    Only hashes of lines are shuffled to be counted. A site can have at most its mean number of
    lines per page divided by ``ratio`` such lines, which bounds the list that meets its pages.
    """
    pages = without(pages, "n_dropped")
    site, lines = F.col(site_column), F.split(F.col(text_column), "\n", -1)
    hashes = F.array_distinct(F.transform(F.filter(lines, lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x)))
    texts = pages.where(F.col(text_column).isNotNull())
    totals = texts.groupBy(site.alias("site")).agg(F.count("*").alias("pages"))
    counts = texts.select(site.alias("site"), F.explode(hashes).alias("line")).groupBy("site", "line").count()
    common = (
        counts.where(F.col("count") >= min(least, 2)).alias("c")
        .join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
        .where((F.col("count") >= F.col("pages") * ratio) & (F.col("count") >= F.least("pages", F.lit(least))))
        .groupBy(F.col("c.site").alias("__site")).agg(F.collect_list("line").alias("__lines"))
    )
    joined = pages.join(common, site.eqNullSafe(F.col("__site")), "left")
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("__lines", F.xxhash64(x)))
    kept = F.when(F.col("__lines").isNull(), lines).otherwise(kept)
    return (
        joined.withColumn("__kept", kept)
        .withColumn("n_dropped", F.coalesce(F.size(lines) - F.size("__kept"), F.lit(0)))
        .withColumn(text_column, F.array_join("__kept", "\n"))
        .select(*[f"`{c}`" for c in pages.columns], "n_dropped")
    )
