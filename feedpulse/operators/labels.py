"""Human sentiment labels: consensus per post, agreement with scores, threshold calibration."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.parsing import strip_space
from feedpulse.operators.latest import pick_per_key

LABELS = ("positive", "neutral", "negative")


def predicted_label(compound: Column, positive_at: float = 0.05, negative_at: float = -0.05) -> Column:
    """positive at or above ``positive_at``, negative at or below ``negative_at``, else neutral."""
    return (
        F.when(compound >= positive_at, F.lit("positive"))
        .when(compound <= negative_at, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def consensus_labels(labels: DataFrame) -> DataFrame:
    """One row per post with at least one counted label: ``votes`` and the majority ``label``
    (``tie`` when two or more labels share the top count).

    Labels are trimmed and lower-cased; NULL labels are ignored; each annotator's latest label
    for a post counts (latest ``labeled_at``, then larger ``label_id``).
    """
    normalised = labels.select(
        "post_id", "annotator", "label_id", "labeled_at", F.lower(strip_space(F.col("label"))).alias("label")
    ).filter(F.col("label").isNotNull())
    latest = pick_per_key(
        normalised, ["post_id", "annotator"], ["labeled_at", "label_id"], columns=["post_id", "annotator", "label"]
    )
    per_label = latest.groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("n"))
    # At most one entry per distinct label value of a post, so the list stays small.
    ranked = per_label.groupBy("post_id").agg(
        F.sum("n").alias("votes"), F.sort_array(F.collect_list(F.struct("n", "label")), asc=False).alias("_r")
    )
    top, second = F.get(F.col("_r"), 0), F.get(F.col("_r"), 1)
    tie = second.isNotNull() & (second["n"] == top["n"])
    return ranked.select(
        "post_id", "votes", F.when(tie, F.lit("tie")).otherwise(top["label"]).alias("label")
    )


def label_agreement(
    consensus: DataFrame, sentiment: DataFrame, positive_at: float = 0.05, negative_at: float = -0.05
) -> DataFrame:
    """Confusion table of consensus labels (ties left out) against labels predicted from each
    score row of the same post."""
    pairs = consensus.filter(F.col("label") != "tie").join(
        sentiment.select(F.col("id").alias("post_id"), "compound"), "post_id"
    )
    return pairs.groupBy(
        "label", predicted_label(F.col("compound"), positive_at, negative_at).alias("predicted")
    ).agg(F.count(F.lit(1)).alias("pairs"))


def threshold_grid(low: str = "-0.5", high: str = "0.5", step: str = "0.05") -> list[float]:
    """Candidate thresholds, computed in decimals so that 0.05 steps land on exact values."""
    values, v = [], Decimal(low)
    while v <= Decimal(high):
        values.append(float(v))
        v += Decimal(step)
    return values


def calibrate_thresholds(pairs: DataFrame, grid: list[float] | None = None) -> DataFrame:
    """The (lo, hi) thresholds, lo <= hi from ``grid``, that make the most (label, compound)
    pairs agree: positive with compound >= hi, negative with compound <= lo, neutral strictly
    between. Ties go to the narrowest band, then the smallest lo. Without pairs, ``agreement`` is null.

    One pass over the pairs computes, for every grid value g, how many positive pairs are >= g,
    negative pairs <= g, and neutral pairs < g and <= g. Every candidate's agreement follows
    from those counts, so the candidates are scored on a single small row, not against the data.
    """
    g = grid or threshold_grid()
    c, lab = F.col("compound"), F.col("label")
    n = len(g)
    counts = pairs.agg(
        F.count(F.lit(1)).alias("total"),
        F.array(*[F.count_if((lab == "positive") & (c >= v)) for v in g]).alias("P"),
        F.array(*[F.count_if((lab == "negative") & (c <= v)) for v in g]).alias("N"),
        F.array(*[F.count_if((lab == "neutral") & (c < v)) for v in g]).alias("A"),
        F.array(*[F.count_if((lab == "neutral") & (c <= v)) for v in g]).alias("B"),
    )
    P, N, A, B = (F.col(x) for x in "PNAB")

    def candidate(j: Column, k: Column) -> Column:
        neutral = F.when(j < k, F.get(A, k) - F.get(B, j)).otherwise(F.lit(0))
        agree = F.get(P, k) + F.get(N, j) + neutral
        return F.struct((-agree).alias("neg_agree"), (k - j).alias("width"), j.alias("j"), k.alias("k"))

    candidates = F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda j: F.transform(F.sequence(j, F.lit(n - 1)), lambda k: candidate(j, k)))
    )
    best = counts.select("total", F.get(F.sort_array(candidates), 0).alias("best"))
    grid_values = F.array(*[F.lit(v) for v in g])
    return best.select(
        F.get(grid_values, F.col("best.j")).alias("lo"),
        F.get(grid_values, F.col("best.k")).alias("hi"),
        F.try_divide(-F.col("best.neg_agree"), "total").alias("agreement"),
    )
