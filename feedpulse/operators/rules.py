"""Keyword rule sets: a small, ordered configuration read from a rule table or a preset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse import presets


@dataclass(frozen=True)
class Rule:
    keyword: str
    label: str
    location: str


def preset_rules(preset: list[tuple[str, str, str]] = presets.TEAMS) -> list[Rule]:
    return [Rule(k, lab, loc) for k, lab, loc in preset]


def load_rules(rules: DataFrame, rule_set: str = presets.TEAMS_RULE_SET) -> list[Rule]:
    """The rules of one set, in ascending priority.

    A rule set is configuration that people write; it is read once at planning time and compiled
    into the query as literals.
    """
    rows = (
        rules.filter(F.col("rule_set") == rule_set)
        .select("priority", "rule_id", "keyword", "label", "location")
        .orderBy("priority", "rule_id")
        .collect()
    )
    if not rows:
        raise ValueError(f"rule set {rule_set!r} has no rules")
    return [Rule(r["keyword"], r["label"], r["location"]) for r in rows]


def keyword_columns(rules: list[Rule]) -> list[tuple[str, str]]:
    """``(column name, label)`` per rule, for cross-tab reports: ``<keyword>_tweets``."""
    return [(f"{r.keyword}_tweets", r.label) for r in rules]
