"""Tag posts with the first matching keyword rule.

Rules are tried in priority order and the first keyword found in the lower-cased text wins,
whatever its position in the text. Two ways to match:

* ``"substring"`` - the keyword occurs anywhere, even inside a word ("wheat" is Heat, and
  "hornets" is Nets because ``nets`` is tried first);
* ``"word"``      - the keyword is not directly preceded or followed by a letter, digit or
  underscore, which fixes both of those.

The rule chain compiles to a single CASE expression that yields the rule's index; label and
location are then read from literal arrays, so the text is scanned once per rule at most and
the whole thing stays in generated code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.rules import Rule
from feedpulse.presets import UNKNOWN

WORD_CHAR = r"[\p{L}\p{N}_]"


def _matches(lower_text: Column, keyword: str, match: str) -> Column:
    if match == "substring":
        return lower_text.contains(F.lit(keyword))
    if match == "word":
        pattern = rf"(?<!{WORD_CHAR}){re.escape(keyword)}(?!{WORD_CHAR})"
        return lower_text.contains(F.lit(keyword)) & F.regexp_like(lower_text, F.lit(pattern))
    raise ValueError(f"unknown match mode {match!r}")


def rule_index(text: Column, rules: list[Rule], match: str = "substring") -> Column:
    """0-based index of the first rule that matches ``text``; NULL when none does (or no text)."""
    lower_text = F.lower(text)
    expr = None
    for i, rule in enumerate(rules):
        cond = _matches(lower_text, rule.keyword, match)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def all_labels(text: Column, rules: list[Rule], match: str = "substring") -> Column:
    """The labels of all rules that match ``text``, each once, in the order of the rules."""
    lower_text = F.lower(text)
    return F.array_distinct(F.array_compact(F.array(*[F.when(_matches(lower_text, r.keyword, match), F.lit(r.label)) for r in rules])))


def tag(
    df: DataFrame,
    rules: list[Rule],
    text_col: str = "text",
    match: str = "substring",
    label_col: str = "team",
    location_col: str = "team_location",
) -> DataFrame:
    """Add the label and location of the first matching rule, ``Unknown`` for both otherwise."""
    idx = rule_index(F.col(text_col), rules, match)
    labels = F.array(*[F.lit(r.label) for r in rules])
    locations = F.array(*[F.lit(r.location) for r in rules])
    tmp = "__rule_index"
    return (
        df.withColumn(tmp, idx)
        .withColumn(label_col, F.coalesce(F.get(labels, F.col(tmp)), F.lit(UNKNOWN)))
        .withColumn(location_col, F.coalesce(F.get(locations, F.col(tmp)), F.lit(UNKNOWN)))
        .drop(tmp)
    )
