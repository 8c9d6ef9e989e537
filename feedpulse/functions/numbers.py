"""Numeric report columns: sentiment buckets and formatted counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sentiment_bucket(compound: Column) -> Column:
    """Compound score truncated toward zero to one decimal, via its four-place decimal value.

    -0.19 -> -0.1, -0.05 -> 0.0, 0.0999 -> 0.0, 0.7 -> 0.7, 1 -> 1.0. Working in decimals keeps
    0.7 and -0.7 in their own bucket, gives 21 buckets in [-1, 1], and never yields -0.0.
    """
    four_places = compound.try_cast("decimal(10,4)")
    tenths = (four_places * F.lit(10)).cast("bigint")
    return tenths.cast("double") / F.lit(10.0)


def format_count(n: Column) -> Column:
    """A count as base-10 text with a comma between groups of three digits: '1,234'."""
    return F.format_number(n, 0)


def legacy_count_value(formatted: Column) -> Column:
    """A formatted count read back the lenient way: the integer before the first comma.

    '999' -> 999, '1,234' -> 1, '12,000' -> 12. Reproduces the undercount of engines that
    coerce such text to a number when summing it.
    """
    return F.substring_index(formatted, ",", 1).try_cast("bigint")
