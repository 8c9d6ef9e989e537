"""Text cleanup for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delete_line_feeds(text: Column) -> Column:
    """Delete every line feed (U+000A), inserting nothing. Other characters stay; NULL stays NULL."""
    return F.replace(text, F.lit("\n"), F.lit(""))

