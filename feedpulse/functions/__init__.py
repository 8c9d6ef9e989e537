"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDF),
so they stay inside whole-stage code generation."""

from feedpulse.functions.numbers import (
    format_count,
    legacy_count_value,
    sentiment_bucket,
)
from feedpulse.functions.parsing import (
    decimal_number,
    integer_text,
    json_number,
    json_string,
    numeric_text,
    strip_space,
)
from feedpulse.functions.text import delete_line_feeds
from feedpulse.functions.time import (
    cut_to_minute,
    cut_to_second,
    epoch_seconds_to_ntz,
    minute_of_ntz,
)

__all__ = [
    "cut_to_minute",
    "cut_to_second",
    "decimal_number",
    "delete_line_feeds",
    "epoch_seconds_to_ntz",
    "format_count",
    "integer_text",
    "json_number",
    "json_string",
    "legacy_count_value",
    "minute_of_ntz",
    "numeric_text",
    "sentiment_bucket",
    "strip_space",
]
