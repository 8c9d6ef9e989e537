"""Lenient-but-exact parsing of text fields and JSON values.

Spark runs with ANSI mode on, where a plain cast of bad text raises. Every parser here
validates the text with a pattern first and converts with ``try_cast``, so malformed input
becomes NULL (or a rejection reason) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: the Unicode White_Space characters plus the ASCII information separators
# (U+001C to U+001F), the same set Python's str.split() and str.strip() use.
SPACE_CHARS = r"\p{IsWhite_Space}\x{1c}-\x{1f}"
SPACE = f"[{SPACE_CHARS}]"
UNICODE_SPACE = r"[\p{IsWhite_Space}]"
NON_SPACE = f"[^{SPACE_CHARS}]"

INTEGER_PATTERN = rf"^{SPACE}*([+-]?[0-9]+){SPACE}*$"
NUMBER_PATTERN = rf"^{SPACE}*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?){SPACE}*$"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space (see ``SPACE``)."""
    return F.regexp_replace(col, rf"^{SPACE}+|{SPACE}+$", "")


def integer_text(col: Column) -> Column:
    """Base-10 integer text within 64 bits, surrounding white space allowed, else NULL."""
    return F.nullif(F.regexp_extract(col, INTEGER_PATTERN, 1), F.lit("")).try_cast("bigint")


def numeric_text(col: Column) -> Column:
    """The number in a finite decimal text (exponent allowed) as text, else NULL.

    Excludes what ``CAST`` would also accept but is not a decimal number: ``NaN``,
    ``Infinity`` and type suffixes such as ``1d``.
    """
    return F.nullif(F.regexp_extract(col, NUMBER_PATTERN, 1), F.lit(""))


def decimal_number(col: Column, precision: int = 38, scale: int = 9) -> Column:
    """A finite decimal text as an exact decimal, NULL if it is not one or does not fit."""
    return numeric_text(col).try_cast(f"decimal({precision},{scale})")


def json_string(doc: Column, path: str) -> Column:
    """The string at ``path`` of a parsed JSON document (VARIANT); NULL if absent or not a string."""
    value = F.try_variant_get(doc, path, "variant")
    return F.when(
        F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(doc, path, "string")
    )


def json_number(doc: Column, path: str, precision: int = 38, scale: int = 9) -> Column:
    """A JSON number, or a string holding a decimal number, at ``path`` as an exact decimal.

    The value is read as text (numbers print as their digits); booleans, objects, arrays and
    non-numeric strings then fail the number pattern and give NULL, as do values that do not fit.
    """
    return decimal_number(F.try_variant_get(doc, path, "string"), precision, scale)
