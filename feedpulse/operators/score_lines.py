"""Parse the external scorer's output lines into the typed ``tweet_sentiment`` table.

A line is ``id TAB compound TAB positive TAB negative TAB neutral``. Fields bind by position;
each may carry surrounding white space (a trailing carriage return included). Checks, in
order; the first failure is the line's reason:

* ``fields`` - not exactly five TAB-separated fields;
* ``id``     - field 1 is not a base-10 integer within 64 bits;
* ``number`` - a score is not a finite decimal number (exponent allowed; ``nan`` is not one);
* ``range``  - compound outside [-1, 1] or a share outside [0, 1].

Rows with equal ``(batch_id, line_no)`` are copies of one line (a replayed load) and count once.
Copies are equal in every column, so ``distinct`` over the parsed columns removes them with a
hash aggregate that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.parsing import integer_text, numeric_text

LINE_KEY = ["batch_id", "line_no"]
SCORE_COLUMNS = ["compound", "positive", "negative", "neutral"]
SENTIMENT_COLUMNS = ["batch_id", "line_no", "id", *SCORE_COLUMNS]
REJECT_LINE_COLUMNS = ["batch_id", "line_no", "reason", "line"]


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when valid), ``id`` and the four scores as DOUBLE."""
    fields = F.split(F.col("line"), "\t", -1)
    parsed = lines.withColumns(
        {
            "_nfields": F.coalesce(F.size(fields), F.lit(0)),
            "id": integer_text(F.get(fields, 0)),
            **{
                name: numeric_text(F.get(fields, i + 1)).try_cast("double")
                for i, name in enumerate(SCORE_COLUMNS)
            },
        }
    )
    any_missing = F.lit(False)
    for name in SCORE_COLUMNS:
        any_missing = any_missing | F.col(name).isNull()
    in_range = F.col("compound").between(-1.0, 1.0)
    for name in SCORE_COLUMNS[1:]:
        in_range = in_range & F.col(name).between(0.0, 1.0)
    reason = (
        F.when(F.col("_nfields") != 5, F.lit("fields"))
        .when(F.col("id").isNull(), F.lit("id"))
        .when(any_missing, F.lit("number"))
        .when(~in_range, F.lit("range"))
    )
    return parsed.withColumn("reason", reason).drop("_nfields")


def load_tweet_sentiment(
    lines: DataFrame, keep: tuple[str, ...] = (), columns: list[str] | None = None
) -> DataFrame:
    """One typed row per valid distinct line; an id scored several times keeps every row.

    ``keep`` names extra input columns to carry along (``loaded_at`` for newest-score picks).
    ``columns`` limits the output to the columns a job needs; copies are still removed by the
    line key, but only those columns travel through the shuffle.
    """
    out = [*(columns or SENTIMENT_COLUMNS), *keep]
    distinct = (
        parse_score_lines(lines)
        .filter(F.col("reason").isNull())
        .select(*LINE_KEY, *[c for c in out if c not in LINE_KEY])
        .distinct()
    )
    return distinct.select(*out)


def all_rows(lines: DataFrame) -> DataFrame:
    """Every distinct line once: the typed columns, and for a malformed line the ``reason`` and the
    raw ``line`` (both NULL for a valid one)."""
    raw = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return parse_score_lines(lines).select(*SENTIMENT_COLUMNS, raw, "reason").distinct()


def rejected_score_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct malformed line, with the first check it fails and the raw line."""
    return (
        parse_score_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select(*REJECT_LINE_COLUMNS)
        .distinct()
    )
