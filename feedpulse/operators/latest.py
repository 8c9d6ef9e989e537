"""Keep one row per key: the newest (or oldest) by an ordering.

Implemented as ``max_by``/``min_by`` aggregates rather than a ``row_number`` window. Both are
partial aggregates, so every map task reduces its own rows per key before the shuffle: a key
repeated in a third of all rows still sends one row per map task, and no task has to sort the
whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    key: str | list[str],
    order: list[str],
    newest: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the largest (``newest``) or smallest ``order`` tuple.

    ``columns`` is the output column list (default: all columns of ``df``). Ties on the whole
    ``order`` tuple pick any one of the tied rows, so make the tuple unique per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = columns or df.columns
    payload = [c for c in out if c not in keys]
    pick = F.max_by if newest else F.min_by
    row = F.struct(*[F.col(c) for c in payload])
    by = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(pick(row, by).alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*out)
