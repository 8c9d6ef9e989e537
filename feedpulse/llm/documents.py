"""What the corpus operators share in how they treat a table of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def identity(id_column: str, text_column: str) -> Column:
    """The identity of a document: its id together with a hash of its text.

    Equal rows are thus one document that is listed more than once, rows that share an id but
    not a text are different documents, and a null id is as good as any other.
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("text_hash"))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add under these names."""
    taken = {name.lower() for name in names}
    return df.select([df[f"`{c}`"] for c in df.columns if c.lower() not in taken])
