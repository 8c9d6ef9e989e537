"""Simple repairs of feed records that a strict load refuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.parsing import integer_text
from feedpulse.operators.analytics import json_integer
from feedpulse.operators.decode import DOC_ROOT, TWEET_COLUMNS, decode_feed, derive_tweet_columns, doc_path
from feedpulse.operators.rules import Rule

LAST_KEY_COUNTS = {"spark.sql.variant.allowDuplicateKeys": "true"}
"""Settings of a session in which the last value of a repeated JSON key counts."""


def try_repairs(rejected: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rejected records with ``repaired``, and the tweets columns of those that are valid now.

    * A value that isn't valid UTF-8 is read as ISO-8859-1.
    * If field 1 isn't a valid id, the integer at key ``id`` of the JSON is.
    * Of a repeated JSON key, the last value counts. This needs a session with ``LAST_KEY_COUNTS``.

    All other checks hold. ``tweet`` is the JSON as it was understood, written anew, so that strict
    readers of the table can read it too. ``rejected`` has the columns of a feed record that
    ``decode_feed`` and ``derive_tweet_columns`` need, and a ``reason``.
    """
    raw = F.col("rejected.value")
    text = F.when(F.is_valid_utf8(raw.cast("string")), raw.cast("string")).otherwise(F.decode(raw, "ISO-8859-1"))
    fields = F.split("as_text", "\t", -1)
    records = rejected.select("timestamp", F.struct("*").alias("rejected")).withColumn("as_text", text)
    records = records.withColumn("field_id", integer_text(F.get(fields, 0)))
    # Any valid number lets the decoder go on to the JSON, which has the id.
    without_id = F.col("field_id").isNull() & (F.size(fields) == 2)
    value = F.when(without_id, F.concat(F.lit("0\t"), F.get(fields, 1))).otherwise(F.col("as_text"))
    decoded = decode_feed(records.withColumn("value", value.cast("binary")))
    decoded = decoded.withColumn("id", F.coalesce("field_id", json_integer(F.col("doc"), doc_path("id"))))
    decoded = decoded.withColumn("repaired", F.col("reason").isNull() & F.col("id").isNotNull())
    rows = derive_tweet_columns(decoded, rules).withColumn("tweet", F.to_json(F.try_variant_get("doc", DOC_ROOT, "variant")))
    return rows.select("rejected.*", "repaired", *[F.when(F.col("repaired"), F.col(c)).alias(c) for c in TWEET_COLUMNS])
