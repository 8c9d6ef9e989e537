"""Decode topic records into typed tweets, with a rejection reason for invalid ones.

A record is ``<id> TAB <json>`` in UTF-8, where the producer doubled every backslash of the
JSON. Checks, in order; the first failure is the record's reason:

* ``encoding`` - value is NULL or not valid UTF-8;
* ``fields``   - not exactly two TAB-separated fields;
* ``id``       - field 1, without surrounding white space, is not a base-10 integer in 64 bits;
* ``json``     - field 2 with each doubled backslash made single is not one JSON object, or it
  repeats a key at any depth.

The JSON is parsed exactly once per record, into a VARIANT; every derived column reads that
VARIANT. The payload is parsed wrapped in ``[...]`` so that trailing content after the object
is an error, as it is for a strict JSON reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.parsing import integer_text, json_number, json_string
from feedpulse.functions.time import cut_to_second, epoch_seconds_to_ntz
from feedpulse.operators.rules import Rule
from feedpulse.operators.tagging import tag

RECORD_KEY = ["topic", "partition", "offset"]
TWEET_COLUMNS = ["id", "ts", "tweet", "text", "retweet_count", "team_location", "team", "created"]
POST_COLUMNS = ["id", "ts", "tweet", "text", "retweet_count", "created"]
REJECT_COLUMNS = ["topic", "partition", "offset", "reason", "value"]

# JSON path of the payload object inside the parsed, wrapped document.
DOC_ROOT = "$[0]"


def doc_path(key: str) -> str:
    """JSON path of a top-level payload key in the decoded document column ``doc``."""
    return f"{DOC_ROOT}.{key}"


def decode_feed(records: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when valid), ``id``, ``tweet`` (the JSON text) and ``doc`` (VARIANT)."""
    raw = F.col("value").cast("string")
    fields = F.split(raw, "\t", -1)
    step = records.withColumns(
        {
            "_utf8": F.coalesce(F.is_valid_utf8(raw), F.lit(False)),
            "_nfields": F.size(fields),
            "id": integer_text(F.get(fields, 0)),
            "tweet": F.replace(F.get(fields, 1), F.lit("\\\\"), F.lit("\\")),
        }
    )
    parsable = F.col("_utf8") & (F.col("_nfields") == 2) & F.col("id").isNotNull()
    doc = F.when(parsable, F.try_parse_json(F.concat(F.lit("["), F.col("tweet"), F.lit("]"))))
    step = evaluate_once(step, "doc", doc)
    one_object = (
        F.col("doc").isNotNull()
        & F.try_variant_get(F.col("doc"), "$[1]", "variant").isNull()
        & F.regexp_like(F.col("tweet"), F.lit(r"^[ \t\n\r]*\{"))
        & F.regexp_like(F.col("tweet"), F.lit(r"\}[ \t\n\r]*$"))
    )
    reason = (
        F.when(~F.col("_utf8"), F.lit("encoding"))
        .when(F.col("_nfields") != 2, F.lit("fields"))
        .when(F.col("id").isNull(), F.lit("id"))
        .when(~one_object, F.lit("json"))
    )
    return step.withColumn("reason", reason).drop("_utf8", "_nfields")


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` so that ``expr`` is evaluated exactly once per row.

    The optimizer may copy a projected expression into every filter and projection that reads
    it (predicate pushdown substitutes the alias). For the JSON parse that would mean parsing
    each record once per use. A one-element ``inline`` is a Generate node, which the optimizer
    does not see through, so the parse stays in one place and the rest read its result.

    The expression stands in a projection below ``inline``, because only projections change the
    estimated size of a table. A VARIANT counts as 2 KB: if making it didn't add them, dropping it
    would leave an estimate of a few percent, and joins would broadcast millions of posts.
    """
    once = f"_{name}_once"
    return df.withColumn(once, expr).select(*df.columns, F.inline(F.array(F.struct(F.col(once).alias(name)))))


def derive_tweet_columns(valid: DataFrame, rules: list[Rule] | None, match: str = "substring") -> DataFrame:
    """Add the stored and derived columns of a tweets row to decoded, valid records.

    * ``ts``: the record timestamp cut to the second;
    * ``text``: the string at key ``text``, else NULL;
    * ``retweet_count``: key ``retweet_count`` as a number or numeric text, rounded half away
      from zero, NULL when not numeric or outside INT;
    * ``created``: key ``created_at`` read alike as UTC epoch seconds, kept to the microsecond,
      NULL outside years 1970 to 9999;
    * ``team``, ``team_location``: the first matching rule, else ``Unknown``. Left out without
      ``rules``.
    """
    doc = F.col("doc")
    numbers = valid.withColumns(
        {
            "ts": cut_to_second(F.col("timestamp")),
            "text": json_string(doc, doc_path("text")),
            "_retweets": json_number(doc, doc_path("retweet_count"), scale=27),
            "_created_at": json_number(doc, doc_path("created_at"), scale=18),
        }
    )
    typed = numbers.withColumns(
        {
            "retweet_count": F.round(F.col("_retweets"), 0).try_cast("int"),
            "created": epoch_seconds_to_ntz(F.col("_created_at")),
        }
    ).drop("_retweets", "_created_at")
    return typed if rules is None else tag(typed, rules, "text", match)


def tweets_with_record_key(
    records: DataFrame,
    rules: list[Rule],
    match: str = "substring",
    extra: dict[str, Column] | None = None,
    distinct: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """Valid records as tweets rows with their record key (``topic``, ``partition``, ``offset``).

    ``columns`` picks the tweets columns to keep (default: all, plus ``extra``); the raw record
    ``timestamp`` may be named too. ``extra`` adds columns computed from the parsed payload
    ``doc`` (for example a nested author id).

    Records are decoded and their columns derived before copies are removed, and only the
    requested columns reach the shuffle that removes copies: a report that counts posts per team
    moves ids and labels, never the JSON payload. Copies of a record are equal in every column,
    so ``distinct`` over the record key and the derived columns removes them; it plans as a hash
    aggregate with map-side combining, where a keyed ``first()`` would need a sort.
    """
    decoded = decode_feed(records).filter(F.col("reason").isNull())
    tweets = derive_tweet_columns(decoded, rules, match)
    if extra:
        tweets = tweets.withColumns(extra)
    keep = columns if columns is not None else [*TWEET_COLUMNS, *(extra or {})]
    tweets = tweets.select(*RECORD_KEY, *[c for c in keep if c not in RECORD_KEY])
    return tweets.distinct() if distinct else tweets


def load_tweets(records: DataFrame, rules: list[Rule], match: str = "substring") -> DataFrame:
    """One typed tweets row per valid distinct record; repeated post ids stay."""
    return tweets_with_record_key(records, rules, match).select(*TWEET_COLUMNS)


def all_rows(records: DataFrame, rules: list[Rule], match: str = "substring") -> DataFrame:
    """Every distinct record once: its key, the tweets columns, and for an invalid record the
    ``reason`` and the raw ``value`` (both NULL for a valid one)."""
    rows = derive_tweet_columns(decode_feed(records), rules, match)
    raw = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return rows.select(*RECORD_KEY, *TWEET_COLUMNS, raw, "reason").distinct()


def rejected_records(records: DataFrame) -> DataFrame:
    """One row per distinct invalid record, with the first check it fails."""
    return decode_feed(records).filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).distinct()
