"""Loading jobs: the tweets table, the sentiment table and their quarantines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from feedpulse import presets
from feedpulse.operators import decode, score_lines
from feedpulse.operators.rules import Rule, load_rules
from feedpulse.session import new_run_dir
from feedpulse.sources import read_feed, read_score_lines, read_tag_rules

# Columns the counting reports read from tweets rows and score rows; nothing else reaches
# their shuffles.
COUNT_COLUMNS = ["id", "ts", "team"]
TEAM_COLUMNS = ["id", "team"]
SCORE_ID_COLUMNS = ["id"]
SCORE_COMPOUND_COLUMNS = ["id", "compound"]


def team_rules(spark: SparkSession, data_dir: str, rule_set: str = presets.TEAMS_RULE_SET) -> list[Rule]:
    """The ordered keyword rules of ``rule_set`` from the ``tag_rules`` table."""
    return load_rules(read_tag_rules(spark, data_dir), rule_set)


def tweets_frame(
    spark: SparkSession,
    data_dir: str,
    match: str = "substring",
    rule_set: str = presets.TEAMS_RULE_SET,
    extra: dict[str, Column] | None = None,
    columns: list[str] | None = None,
    with_record_key: bool = False,
    distinct: bool = True,
    rules: list[Rule] | None = None,
) -> DataFrame:
    """The tweets rows, typed and tagged with ``rule_set`` (see ``load_tweets``).

    ``columns`` limits the tweets columns (default: all of them plus ``extra``), which keeps
    unused columns such as the JSON payload out of every shuffle. ``extra`` adds columns
    computed from the parsed payload ``doc``. ``with_record_key`` keeps ``topic``,
    ``partition`` and ``offset``; ``distinct=False`` leaves copies of a record in place for
    callers that remove them another way. ``rules`` skips reading the rule table again when
    the caller already has the rules of ``rule_set``.
    """
    rules = rules or team_rules(spark, data_dir, rule_set)
    tweets = decode.tweets_with_record_key(
        read_feed(spark, data_dir), rules, match, extra, distinct, columns
    )
    return tweets if with_record_key else tweets.drop(*decode.RECORD_KEY)


def sentiment_frame(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), columns: list[str] | None = None
) -> DataFrame:
    """The tweet_sentiment rows (see ``load_tweet_sentiment``); ``keep`` carries input columns
    and ``columns`` limits the output to what the caller reads."""
    return score_lines.load_tweet_sentiment(read_score_lines(spark, data_dir), keep, columns)


def store_load(rows: DataFrame, path: str) -> DataFrame:
    """Append the valid and the rejected rows of a load to the table at ``path`` in one pass, so that
    the input is parsed once, and return the stored table. It is partitioned by ``reason``: valid
    rows have none, and reading them doesn't touch the quarantine."""
    rows.write.mode("append").partitionBy("reason").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_tweets(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the topic records into a table of typed tweets rows, with its quarantine.

    One row per valid distinct record (copies of a record count once; repeated post ids stay):
    id, ts (arrival cut to the second), the JSON payload, its text, retweet count and creation
    time, and the team and location of the first matching keyword rule. Rows are appended to the
    table at ``path`` (default: a new one below the work folder); returns its valid rows.
    """
    rows = decode.all_rows(read_feed(spark, data_dir), team_rules(spark, data_dir))
    table = store_load(rows, path or new_run_dir(spark, "tweets"))
    return table.where("reason IS NULL").select(*decode.TWEET_COLUMNS)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the tweets load: each invalid record once, with its first failed check."""
    return decode.rejected_records(read_feed(spark, data_dir))


def load_tweet_sentiment(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load scorer output lines into a table of typed score rows, one per valid distinct line, with
    its quarantine. ``path`` and the result are as for ``load_tweets``."""
    table = store_load(score_lines.all_rows(read_score_lines(spark, data_dir)), path or new_run_dir(spark, "tweet_sentiment"))
    return table.where("reason IS NULL").select(*score_lines.SENTIMENT_COLUMNS)


def rejected_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the sentiment load: each malformed line once, with its reason."""
    return score_lines.rejected_score_lines(read_score_lines(spark, data_dir))


# DuckDB statement of the score-line parsing rules, over a view ``score_lines``: one row per
# distinct (batch_id, line_no) with its fields and the first check it fails (NULL if valid).
SCORE_LINE_CHECKS_SQL = r"""
WITH d AS (
    SELECT DISTINCT ON (batch_id, line_no) batch_id, line_no, line, loaded_at FROM score_lines
), f AS (
    SELECT batch_id, line_no, line, loaded_at, string_split(line, chr(9)) AS p FROM d
), t AS (
    SELECT batch_id, line_no, line, loaded_at, len(p) AS n,
           [regexp_replace(x, '^\s+|\s+$', '', 'g') FOR x IN p] AS q
    FROM f
), v AS (
    SELECT batch_id, line_no, line, loaded_at, n,
           CASE WHEN n = 5 AND regexp_full_match(q[1], '[+-]?[0-9]+') THEN TRY_CAST(q[1] AS BIGINT) END AS id,
           [CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(x AS DOUBLE) END FOR x IN q[2:5]] AS s
    FROM t
)
SELECT batch_id, line_no, line, loaded_at, id,
       s[1] AS compound, s[2] AS positive, s[3] AS negative, s[4] AS neutral,
       CASE WHEN n <> 5 THEN 'fields'
            WHEN id IS NULL THEN 'id'
            WHEN s[1] IS NULL OR s[2] IS NULL OR s[3] IS NULL OR s[4] IS NULL THEN 'number'
            WHEN NOT (s[1] BETWEEN -1 AND 1 AND s[2] BETWEEN 0 AND 1 AND s[3] BETWEEN 0 AND 1
                      AND s[4] BETWEEN 0 AND 1) THEN 'range'
       END AS reason
FROM v
"""

# DuckDB statement of load_tweet_sentiment over a view ``score_lines``.
LOAD_TWEET_SENTIMENT_SQL = f"""
SELECT batch_id, line_no, id, compound, positive, negative, neutral
FROM ({SCORE_LINE_CHECKS_SQL}) WHERE reason IS NULL
"""

# DuckDB statement of rejected_score_lines over a view ``score_lines``.
REJECTED_SCORE_LINES_SQL = f"""
SELECT batch_id, line_no, reason, line
FROM ({SCORE_LINE_CHECKS_SQL}) WHERE reason IS NOT NULL
"""
