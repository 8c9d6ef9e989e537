"""Queries against their DuckDB statements over the same tables."""

from __future__ import annotations

import collections

import duckdb
import pytest

from feedpulse.plans import analytics, labels, loads

CASES = [
    (loads.load_tweet_sentiment, loads.LOAD_TWEET_SENTIMENT_SQL),
    (loads.rejected_score_lines, loads.REJECTED_SCORE_LINES_SQL),
    (analytics.latest_score_per_id, analytics.LATEST_SCORE_PER_ID_SQL),
    (labels.consensus_labels, labels.CONSENSUS_LABELS_SQL),
    (labels.label_agreement, labels.LABEL_AGREEMENT_SQL),
]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in ("score_lines", "post_labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, query, sql):
    df = query(spark, data_dir)
    got = collections.Counter(tuple(r) for r in df.collect())
    want = collections.Counter(tuple(r) for r in duck(data_dir, sql))
    assert got == want
