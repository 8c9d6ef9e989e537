"""Versions of posts equal plain Python over the same deliveries."""

from __future__ import annotations

import collections
import datetime as dt
import itertools

import brute

from feedpulse.operators import history
from feedpulse.plans import analytics


def versions(deliveries):
    """Rows of all versions from ``(id, timestamp, partition, offset, text, retweet_count)``."""
    by_id = collections.defaultdict(list)
    for i, *row in deliveries:
        by_id[i].append(row)
    out = set()
    for i, rows in by_id.items():
        rows.sort(key=lambda r: r[:3])
        runs = [(value, list(run)) for value, run in itertools.groupby(rows, key=lambda r: tuple(r[3:]))]
        starts = [run[0][0] for _, run in runs] + [None]
        out |= {(i, n + 1, starts[n], starts[n + 1], *value, len(run)) for n, (value, run) in enumerate(runs)}
    return out


def test_post_history(spark, data_dir):
    tweets = brute.load_tweets(data_dir, keep_record=True)
    want = versions((t["id"], t["timestamp"], t["partition"], t["offset"], t["text"], t["retweet_count"]) for t in tweets)
    found = [tuple(r) for r in analytics.post_history(spark, data_dir).collect()]
    assert len(found) == len(want) and set(found) == want
    assert any(r[1] > 1 for r in want)


def test_versions_across_hours(spark):
    # Deliveries made up for the test: values that stay, change and return within and between hours, nulls,
    # and changes at one and the same moment.
    start = dt.datetime(2026, 4, 18, 12, 0)
    texts = ["a", "a", None, None, "b", "a", "a", "a", "b", "b", "A", "a "]
    rows = [
        (i, start + dt.timedelta(minutes=step * n), n % 3, n, text, None if n % 5 < 2 else i)
        for i, step in ((1, 0), (2, 7), (3, 25), (4, 60), (5, 200)) for n, text in enumerate(texts)
    ]
    rows += [(6, start + dt.timedelta(minutes=50 * n), 0, n, "same", 1) for n in range(9)]
    schema = "id long, timestamp timestamp, partition int, offset long, text string, retweet_count int"
    found = [tuple(r) for r in history.post_history(spark.createDataFrame(rows, schema)).collect()]
    assert len(found) == len(set(found)) and set(found) == versions(rows)
    assert (6, 1, start, None, "same", 1, 9) in found
    assert history.post_history(spark.createDataFrame([], schema)).count() == 0
