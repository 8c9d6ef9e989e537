"""Reports by arrival minute equal a plain count over the same tables."""

from __future__ import annotations

import collections

import brute
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import analytics as operators
from feedpulse.plans import analytics, scoring


def test_hashtag_volume(spark, data_dir):
    want = collections.Counter()
    for t in brute.load_tweets(data_dir, keep_record=True):
        entities = t["obj"].get("entities")
        tags = entities.get("hashtags") if isinstance(entities, dict) else None
        for entry in tags if isinstance(tags, list) else []:
            text = entry.get("text") if isinstance(entry, dict) else None
            if isinstance(text, str) and text:
                want[brute.minute(t["ts"]), t["team"], text.lower()] += 1
    rows = analytics.hashtag_volume_per_team(spark, data_dir).collect()
    assert want and {tuple(r)[:3]: r.hashtag_count for r in rows} == want
    assert len(rows) == len(want)


def test_hashtags_of_odd_payloads(spark):
    # Payloads made up for the test.
    lists = ['[{"text":"Go"},{"text":""},{"text":5},{"x":1},null,7,{"text":"go"}]', "[]", '"a"', "null", '{"text":"a"}']
    docs = spark.createDataFrame([(i, f'[{{"entities":{{"hashtags":{h}}}}}]') for i, h in enumerate(lists)], "i int, j string")
    got = docs.select("i", operators.hashtags(F.parse_json("j")).alias("t")).orderBy("i").collect()
    assert [r.t or [] for r in got] == [["go", "go"], [], [], [], []]


def test_score_drift(spark, data_dir):
    ours = {(r.partition, r.offset): r.compound for r in scoring.score_tweets(spark, data_dir).collect()}
    theirs = collections.defaultdict(list)
    for s in brute.score_lines(data_dir)[0]:
        theirs[s["id"]].append(s["compound"])
    want = collections.defaultdict(list)
    for t in brute.load_tweets(data_dir, keep_record=True):
        if t["text"] is not None:
            for compound in theirs[t["id"]]:
                want[brute.minute(t["ts"])].append(abs(ours[t["partition"], t["offset"]] - compound))
    want = {k: v for k, v in want.items() if v}
    got = {r.ts_bucket: r for r in scoring.score_drift_by_minute(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k].pairs == len(v)
        assert got[k].mean_abs_difference == pytest.approx(sum(v) / len(v), abs=1e-9)
