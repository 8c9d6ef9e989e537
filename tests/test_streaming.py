"""Stream jobs equal their batch counterparts across restarts, replays and late copies."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile

from feedpulse.operators import decode
from feedpulse.operators.rules import preset_rules
from feedpulse.sources import feed_stream
from feedpulse.streaming import loads, storage

FEED_DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def records(rows):
    out = []
    for partition, offset, value, minute in rows:
        ts = dt.datetime(2026, 4, 18, 12, minute, 0)
        out.append((None, bytearray(value), "posts-json", partition, offset, ts, 1))
    return out


# Records made up for the test: a repeated post id, a copy of a record in a later file,
# and two malformed records.
FIRST = [
    (0, 10, b'1\t{"text":"lakers win","retweet_count":1}', 0),
    (0, 11, b'2\t{"text":"go hornets"}', 1),
    (1, 5, b"bad record", 1),
]
SECOND = [
    (0, 12, b'1\t{"text":"lakers win","retweet_count":5}', 3),
    (0, 11, b'2\t{"text":"go hornets"}', 1),
    (1, 6, b'3\t{"text":"celtics"}', 4),
    (1, 7, b'x\t{"text":"bulls"}', 4),
]


def replay_last_batch(checkpoint):
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def test_stream_loads_equal_batch_after_restart_and_replay(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, cp, out = f"{root}/landing", f"{root}/cp", f"{root}/out"
    rules = preset_rules()
    spark.createDataFrame(records(FIRST), FEED_DDL).coalesce(1).write.parquet(f"{landing}/f1")
    keyed_cp = f"{root}/keyed_cp"
    for run in range(2):
        if run == 1:
            replay_last_batch(cp)
            replay_last_batch(keyed_cp)
            spark.createDataFrame(records(SECOND), FEED_DDL).coalesce(1).write.parquet(f"{landing}/f2")
        q = loads.start_tweet_load(feed_stream(spark, f"{landing}/*"), rules, out, cp)
        k = loads.start_keyed_tweets(feed_stream(spark, f"{landing}/*"), rules, f"{root}/keyed", keyed_cp)
        q.awaitTermination()
        k.awaitTermination()
    everything = spark.createDataFrame(records(FIRST + SECOND), FEED_DDL)
    cols = decode.TWEET_COLUMNS
    want = collections.Counter(tuple(r) for r in decode.load_tweets(everything, rules).select(*cols).collect())
    got = collections.Counter(tuple(r) for r in spark.read.parquet(f"{out}/tweets").select(*cols).collect())
    assert got == want and sum(got.values()) == 4
    rejected = spark.read.parquet(f"{out}/rejected_records").select("offset", "reason").collect()
    assert sorted((r["offset"], r["reason"]) for r in rejected) == [(5, "fields"), (7, "id")]
    schema = spark.createDataFrame([], "id bigint, retweet_count int").schema
    keyed = {r["id"]: r["retweet_count"] for r in storage.read_latest(spark, f"{root}/keyed/keyed", schema).collect()}
    assert keyed == {1: 5, 2: None, 3: None}
