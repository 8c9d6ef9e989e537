"""Corrections of stored tables equal plain Python, and a second run changes nothing."""

from __future__ import annotations

import collections
import json

import brute

from feedpulse.plans import corrections
from feedpulse.session import new_run_dir
from feedpulse.streaming import storage

AUTHOR = 7301245567


def is_long(value):
    return type(value) is int and -(2**63) <= value < 2**63


def repaired(value):
    """``(id, payload)`` of a rejected record after the repairs, or None."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        text = value.decode("latin-1")
    fields = text.split("\t")
    if len(fields) != 2:
        return None
    try:
        post = json.loads(fields[1].replace("\\\\", "\\"))
    except ValueError:
        return None
    if not isinstance(post, dict):
        return None
    own = brute.parse_int64(fields[0])
    own = post.get("id") if own is None else own
    return (own, post) if is_long(own) else None


def keep_path(monkeypatch):
    """The folder in which a job stores its tables."""
    made = []
    monkeypatch.setattr(corrections, "new_run_dir", lambda spark, job: made.append(new_run_dir(spark, job)) or made[-1])
    return made


def test_repair_rejected_records(spark, data_dir, monkeypatch):
    made = keep_path(monkeypatch)
    rules, want, payloads = brute.team_rules(data_dir), {}, []
    rejected = brute.rejected_records(data_dir)
    for r in rejected:
        found, row = repaired(r["value"]), (False, None, None, None)
        if found:
            text = found[1].get("text") if isinstance(found[1].get("text"), str) else None
            row = (True, found[0], text, brute.tag(text, rules)[0])
            payloads.append((found[0], json.dumps(found[1], sort_keys=True)))
        want[r["topic"], r["partition"], r["offset"]] = row
    result = corrections.repair_rejected_records(spark, data_dir).collect()
    assert len(result) == len(want) and {tuple(r[:3]): tuple(r[3:]) for r in result} == want
    assert {r[0] for r in want.values()} == {True, False}

    # Each record is in exactly one of the two tables, and repaired payloads keep their meaning.
    path = made[0]
    tweets = spark.read.parquet(f"{path}/tweets")
    added = tweets.where("microbatch = -1").collect()
    assert sorted((r.id, json.dumps(json.loads(r.tweet), sort_keys=True)) for r in added) == sorted(payloads)
    left = storage.read_version(spark, f"{path}/rejected_records", 1)
    assert {(r.topic, r.partition, r.offset) for r in left.collect()} == {k for k, r in want.items() if not r[0]}
    assert left.count() + tweets.count() == len(brute.distinct_records(data_dir))

    again = corrections.repair_rejected_records(spark, data_dir, path)
    assert again.count() == left.count() and again.where("repaired").count() == 0
    assert spark.read.parquet(f"{path}/tweets").count() == tweets.count()
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def value_at(post, *keys):
    for key in keys:
        post = post.get(key) if isinstance(post, dict) else None
    return post if is_long(post) else None


def test_erase_author(spark, data_dir, monkeypatch):
    made = keep_path(monkeypatch)
    posts = brute.load_tweets(data_dir, keep_record=True)
    ids = {t["id"] for t in posts if value_at(t["obj"], "user", "id") == AUTHOR}
    others = [t for t in posts if t["id"] not in ids]
    quotes = lambda t: value_at(t["obj"], "quoted_status", "id") in ids or value_at(t["obj"], "quoted_status", "user", "id") == AUTHOR
    changed = sum(map(quotes, others))
    scores, _ = brute.score_lines(data_dir)
    keys = {(r["topic"], r["partition"], r["offset"]): r["key"] for r in brute.distinct_records(data_dir)}
    rejected = [keys[r["topic"], r["partition"], r["offset"]] for r in brute.rejected_records(data_dir)]
    gone = {
        "tweet_sentiment": [s["id"] in ids for s in scores],
        "post_labels": [r["post_id"] in ids for r in brute.read(data_dir, "post_labels")],
        "rejected_records": [key == str(AUTHOR).encode() for key in rejected],
    }
    want = {name: (sum(rows), 0, len(rows) - sum(rows)) for name, rows in gone.items()}
    want["tweets"] = len(posts) - len(others), changed, len(others) - changed
    result = corrections.erase_author(spark, data_dir, AUTHOR).collect()
    assert len(result) == 4 and {r.table_name: tuple(r[1:]) for r in result} == want
    assert ids and changed

    payload = lambda t: {k: v for k, v in t["obj"].items() if k != "quoted_status" or not quotes(t)}
    stored = storage.read_version(spark, f"{made[0]}/tweets", 1).collect()
    as_text = lambda i, post: (i, json.dumps(post, sort_keys=True))
    assert collections.Counter(as_text(r.id, json.loads(r.tweet)) for r in stored) == collections.Counter(as_text(t["id"], payload(t)) for t in others)
    again = corrections.erase_author(spark, data_dir, AUTHOR, made[0]).collect()
    assert {r.table_name: tuple(r[1:]) for r in again} == {n: (0, 0, sum(c[1:])) for n, c in want.items()}
