"""Reports about what is discussed equal plain Python over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import re
import string

import brute
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import discussion as operators
from feedpulse.operators.rules import preset_rules
from feedpulse.plans import discussion, loads, tagging
from feedpulse.streaming import storage

SPACE = "[\t-\r \x85\xa0  -     　]"


def newest(rows, order):
    best = {}
    for r in rows:
        if r["id"] not in best or order(r) > order(best[r["id"]]):
            best[r["id"]] = r
    return best


def delivery(t):
    return t["timestamp"], t["partition"], t["offset"]


def threads(posts, links):
    """Threads by walking from post to post."""
    near = collections.defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    seen, out = set(), set()
    for start in near:
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            for other in near[todo.pop()] - group:
                group.add(other)
                todo.append(other)
        seen |= group
        own = sorted(group & posts.keys())
        if len(own) > 1:
            teams = [posts[i] for i in own]
            out.add((own[0], len(own), teams.count("Unknown"), tuple(sorted({t for t in teams if t != "Unknown"}))))
    return out


def as_set(df):
    rows = df.collect()
    found = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows}
    assert len(found) == len(rows)
    return found


def test_reply_threads(spark, data_dir):
    posts = newest(brute.load_tweets(data_dir, keep_record=True), delivery)
    links = []
    for i, t in posts.items():
        quoted = t["obj"].get("quoted_status")
        for other in (t["obj"].get("in_reply_to_status_id"), quoted.get("id") if isinstance(quoted, dict) else None):
            if type(other) is int and -(2**63) <= other < 2**63:
                links.append((i, other))
    want = threads({i: t["team"] for i, t in posts.items()}, links)
    assert want and as_set(discussion.reply_threads(spark, data_dir)) == want


def test_threads_of_odd_shapes(spark):
    # Posts made up for the test: a long chain, a circle, a post that answers itself, two answers to a
    # missing post, and a post with very many answers.
    links = {i: [i + 1] for i in range(40)} | {40: []} | {50: [51], 51: [52], 52: [50]} | {60: [60]} | {70: [79], 71: [79]}
    links |= {1000 + i: [100] for i in range(500)} | {100: []}
    teams = {i: ["Lakers", "Unknown", "Heat"][i % 3] for i in links}
    posts = spark.createDataFrame([(i, teams[i], v) for i, v in links.items()], "id long, team string, linked_ids array<long>")
    want = threads(teams, [(i, j) for i, v in links.items() for j in v])
    assert {(t[0], t[1]) for t in want} == {(0, 41), (50, 3), (70, 2), (100, 501)}
    assert as_set(operators.reply_threads(posts)) == want


def test_copied_posts(spark, data_dir):
    groups = collections.defaultdict(list)
    for t in brute.load_tweets(data_dir, keep_record=True):
        if t["text"] is not None:
            text = re.sub(rf"https?://[^{SPACE[1:]}*", "", t["text"].lower())
            user = t["obj"].get("user")
            author = user.get("id") if isinstance(user, dict) and type(user.get("id")) is int else None
            groups[re.sub(f"{SPACE}+", " ", text).strip(" ")].append((t["id"], author, t["ts"]))
    want = set()
    for template, rows in groups.items():
        ids, authors, times = map(set, zip(*rows))
        if template and len(ids) > 1:
            want.add((template, len(ids), len(authors - {None}), min(times), max(times)))
    assert want and as_set(discussion.copied_posts(spark, data_dir)) == want


def test_team_volume_spikes(spark, data_dir):
    volume = collections.Counter((brute.minute(t["ts"]), t["team"]) for t in brute.load_tweets(data_dir))
    want = set()
    for (minute, team), n in volume.items():
        hour = sum(volume[minute - dt.timedelta(minutes=m), team] for m in range(1, 61))
        want.add((minute, team, n, hour, n * 60 / hour if hour else None))
    assert as_set(discussion.team_volume_spikes(spark, data_dir)) == want


def test_team_matchups(spark, data_dir):
    scores = newest(brute.score_lines(data_dir, keep_loaded_at=True)[0], lambda s: (s["loaded_at"], s["batch_id"], s["line_no"]))
    rules = brute.team_rules(data_dir)
    posts = collections.defaultdict(set)
    for t in brute.load_tweets(data_dir):
        named = [r[1] for r in rules if brute.tag(t["text"], [r], word=True)[0] != "Unknown"]
        for pair in itertools.combinations(named, 2):
            posts[pair].add(t["id"])
    compound = {i: s["compound"] for i, s in scores.items()}
    want = {(*pair, len(ids), sum(compound.get(i, 0) > 0 for i in ids), sum(compound.get(i, 0) < 0 for i in ids)) for pair, ids in posts.items()}
    assert want and as_set(discussion.team_matchups(spark, data_dir)) == want


def test_three_teams_give_three_pairs(spark):
    # Posts made up for the test; the first is delivered twice.
    rows = [(1, ["Celtics", "Lakers", "Heat"]), (1, ["Celtics", "Lakers", "Heat"]), (2, ["Celtics", "Lakers"]), (3, ["Heat"]), (4, [])]
    scores = spark.createDataFrame([(1, 0.5), (2, -0.5)], "id long, compound double")
    got = operators.team_matchups(spark.createDataFrame(rows, "id long, teams array<string>"), scores)
    assert as_set(got) == {("Celtics", "Lakers", 2, 1, 1), ("Celtics", "Heat", 1, 1, 0), ("Lakers", "Heat", 1, 1, 0)}


def test_team_sentiment_words(spark, data_dir):
    valence = {}
    for r in brute.read(data_dir, "sentiment_lexicon"):
        token = r["token"].strip().lower()
        valence[token] = min(r["valence"], valence.get(token, 9.0))
    used = collections.defaultdict(set)
    for t in brute.load_tweets(data_dir):
        for word in re.split(f"{SPACE}+", (t["text"] or "").lower()):
            token = word if word in valence else word.strip(string.punctuation)
            if word and token in valence:
                used[t["team"], token].add(t["id"])
    want = {(team, token, len(ids), valence[token]) for (team, token), ids in used.items()}
    assert want and as_set(discussion.team_sentiment_words(spark, data_dir)) == want


def test_words_with_punctuation(spark):
    # Posts and lexicon made up for the test.
    posts = spark.createDataFrame([(1, "Heat", "WIN!! :) winner"), (1, "Heat", "win"), (2, "Heat", "(:) win")], "id long, team string, text string")
    lexicon = spark.createDataFrame([("win", 2.0), (":)", 1.5)], "token string, valence double")
    assert as_set(operators.team_sentiment_words(posts, lexicon)) == {("Heat", "win", 2, 2.0), ("Heat", ":)", 1, 1.5)}


def test_retagged_table(spark, data_dir, tmp_path, monkeypatch):
    path = str(tmp_path / "tweets")
    storage.write_version(loads.tweets_frame(spark, data_dir), path, 0)
    before, after = brute.load_tweets(data_dir), brute.load_tweets(data_dir, rule_set="teams_aliases")
    read = lambda: collections.Counter(map(tuple, spark.read.parquet(f"{path}/version={storage.committed_version(spark, path)}").collect()))
    rows = lambda tweets: collections.Counter(tuple(t.values()) for t in tweets)
    with monkeypatch.context() as patch:  # the job stops after it has written some of the rows
        broken = F.when(F.rand() < 2, F.raise_error("stopped")).cast("string")
        patch.setattr(tagging, "tag", lambda df, *a, **k: df.withColumn("team", broken))
        with pytest.raises(Exception, match="stopped"):
            tagging.retag_stored_tweets(spark, data_dir, path=path)
    assert read() == rows(before)
    moves = tagging.retag_stored_tweets(spark, data_dir, path=path)
    want = collections.Counter((a["team"], b["team"]) for a, b in zip(before, after))
    assert {(r.old_team, r.new_team): r.tweets for r in moves.collect()} == want
    assert read() == rows(after) and rows(after) != rows(before)
    with pytest.raises(ValueError, match="no table"):
        tagging.retag_table(spark, str(tmp_path / "none"), preset_rules())
