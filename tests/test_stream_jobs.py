"""Stream jobs over files that come in two parts: each job is stopped in between, its last micro-batch
runs again, and the result must equal that of one batch run over everything."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import re

import brute
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import analytics as analytics_operators
from feedpulse.plans import analytics, loads, reports, scoring
from feedpulse.sources import read_lexicon, read_modifiers, read_tag_rules
from feedpulse.streaming import jobs, overdue, storage


def rows(df, columns=None):
    return collections.Counter(tuple(r) for r in df.select(columns or df.columns).collect())


def replay_last_batch(folder):
    """Mark the newest micro-batch of every checkpoint below ``folder`` as not committed."""
    found = 0
    for path, _, files in os.walk(folder):
        if os.path.basename(path) == "commits" and (done := [int(n) for n in files if n.isdigit()]):
            for name in (str(max(done)), f".{max(done)}.crc"):
                if os.path.exists(f"{path}/{name}"):
                    os.remove(f"{path}/{name}")
            found += 1
    assert found


def run_in_two_parts(spark, data_dir, tmp_path, job, middle=None):
    """Run ``job`` over the older half of the feed and the scores, or what is older than ``middle``, then
    again with the rest."""
    staged, run = str(tmp_path / "tables"), str(tmp_path / "run")
    read_tag_rules(spark, data_dir).write.parquet(f"{staged}/tag_rules.parquet")
    read_lexicon(spark, data_dir).write.parquet(f"{staged}/sentiment_lexicon.parquet")
    read_modifiers(spark, data_dir).write.parquet(f"{staged}/modifier_words.parquet")
    for part in (0, 1):
        if part:
            replay_last_batch(run)
        for name, time in (("feed_records", "timestamp"), ("score_lines", "loaded_at")):
            table = spark.read.parquet(f"{data_dir}/{name}.parquet")
            edge = middle or table.agg(F.percentile_approx(time, 0.5)).first()[0]
            half = table.where((F.col(time) >= F.lit(edge)) == F.lit(bool(part)))
            half.repartition(2).write.mode("append").parquet(f"{staged}/{name}.parquet")
        result = job(spark, staged, run)
    return result


TWINS = [
    (jobs.stream_load_tweets, lambda s, d: loads.tweets_frame(s, d)),
    (jobs.stream_rejected_records, loads.rejected_records),
    (jobs.stream_load_tweet_sentiment, lambda s, d: loads.sentiment_frame(s, d)),
    (jobs.upsert_tweets, analytics.latest_per_id),
    (jobs.stream_score_tweets, scoring.score_tweets),
    (jobs.stream_tweet_scores, reports.tweet_scores),
    (jobs.stream_sentiment_histogram, reports.sentiment_histogram),
    (jobs.stream_tweets_per_team, reports.tweets_per_team),
]


@pytest.mark.parametrize("stream,batch", TWINS, ids=[stream.__name__ for stream, _ in TWINS])
def test_stream_equals_batch(spark, odd, tmp_path, stream, batch):
    got, want = run_in_two_parts(spark, odd, tmp_path, stream), batch(spark, odd)
    assert rows(got, want.columns) == rows(want) and want.count()


def test_keyed_table_keeps_the_files_of_other_ranges(spark, sf0001, tmp_path):
    kept = {}

    def job(spark, data_dir, run):
        result = jobs.dedupe_deliveries(spark, data_dir, run)
        kept[len(kept)] = {os.path.dirname(f.split("/keyed/")[1]) for f in result.inputFiles()}
        return result

    got = run_in_two_parts(spark, sf0001, tmp_path, job)
    assert kept[0] & kept[1] and kept[0] - kept[1]
    first = {}
    for t in sorted(brute.load_tweets(sf0001, keep_record=True), key=lambda t: (t["timestamp"], t["partition"], t["offset"])):
        first.setdefault(t["id"], (t["ts"], t["tweet"], t["team"]))
    assert {r.id: (r.ts, r.tweet, r.team) for r in got.collect()} == first


def test_minute_counts(spark, sf0001, tmp_path):
    got = run_in_two_parts(spark, sf0001, tmp_path, jobs.stream_team_minute_counts)
    want = analytics.team_minute_volume(spark, sf0001)
    assert rows(got, ["window_start", "team", "tweet_count"]) == rows(want, ["ts_bucket", "team", "tweet_count"])


def test_load_from_latest_skips_the_backlog_once(spark, sf001, tmp_path):
    got = run_in_two_parts(spark, sf001, tmp_path, jobs.load_tweets_from_latest, dt.datetime(2026, 4, 18, 12))
    late = loads.tweets_frame(spark, sf001, columns=["id", "ts", "tweet"], with_record_key=True).where("ts >= '2026-04-18 12:00:00'")
    assert rows(got, ["id", "ts", "tweet"]) == rows(late, ["id", "ts", "tweet"]) and late.count()


def test_windows_hold_posts_of_their_minute(spark, sf001, tmp_path):
    got = run_in_two_parts(spark, sf001, tmp_path, jobs.stream_watermarked_windows).collect()
    want = collections.Counter(
        (brute.minute(min(t["created"], t["ts"])), t["team"]) for t in brute.load_tweets(sf001) if t["created"]
    )
    assert got and len({(r.window_start, r.team) for r in got}) == len(got)
    assert all(0 < r.tweet_count <= want[r.window_start, r.team] for r in got)
    assert sum(r.tweet_count for r in got) > 0.9 * want.total()


def test_live_views_end_with_the_batch_result(spark, sf0001):
    want = reports.tweets_per_sentiment_per_team_timeseries(spark, sf0001)
    assert rows(jobs.live_report_views(spark, sf0001), want.columns) == rows(want)


def test_mentions_are_hidden(spark, sf001, tmp_path):
    got = run_in_two_parts(spark, sf001, tmp_path, jobs.stream_redact_posts)
    want = collections.Counter()
    for t in brute.load_tweets(sf001, keep_record=True):
        text = t["text"] and re.sub(r"(?<![A-Za-z0-9_])@[A-Za-z0-9_]+", "@user", t["text"])
        want["posts-json", t["partition"], t["offset"], t["id"], t["ts"], text] += 1
    assert rows(got) == want and any("@user" in (k[5] or "") for k in want)


def test_callers_code_fills_the_table(spark, sf0001, tmp_path):
    """The same code gives the same table in batch and on a stream, whatever it returns."""
    def languages(posts):
        return posts.groupBy("topic", "partition", "offset").agg(F.max(F.get_json_object("tweet", "$.lang")).alias("lang"))

    got = run_in_two_parts(spark, sf0001, tmp_path, lambda s, d, run: jobs.stream_transformed(s, d, languages, run))
    want = {(t["partition"], t["offset"], t["obj"].get("lang")) for t in brute.load_tweets(sf0001, keep_record=True)}
    assert {tuple(r)[1:] for r in got.collect()} == want
    path = str(tmp_path / "batch")
    assert rows(scoring.custom_transform(spark, sf0001, languages, path)) == rows(got) == rows(spark.read.parquet(path))


def test_application(spark, odd, tmp_path):
    lexicon = tmp_path / "lexicon.txt"
    lines = ["\t".join([r["token"], repr(r["valence"]), "0.5", json.dumps(r["ratings"])]) for r in brute.read(odd, "sentiment_lexicon")]
    lexicon.write_text("\n".join([*lines, "no number\tmany\t0\t[]", "nan\tNaN\t0\t[]", " \t1.0"]) + "\n")
    got = run_in_two_parts(spark, odd, tmp_path, lambda s, d, run: jobs.topic_to_reports(s, d, str(lexicon), run))
    want = analytics_operators.minute_team_sentiment(loads.tweets_frame(spark, odd), scoring.score_tweets(spark, odd))
    assert rows(got) == rows(want) and got.columns == ["ts_bucket", "team", "tweet_count", "mean_compound"]
    posts, compounds = collections.defaultdict(list), {(r.partition, r.offset): r.compound for r in scoring.score_tweets(spark, odd).collect()}
    by_id = collections.defaultdict(list)
    for t in brute.load_tweets(odd, keep_record=True):
        if t["text"] is not None:
            by_id[t["id"]].append(compounds[t["partition"], t["offset"]])
    for t in brute.load_tweets(odd):
        posts[brute.minute(t["ts"]), t["team"]] += by_id[t["id"]]
    brute_force = {k: (len(v), pytest.approx(sum(v) / len(v), abs=1e-9)) for k, v in posts.items() if v}
    assert {(r.ts_bucket, r.team): (r.tweet_count, r.mean_compound) for r in got.collect()} == brute_force
    rejected = rows(spark.table("feed_run.rejected_lexicon_lines"), ["line", "reason"])
    assert {k[1] for k in rejected} == {"valence", "token"} and len(rejected) >= 3
    assert rows(spark.table("feed_run.rejected_records"), ["offset", "reason"]) == rows(loads.rejected_records(spark, odd), ["offset", "reason"])
    assert spark.table("feed_run.tweet_scores").count() == sum(r.tweet_count for r in got.collect())
    assert spark.table("feed_run.sentiment_histogram").count() > 1


@pytest.mark.parametrize("size", ["sf0001", "odd"])
def test_overdue_scores(spark, size, tmp_path, request):
    data_dir, wait = request.getfixturevalue(size), dt.timedelta(minutes=10)
    got = run_in_two_parts(spark, data_dir, tmp_path, jobs.stream_overdue_scores)
    first, scored = {}, collections.defaultdict(list)
    for t in sorted(brute.load_tweets(data_dir, keep_record=True), key=lambda t: (t["timestamp"], t["partition"], t["offset"])):
        first.setdefault(t["id"], t)
    for s in brute.score_lines(data_dir, keep_loaded_at=True)[0]:
        scored[s["id"]].append(s["loaded_at"].replace(tzinfo=None))
    in_time = lambda t: any(at <= t["timestamp"] + wait for at in scored[t["id"]])
    want = {(i, t["timestamp"]) for i, t in first.items() if t["text"] is not None and not in_time(t)}
    assert 0 < len(want) < len(first) and rows(got) == collections.Counter(want)


def test_waits_end_after_ten_minutes(spark, tmp_path):
    # Rows made up for the test: scores at the last moment, a microsecond later, before the post, and never.
    noon, out = dt.datetime(2026, 4, 18, 12), str(tmp_path)
    late = {1: 600_000_000, 2: 600_000_001, 3: -5_000_000, 4: None}
    waits = [(i, (noon, 0, i, True), None if us is None else noon + dt.timedelta(microseconds=us)) for i, us in late.items()]
    waits += [(5, (noon, 0, 5, False), None), (6, None, noon), (7, (noon + dt.timedelta(hours=1), 0, 7, True), None)]
    storage.write_ranges(spark.createDataFrame(waits, overdue.WAITS), f"{out}/score_waits", 0, [0])
    assert {r.id for r in overdue.overdue_posts(spark, out).collect()} == {2, 4, 7}
    assert {r.id for r in overdue.overdue_posts(spark, out, now=noon + dt.timedelta(minutes=30)).collect()} == {2, 4}
