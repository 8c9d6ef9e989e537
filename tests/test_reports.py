"""Reports against brute-force Python computations over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from feedpulse.plans import analytics, layout, reports, tagging

import brute


def counter(df, cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.collect())


def fmt(n: int) -> str:
    return f"{n:,}"


@pytest.fixture(scope="module")
def joined(request):
    cache = {}

    def get(data_dir):
        if data_dir not in cache:
            cache[data_dir] = brute.tweet_scores(data_dir)
        return cache[data_dir]

    return get


def test_tweets_per_team(spark, data_dir, joined):
    want = collections.Counter(r["team"] for r in joined(data_dir))
    df = reports.tweets_per_team(spark, data_dir)
    assert df.columns == ["tweet_scores", "team"]
    assert counter(df, ["tweet_scores", "team"]) == collections.Counter((fmt(n), t) for t, n in want.items())
    assert "Hornets" not in want


def test_sentiment_timeseries(spark, data_dir, joined):
    want = collections.Counter(
        (brute.minute(r["ts"]), brute.sentiment_bucket(r["compound"]), r["team"]) for r in joined(data_dir)
    )
    df = reports.tweets_per_sentiment_per_team_timeseries(spark, data_dir)
    assert df.columns == ["ts_bucket", "sentiment_bucket", "tweet_volume", "team"]
    got = counter(df, ["ts_bucket", "sentiment_bucket", "tweet_volume", "team"])
    assert got == collections.Counter((m, b, fmt(n), t) for (m, b, t), n in want.items())


def _crosstab(rows, key, rules):
    keys = sorted({key(r) for r in rows})
    out = []
    for k in keys:
        out.append((k, *[sum(1 for r in rows if key(r) == k and r["team"] == label) for _, label, _ in rules]))
    return out


def test_sentiment_histogram(spark, data_dir, joined):
    rules = brute.team_rules(data_dir)
    df = reports.sentiment_histogram(spark, data_dir)
    assert df.columns == ["sentiment_bucket", *[f"{kw}_tweets" for kw, _, _ in rules]]
    got = [tuple(r) for r in df.collect()]
    assert got == _crosstab(joined(data_dir), lambda r: brute.sentiment_bucket(r["compound"]), rules)
    assert all(r[4] == 0 for r in got)  # hornets_tweets: nets is tried first


def test_timeseries_histograms(spark, data_dir, joined):
    rules = brute.team_rules(data_dir)
    rows = joined(data_dir)
    got = [tuple(r) for r in reports.timeseries_histogram(spark, data_dir).collect()]
    assert got == _crosstab(rows, lambda r: brute.minute(r["ts"]), rules)
    created = [r for r in rows if r["created"] is not None]
    got = [tuple(r) for r in reports.timeseries_histogram_by_created(spark, data_dir).collect()]
    assert got == _crosstab(created, lambda r: brute.minute(r["created"]), rules)


def test_legacy_counts_equal_true_counts_below_a_thousand(spark, data_dir, joined):
    true = [tuple(r) for r in reports.sentiment_histogram(spark, data_dir).collect()]
    legacy = [tuple(r) for r in reports.sentiment_histogram_legacy_counts(spark, data_dir).collect()]
    cells = collections.Counter(
        (brute.minute(r["ts"]), brute.sentiment_bucket(r["compound"]), r["team"]) for r in joined(data_dir)
    )
    if max(cells.values()) < 1000:
        assert legacy == true


def test_sample_rows_come_from_distinct_joined_rows(spark, data_dir, joined):
    pool = collections.Counter(
        ((r["text"] or "").replace("\n", "") if r["text"] is not None else None, r["positive"], r["neutral"], r["negative"])
        for r in joined(data_dir)
    )
    df = reports.sample_scored_tweets(spark, data_dir, seed=7)
    assert df.columns == ["text", "positive", "neutral", "negative"]
    rows = collections.Counter(tuple(r) for r in df.collect())
    assert sum(rows.values()) == min(10, sum(pool.values()))
    assert all(pool[k] >= n for k, n in rows.items())


def _deliveries(data_dir):
    return brute.load_tweets(data_dir, keep_record=True)


def _latest(rows, newest=True):
    best = {}
    for r in rows:
        k = (r["timestamp"], r["partition"], r["offset"])
        cur = best.get(r["id"])
        if cur is None or (k > cur[0] if newest else k < cur[0]):
            best[r["id"]] = (k, r)
    return [r for _, r in best.values()]


def test_latest_per_id(spark, data_dir):
    want = _latest(_deliveries(data_dir))
    cols = ["id", "ts", "tweet", "text", "retweet_count", "team_location", "team", "created"]
    assert counter(analytics.latest_per_id(spark, data_dir), cols) == collections.Counter(tuple(r[c] for c in cols) for r in want)


def test_retweets_and_top_retweeted(spark, data_dir):
    latest = _latest(_deliveries(data_dir))
    want = collections.defaultdict(lambda: [0, 0, 0])
    for r in latest:
        w = want[r["team"]]
        w[0] += 1
        w[1] += r["retweet_count"] or 0
        w[2] += r["retweet_count"] is None
    got = {r["team"]: [r["tweet_count"], r["retweet_sum"], r["null_retweets"]] for r in analytics.retweet_totals_per_team(spark, data_dir).collect()}
    assert got == dict(want)
    top = collections.defaultdict(list)
    for r in sorted((r for r in latest if r["retweet_count"] is not None), key=lambda r: (-r["retweet_count"], r["id"])):
        if len(top[r["team"]]) < 5:
            top[r["team"]].append((r["id"], r["retweet_count"], r["text"]))
    got = collections.defaultdict(list)
    for r in analytics.top_retweeted_per_team(spark, data_dir).orderBy("team", "rank").collect():
        got[r["team"]].append((r["id"], r["retweet_count"], r["text"]))
    assert got == top


def test_team_sentiment_totals_and_locations(spark, data_dir, joined):
    rows = joined(data_dir)
    got = {r["team"]: r for r in analytics.team_sentiment_totals(spark, data_dir).collect()}
    for team in {r["team"] for r in rows}:
        mine = [r for r in rows if r["team"] == team]
        g = got[team]
        assert g["tweet_count"] == len(mine)
        assert math.isclose(g["compound_sum"], sum(r["compound"] for r in mine), abs_tol=1e-9)
        assert g["positive_count"] == sum(r["compound"] > 0 for r in mine)
        assert g["negative_count"] == sum(r["compound"] < 0 for r in mine)
    want = collections.Counter(r["team_location"] for r in rows)
    assert dict(counter(analytics.tweets_per_location(spark, data_dir), ["team_location", "tweet_count"])) == {
        (k, v): 1 for k, v in want.items()
    }


def test_unscored_orphans_and_coverage(spark, data_dir):
    tweets = brute.load_tweets(data_dir)
    scores, _ = brute.score_lines(data_dir)
    scored_ids = {s["id"] for s in scores}
    tweet_ids = {t["id"] for t in tweets}
    want = collections.Counter((t["id"], t["ts"], t["team"]) for t in tweets if t["id"] not in scored_ids)
    assert counter(analytics.unscored_tweets(spark, data_dir), ["id", "ts", "team"]) == want
    want = collections.Counter((s["batch_id"], s["line_no"], s["id"], s["compound"]) for s in scores if s["id"] not in tweet_ids)
    assert counter(analytics.orphan_scores(spark, data_dir), ["batch_id", "line_no", "id", "compound"]) == want
    cov = collections.defaultdict(lambda: [0, 0])
    for t in tweets:
        c = cov[brute.minute(t["ts"])]
        c[0] += 1
        c[1] += t["id"] in scored_ids
    got = {r["ts_bucket"]: [r["tweets"], r["scored"]] for r in analytics.score_coverage_by_minute(spark, data_dir).collect()}
    assert got == dict(cov)


def test_arrival_lag_histogram(spark, data_dir):
    want = collections.Counter()
    for t in brute.load_tweets(data_dir):
        if t["created"] is not None:
            lag = (t["ts"] - t["created"]) / dt.timedelta(microseconds=1)
            want[math.floor(lag / 60_000_000)] += 1
    assert dict(counter(analytics.arrival_lag_histogram(spark, data_dir), ["lag_minutes", "tweet_count"])) == {
        (k, v): 1 for k, v in want.items()
    }


def test_tagging_variants(spark, data_dir):
    rows = brute.load_tweets(data_dir, word=True, keep_record=True)
    want = collections.Counter((r["partition"], r["offset"], r["id"], r["team"], r["team_location"]) for r in rows)
    got = counter(tagging.tag_team_whole_word(spark, data_dir), tagging.TAG_COLUMNS)
    assert got == want
    rows = brute.load_tweets(data_dir, rule_set="teams_aliases", keep_record=True)
    want = collections.Counter((r["partition"], r["offset"], r["id"], r["team"], r["team_location"]) for r in rows)
    assert counter(tagging.tag_with_rule_set(spark, data_dir), tagging.TAG_COLUMNS) == want


def test_deduplicated_reports(spark, data_dir):
    latest = {r["id"]: r for r in _latest(_deliveries(data_dir))}
    scores, _ = brute.score_lines(data_dir, keep_loaded_at=True)
    newest = {}
    for s in scores:
        k = (s["loaded_at"], s["batch_id"], s["line_no"])
        if s["id"] not in newest or k > newest[s["id"]][0]:
            newest[s["id"]] = (k, s)
    pairs = [(latest[i], s) for i, (_, s) in newest.items() if i in latest]
    want = collections.Counter(t["team"] for t, _ in pairs)
    assert dict(counter(analytics.tweets_per_team_deduplicated(spark, data_dir), ["team", "tweet_count"])) == {
        (k, v): 1 for k, v in want.items()
    }


def test_partition_progress(spark, data_dir):
    recs = brute.distinct_records(data_dir)
    rejected = {(r["topic"], r["partition"], r["offset"]) for r in brute.rejected_records(data_dir)}
    groups = collections.defaultdict(list)
    for r in recs:
        groups[(r["topic"], r["partition"])].append(r)
    got = {(r["topic"], r["partition"]): r for r in analytics.partition_progress(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for k, rs in groups.items():
        offs = [r["offset"] for r in rs]
        g = got[k]
        assert g["records"] == len(offs)
        assert (g["min_offset"], g["max_offset"]) == (min(offs), max(offs))
        assert g["missing_offsets"] == max(offs) - min(offs) + 1 - len(offs)
        assert g["rejected"] == sum((r["topic"], r["partition"], r["offset"]) in rejected for r in rs)


def test_stored_table_jobs_match_direct_queries(spark, sf001):
    direct = [tuple(r) for r in reports.sentiment_histogram(spark, sf001).collect()]
    assert [tuple(r) for r in layout.feed_to_histogram(spark, sf001).collect()] == direct
    cols = ["id", "tweet", "text", "retweet_count", "ts", "team", "compound", "positive", "negative", "neutral"]
    assert counter(layout.cluster_tables_by_id(spark, sf001), cols) == counter(reports.tweet_scores(spark, sf001), cols)
    views = {r["view_name"]: r["row_count"] for r in layout.report_views(spark, sf001).collect()}
    assert views["sentiment_histogram"] == len(direct)
    assert views["tweets_per_team"] == reports.tweets_per_team(spark, sf001).count()
    assert views["tweet_scores"] == reports.tweet_scores(spark, sf001).count()


def test_repeated_ids(spark, data_dir):
    tweets = brute.load_tweets(data_dir)
    scores, _ = brute.score_lines(data_dir)
    n_scores = collections.Counter(s["id"] for s in scores)
    by_id = collections.defaultdict(list)
    for t in tweets:
        by_id[t["id"]].append(t)
    want = {}
    for i, rows in by_id.items():
        if len(rows) > 1:
            want[i] = (len(rows), len({r["tweet"] for r in rows}), min(r["ts"] for r in rows), max(r["ts"] for r in rows), len(rows) * n_scores[i])
    got = {r["id"]: (r["deliveries"], r["distinct_payloads"], r["first_ts"], r["last_ts"], r["joined_rows"]) for r in analytics.repeated_ids(spark, data_dir).collect()}
    assert got == want


def test_sentiment_histogram_deduplicated(spark, data_dir):
    rules = brute.team_rules(data_dir)
    latest = {r["id"]: r for r in _latest(_deliveries(data_dir))}
    scores, _ = brute.score_lines(data_dir, keep_loaded_at=True)
    newest = {}
    for s in scores:
        k = (s["loaded_at"], s["batch_id"], s["line_no"])
        if s["id"] not in newest or k > newest[s["id"]][0]:
            newest[s["id"]] = (k, s)
    pairs = [{"team": latest[i]["team"], "compound": s["compound"]} for i, (_, s) in newest.items() if i in latest]
    got = [tuple(r) for r in analytics.sentiment_histogram_deduplicated(spark, data_dir).collect()]
    assert got == _crosstab(pairs, lambda r: brute.sentiment_bucket(r["compound"]), rules)
