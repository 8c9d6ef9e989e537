"""Sentiment scoring and approximate reports against brute-force Python on the feed tables."""

from __future__ import annotations

import collections
import decimal
import math
import string

from pyspark.sql import functions as F

from feedpulse.operators import analytics as operators
from feedpulse.plans import analytics, scoring

import brute

def py_scores(text, lexicon, kinds):
    """The scoring rules, token by token, in plain Python."""
    if text is None:
        return (0.0, 0.0, 0.0, 0.0)
    toks = []
    for t in text.split():
        s = t.strip(string.punctuation)
        t = t if len(s) <= 2 else s
        if len(t) > 1:
            toks.append(t)
    if not toks:
        return (0.0, 0.0, 0.0, 0.0)
    upper = [t.isupper() for t in toks]
    capdiff = 0 < sum(upper) < len(toks)
    lowered = [t.lower() for t in toks]
    but = lowered.index("but") if "but" in lowered else -1
    vals = []
    for i, t in enumerate(toks):
        low = lowered[i]
        v = lexicon.get(low)
        if v is None or kinds.get(low) in ("booster", "dampener"):
            v = 0.0
        if v != 0:
            if upper[i] and capdiff:
                v += 0.733 if v > 0 else -0.733
            for d, w in ((1, 1.0), (2, 0.95), (3, 0.9)):
                if i - d < 0:
                    continue
                p, pl = toks[i - d], lowered[i - d]
                if pl in lexicon:
                    continue
                s = {"booster": 0.293, "dampener": -0.293}.get(kinds.get(pl), 0.0)
                if v < 0:
                    s = -s
                if s != 0 and p.isupper() and capdiff:
                    s = s + 0.733 if v > 0 else s - 0.733
                v = v + s * w
                if kinds.get(pl) == "negator" or "n't" in pl:
                    v = v * -0.74
            if but >= 0 and i < but:
                v *= 0.5
            elif but >= 0 and i > but:
                v *= 1.5
        vals.append(decimal.Decimal(v).quantize(decimal.Decimal("1e-12")))
    e = min(text.count("!"), 4) * 0.292
    q = text.count("?")
    e += 0.96 if q > 3 else (q * 0.18 if q > 1 else 0.0)
    total = sum(vals)
    s = float(total)
    s = s + e if total > 0 else (s - e if total < 0 else s)
    compound = max(-1.0, min(1.0, s / math.sqrt(s * s + 15)))
    pm = float(sum(v + 1 for v in vals if v > 0))
    nm = float(sum(1 - v for v in vals if v < 0))
    zeros = sum(1 for v in vals if v == 0)
    if pm > nm:
        pm += e
    elif pm < nm:
        nm += e
    tot = pm + nm + zeros
    return (compound, pm / tot, nm / tot, zeros / tot)


def test_score_tweets_matches_python_rules(spark, sf001):
    lexicon = {}
    for r in brute.read(sf001, "sentiment_lexicon"):
        tok = r["token"].strip().lower()
        lexicon[tok] = min(lexicon.get(tok, r["valence"]), r["valence"])
    kinds = {r["word"].strip().lower(): r["kind"] for r in brute.read(sf001, "modifier_words")}
    rows = brute.load_tweets(sf001, keep_record=True)
    want = {(r["partition"], r["offset"]): py_scores(r["text"], lexicon, kinds) for r in rows if r["text"] is not None}
    got = {(r["partition"], r["offset"]): (r["compound"], r["positive"], r["negative"], r["neutral"]) for r in scoring.score_tweets(spark, sf001).collect()}
    assert set(got) == set(want)
    bad = [k for k in want if any(abs(a - b) > 6e-4 for a, b in zip(got[k], want[k]))]
    assert not bad, [(k, got[k], want[k]) for k in bad[:5]]


def test_approximate_reports_are_within_bounds(spark, data_dir):
    rows = brute.load_tweets(data_dir, keep_record=True)
    authors = collections.defaultdict(set)
    for r in rows:
        uid = r["obj"].get("user", {}).get("id") if isinstance(r["obj"].get("user"), dict) else None
        if isinstance(uid, int) and not isinstance(uid, bool):
            authors[r["team"]].add(uid)
    got = {r["team"]: r["approx_authors"] for r in analytics.approx_distinct_authors_per_team(spark, data_dir).collect()}
    for team, exact in authors.items():
        n = len(exact)
        assert abs(got[team] - n) <= (2 if n <= 100 else 0.05 * n), (team, got[team], n)
    joined = brute.tweet_scores(data_dir)
    by_team = collections.defaultdict(list)
    for r in joined:
        by_team[r["team"]].append(r["compound"])
    for r in analytics.approx_compound_quantiles_per_team(spark, data_dir).collect():
        vals = sorted(by_team[r["team"]])
        n = len(vals)
        assert r["n"] == n
        for p, est in ((0.5, r["q50"]), (0.9, r["q90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r["team"], p)


def test_quantiles_of_a_repeated_id_need_no_pairs(spark):
    """One id with 60,000 deliveries and as many scores has 3.6 billion joined rows."""
    many = spark.range(60_000)
    one = spark.createDataFrame([(2, "Nets"), (3, "Nets"), (3, "Hawks"), (4, None), (5, "Heat")], "id long, team string")
    tweets = many.select(F.lit(1).cast("long").alias("id"), F.lit("Hawks").alias("team")).unionByName(one)
    scores = spark.createDataFrame([(2, -0.5), (3, 0.25), (3, 0.75), (4, 0.0), (6, 1.0)], "id long, compound double")
    scores = scores.unionByName(many.select(F.lit(1).cast("long").alias("id"), (F.col("id") % 10 / 10).alias("compound")))
    got = {tuple(r) for r in operators.approx_compound_quantiles_per_team(tweets, scores).collect()}
    assert got == {("Hawks", 60_000**2 + 2, 0.4, 0.8), ("Nets", 3, 0.25, 0.75), (None, 1, 0.0, 0.0)}


def test_exported_lines_read_back_to_the_same_values(spark, data_dir, tmp_path):
    from feedpulse.operators.score_lines import parse_score_lines
    from feedpulse.plans import loads

    lines = scoring.export_tweet_sentiment(spark, data_dir, out_dir=str(tmp_path / "lines"))
    assert lines.columns == ["batch_id", "line_no", "line"]
    back = parse_score_lines(lines.withColumn("loaded_at", F.current_timestamp()))
    assert back.filter(F.col("reason").isNotNull()).count() == 0
    assert lines.filter(F.col("line").rlike(r"\s$")).count() == 0
    cols = ["batch_id", "line_no", "id", "compound", "positive", "negative", "neutral"]
    original = collections.Counter(tuple(r) for r in loads.load_tweet_sentiment(spark, data_dir).select(*cols).collect())
    assert collections.Counter(tuple(r) for r in back.select(*cols).collect()) == original
    written = spark.read.text(str(tmp_path / "lines"))
    assert written.count() == sum(original.values())


def test_custom_transform_scores_like_the_spark_decoder(spark, sf001):
    custom = {(r["partition"], r["offset"]): tuple(r)[4:] for r in scoring.custom_transform(spark, sf001).collect()}
    native = {(r["partition"], r["offset"]): tuple(r)[4:] for r in scoring.score_tweets(spark, sf001).collect()}
    assert custom == native


def test_classifier_accuracy_on_held_out_posts(spark, sf001, sf01):
    from feedpulse.operators import classifier
    from feedpulse.plans import labels
    from feedpulse.session import materialize

    examples = materialize(labels.labelled_texts(spark, sf01))
    held_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model = classifier.train(examples.filter(~held_out))
    test = examples.filter(held_out)
    scored = classifier.predict(model, test)
    accuracy = scored.select(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert test.count() >= 50 and accuracy >= 0.6
    out = labels.train_sentiment_classifier(spark, sf001)
    assert out.columns == ["id", "ts", "predicted"]
    assert set(r[0] for r in out.select("predicted").distinct().collect()) <= {"positive", "negative", "neutral"}
