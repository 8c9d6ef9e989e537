"""Reports about authors equal plain Python over the same tables."""

from __future__ import annotations

import collections

import brute
import numpy as np
import pytest

from feedpulse.operators import authors as operators
from feedpulse.plans import authors


def newest(rows, order):
    best = {}
    for r in rows:
        if r["id"] not in best or order(r) > order(best[r["id"]]):
            best[r["id"]] = r
    return best


def author_of(post):
    user = post["obj"].get("user")
    author = user.get("id") if isinstance(user, dict) else None
    return author if type(author) is int and -(2**63) <= author < 2**63 else None


def newest_posts(data_dir):
    posts = newest(brute.load_tweets(data_dir, keep_record=True), lambda t: (t["timestamp"], t["partition"], t["offset"]))
    return {i: t for i, t in posts.items() if author_of(t) is not None}


def test_fan_rivalries(spark, data_dir):
    posts = {i: t for i, t in newest_posts(data_dir).items() if t["team"] != "Unknown"}
    scores = newest(brute.score_lines(data_dir, keep_loaded_at=True)[0], lambda s: (s["loaded_at"], s["batch_id"], s["line_no"]))
    order = [label for _, label, _ in brute.team_rules(data_dir)]
    counts = collections.defaultdict(collections.Counter)
    for t in posts.values():
        counts[author_of(t)][t["team"]] += 1
    fan = {a: max(c, key=lambda team: (c[team], -order.index(team))) for a, c in counts.items()}
    groups = collections.defaultdict(list)
    for i, t in posts.items():
        if i in scores:
            groups[fan[author_of(t)], t["team"]].append((author_of(t), scores[i]["compound"]))
    found = {(r.fan_team, r.team): r for r in authors.fan_rivalries(spark, data_dir).collect()}
    assert groups and found.keys() == groups.keys()
    for key, rows in groups.items():
        assert (found[key].fans, found[key].posts) == (len({a for a, _ in rows}), len(rows))
        assert found[key].mean_compound == pytest.approx(sum(c for _, c in rows) / len(rows), abs=1e-9)


def ranks(names, links):
    """PageRank by solving its equations."""
    names, n = sorted(names), len(names)
    at = {a: i for i, a in enumerate(names)}
    matrix = np.zeros((n, n))
    for a, b in links:
        matrix[at[b], at[a]] = 1
    cites = matrix.sum(axis=0)
    matrix = np.where(cites > 0, matrix / np.maximum(cites, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))))


def check_ranks(found, names, links):
    want, cited_by = ranks(names, links), collections.Counter(b for _, b in links)
    assert len(found) == len(want)
    assert {r.author_id: r.cited_by for r in found} == {a: cited_by[a] for a in names}
    assert {r.author_id: r["rank"] for r in found} == pytest.approx(want, rel=1e-3)
    assert sum(r["rank"] for r in found) == pytest.approx(1)


def test_influential_authors(spark, data_dir):
    posts = newest_posts(data_dir)
    links = set()
    for t in posts.values():
        quoted = t["obj"].get("quoted_status")
        for other in (t["obj"].get("in_reply_to_status_id"), quoted.get("id") if isinstance(quoted, dict) else None):
            if type(other) is int and other in posts and author_of(posts[other]) != author_of(t):
                links.add((author_of(t), author_of(posts[other])))
    assert links
    check_ranks(authors.influential_authors(spark, data_dir).collect(), {author_of(t) for t in posts.values()}, links)


def test_ranks_of_circles(spark):
    # Posts made up for the test: two authors who only cite each other, one whom all others cite, one who
    # cites only a missing post and their own, and a post without an author.
    rows = [(1, 10, [2]), (2, 20, [1]), (3, 30, []), (9, 90, [9, 404]), (99, None, [3])]
    rows += [(100 + i, 100 + i, [3, 3] + ([1] if i % 2 else [])) for i in range(40)]
    found = operators.influential_authors(spark.createDataFrame(rows, "id long, author_id long, linked_ids array<long>")).collect()
    links = {(10, 20), (20, 10)} | {(100 + i, 30) for i in range(40)} | {(101 + i, 10) for i in range(0, 40, 2)}
    check_ranks(found, {a for _, a, _ in rows if a}, links)


def test_no_authors(spark):
    posts = spark.createDataFrame([], "id long, author_id long, linked_ids array<long>")
    assert operators.influential_authors(posts).count() == 0


def test_authors_are_joined_without_broadcasts(spark):
    rows = [(1, 10, [2]), (2, 20, [1]), (3, 30, [1])]
    found = operators.influential_authors(spark.createDataFrame(rows, "id long, author_id long, linked_ids array<long>"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
