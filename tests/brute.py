"""Brute-force implementations in plain Python, record by record.

They restate what the Spark jobs compute in the most direct way possible (no Spark, no
shortcuts), so the tests can compare whole outputs row for row on small tables.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import re

import pyarrow.parquet as pq

INT_RE = re.compile(r"[+-]?[0-9]+")
NUM_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
EPOCH = dt.datetime(1970, 1, 1)
END_SECONDS = 253402300800


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _no_duplicate_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def parse_int64(text: str) -> int | None:
    t = text.strip()
    if not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def parse_decimal(value) -> decimal.Decimal | None:
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return decimal.Decimal(value)
    if isinstance(value, float):
        return decimal.Decimal(repr(value)) if value == value and abs(value) != float("inf") else None
    if isinstance(value, str):
        t = value.strip()
        return decimal.Decimal(t) if NUM_RE.fullmatch(t) else None
    return None


def round_half_away(d: decimal.Decimal) -> int:
    return int(d.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


def decode_record(value: bytes | None):
    """(reason, id, payload text, parsed object)."""
    if value is None:
        return "encoding", None, None, None
    try:
        s = value.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding", None, None, None
    fields = s.split("\t")
    if len(fields) != 2:
        return "fields", None, None, None
    pid = parse_int64(fields[0])
    if pid is None:
        return "id", None, None, None
    tweet = fields[1].replace("\\\\", "\\")
    try:
        obj = json.loads(tweet, object_pairs_hook=_no_duplicate_keys)
    except (ValueError, RecursionError):
        return "json", pid, tweet, None
    if not isinstance(obj, dict):
        return "json", pid, tweet, None
    return None, pid, tweet, obj


def tag(text: str | None, rules: list[tuple[str, str, str]], word: bool = False) -> tuple[str, str]:
    if text is None:
        return "Unknown", "Unknown"
    low = text.lower()
    for kw, label, loc in rules:
        if word:
            if re.search(rf"(?<![^\W]){re.escape(kw)}(?![^\W])", low):
                return label, loc
        elif kw in low:
            return label, loc
    return "Unknown", "Unknown"


def team_rules(data_dir: str, rule_set: str = "teams") -> list[tuple[str, str, str]]:
    rows = [r for r in read(data_dir, "tag_rules") if r["rule_set"] == rule_set]
    rows.sort(key=lambda r: (r["priority"], r["rule_id"]))
    return [(r["keyword"], r["label"], r["location"]) for r in rows]


def distinct_records(data_dir: str) -> list[dict]:
    seen = {}
    for r in read(data_dir, "feed_records"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def load_tweets(data_dir: str, word: bool = False, rule_set: str = "teams", keep_record: bool = False) -> list[dict]:
    rules = team_rules(data_dir, rule_set)
    out = []
    for r in distinct_records(data_dir):
        reason, pid, tweet, obj = decode_record(r["value"])
        if reason:
            continue
        text = obj.get("text") if isinstance(obj.get("text"), str) else None
        rc = parse_decimal(obj.get("retweet_count"))
        rc = round_half_away(rc) if rc is not None else None
        if rc is not None and not -(2**31) <= rc < 2**31:
            rc = None
        secs = parse_decimal(obj.get("created_at"))
        created = None
        if secs is not None and 0 <= secs < END_SECONDS:
            created = EPOCH + dt.timedelta(microseconds=round_half_away(secs * 1_000_000))
        ts = r["timestamp"].replace(microsecond=0, tzinfo=None)
        team, loc = tag(text, rules, word)
        row = {
            "id": pid,
            "ts": ts,
            "tweet": tweet,
            "text": text,
            "retweet_count": rc,
            "team_location": loc,
            "team": team,
            "created": created,
        }
        if keep_record:
            row.update(
                partition=r["partition"],
                offset=r["offset"],
                timestamp=r["timestamp"].replace(tzinfo=None),
                obj=obj,
            )
        out.append(row)
    return out


def rejected_records(data_dir: str) -> list[dict]:
    out = []
    for r in distinct_records(data_dir):
        reason, *_ = decode_record(r["value"])
        if reason:
            out.append(
                {
                    "topic": r["topic"],
                    "partition": r["partition"],
                    "offset": r["offset"],
                    "reason": reason,
                    "value": r["value"],
                }
            )
    return out


def _score_line(line: str):
    fields = line.split("\t")
    if len(fields) != 5:
        return "fields", None
    pid = parse_int64(fields[0])
    if pid is None:
        return "id", None
    nums = []
    for f in fields[1:]:
        t = f.strip()
        if not NUM_RE.fullmatch(t):
            return "number", None
        nums.append(float(t))
    c, p, n, u = nums
    if not (-1 <= c <= 1 and 0 <= p <= 1 and 0 <= n <= 1 and 0 <= u <= 1):
        return "range", None
    return None, (pid, c, p, n, u)


def score_lines(data_dir: str, keep_loaded_at: bool = False) -> tuple[list[dict], list[dict]]:
    seen = {}
    for r in read(data_dir, "score_lines"):
        seen.setdefault((r["batch_id"], r["line_no"]), r)
    good, bad = [], []
    for (b, ln), r in seen.items():
        reason, vals = _score_line(r["line"])
        if reason:
            bad.append({"batch_id": b, "line_no": ln, "reason": reason, "line": r["line"]})
        else:
            pid, c, p, n, u = vals
            row = {"batch_id": b, "line_no": ln, "id": pid, "compound": c, "positive": p, "negative": n, "neutral": u}
            if keep_loaded_at:
                row["loaded_at"] = r["loaded_at"]
            good.append(row)
    return good, bad


def tweet_scores(data_dir: str) -> list[dict]:
    tweets = load_tweets(data_dir)
    good, _ = score_lines(data_dir)
    by_id = collections.defaultdict(list)
    for s in good:
        by_id[s["id"]].append(s)
    out = []
    for t in tweets:
        for s in by_id.get(t["id"], []):
            out.append({**t, **{k: s[k] for k in ("compound", "positive", "negative", "neutral")}})
    return out


def sentiment_bucket(compound: float) -> float:
    d = decimal.Decimal(repr(compound)).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
    tenths = int(d * 10)
    return tenths / 10.0


def minute(ts: dt.datetime) -> dt.datetime:
    return ts.replace(second=0, microsecond=0)
