from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import pieces, warc


def test_pages_survive_archives(spark, monkeypatch):
    monkeypatch.setattr(warc, "READ_GAP", 10)
    rng = random.Random(1)
    bodies = ["", None, "é\r\n\r\nWARC/1.1\r\n", "x" * 70000] + ["".join(rng.choices("ab \r\n", k=50)) for _ in range(20)]
    rows = [(i, rng.choice(["http://a.example/ä b\r\nX: y", None]), rng.choice(bodies)) for i in range(200)]
    rows += [(None, "http://b.example", "alone"), (7, "u", "twice"), (7, "u", "twice")]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), least=2)
    first = {}
    for i, _, body in rows:
        if i is not None:
            first[body or ""] = min(i, first.get(body or "", i))
    want = []
    for i, url, body in rows:
        data, other = (body or "").encode(), first.get(body or "")
        refers = other if i is not None and other != i and len(data) >= 2 else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, url, refers, "response" if refers is None else "revisit", len(data), digest, data if refers is None else None))
    got = [(r.id, r.url, r.refers_to, r.type, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)) for r in warc.read_records(index).collect()]
    key = lambda r: str(r)
    assert sorted([(*g[:6], g[6] or b"") for g in got], key=key) == sorted([(*w[:6], w[6] or b"") for w in want], key=key)
    some = warc.read_records(index.where("id % 10 = 3"))
    assert some.count() == 20
    with pytest.raises(Exception, match="another record"):
        warc.read_records(index.where("id < 9").withColumn("id", F.col("id") + 1)).collect()
    assert warc.read_records(warc.write_archives(index.select("id", "url", F.lit("").alias("html")).limit(0), id_column="id")).count() == 0


def test_pieces_equal_the_library(spark, sf0001):
    from sentencepiece import SentencePieceProcessor

    model = pieces.default_model()
    library = SentencePieceProcessor(model_file=model)
    rng = random.Random(2)
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts += ["", None, " ", "  a  b ", "\n\n x\ty\r\n", "漢字 ok 🎉é", "a" * 300, "▁x", "Hello   world" * 9, "\x00"]
    texts += ["".join(rng.choices("aehinorst  \n.,'0", k=200)) for _ in range(50)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    rows = pieces.decode(pieces.encode(df, model), model).collect()
    for r in rows:
        assert list(r.pieces) == library.encode(texts[r.doc_id] or "")
        assert r.decoded == (texts[r.doc_id] or "").replace("▁", " ")
    assert pieces.encode(df.limit(0), model).count() == 0
    assert os.path.basename(model)


def test_long_words_are_not_remembered():
    vocabulary = pieces.Vocabulary(pieces.default_model())
    encoder = pieces.Encoder(vocabulary.pieces, vocabulary.byte_ids)
    long = b" " + b"abc" * 1000
    first = encoder.encode_words([b" word", long])
    assert list(encoder.known) == [b" word"]
    assert encoder.encode_words([b" word", long]) == first


def test_words_encoded_together_equal_words_encoded_alone():
    vocabulary = pieces.Vocabulary(pieces.default_model())
    together, alone = (pieces.Encoder(vocabulary.pieces, vocabulary.byte_ids) for _ in range(2))
    rng = random.Random(3)
    words = sorted({(" " + "".join(rng.choices("aehinorst漢é🎉", k=rng.randrange(1, 12)))).encode() for _ in range(500)})
    numbers, count = together.encode_short(words)
    assert np.split(numbers, np.cumsum(count)[:-1])[7].tolist() == next(alone.encode_long([words[7].decode().replace(" ", "▁")]))
    assert numbers.tolist() == [n for p in alone.encode_long([w.decode().replace(" ", "▁") for w in words]) for n in p]


def test_neighbours_stay_apart_if_merging_both_anew_changes_nothing():
    vocabulary = pieces.Vocabulary(pieces.default_model())
    encoder = pieces.Encoder(vocabulary.pieces, vocabulary.byte_ids)

    def merged(text: str) -> list[str]:
        parts = list(text)
        while joined := [(vocabulary.pieces[a + b][1], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in vocabulary.pieces]:
            at = -max(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    rng = random.Random(4)
    common = [p for p in vocabulary.pieces if len(p) < 4 and p.isascii()]
    found = set()
    for left, right in (rng.choices(common, k=2) for _ in range(3000)):
        apart = encoder.stay_apart([vocabulary.pieces[left][0] << 32 | vocabulary.pieces[right][0]])
        assert apart == [merged(left + right) == [left, right]]
        found.update(apart)
    assert found == {True, False}
