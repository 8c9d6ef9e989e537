from __future__ import annotations

import random

from feedpulse.llm import byte_pairs


def test_tokens_equal_the_library(spark, sf0001, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3000)
    model = byte_pairs.default_model()
    library = Tokenizer.from_file(model)
    rng = random.Random(3)
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts += ["", None, " ", "  a  b ", "\n\n x\ty\r\n ", "漢字 ok 🎉é", "it's  we'LL x\x1c\x85y", "<|endoftext|> a<|endoftext|>", "\x00"]
    texts += ["a" * n for n in (63, 64, 65, 5000)] + ["".join(rng.choices("abcdef", k=3000))]
    texts += ["".join(rng.choices("aehinorst  \n.,'0é", k=200)) for _ in range(50)] + ["twice", "twice"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    rows = byte_pairs.decode(byte_pairs.encode(df, model), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.tokens == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False) == (texts[r.doc_id] or "")
    assert byte_pairs.encode(df.limit(0), model).count() == 0


def test_parts_of_a_long_text_have_the_tokens_of_the_whole(monkeypatch):
    encoder = byte_pairs.Encoder(byte_pairs.Vocabulary(byte_pairs.default_model()))
    rng = random.Random(4)
    text = "".join(rng.choices("ab  \n.'s1é", k=20000))
    whole = encoder.encode([text])[0]
    monkeypatch.setattr(byte_pairs, "PART_CHARS", 100)
    parts = list(byte_pairs.text_parts(text))
    assert len(parts) > 50 and "".join(parts) == text
    assert b"".join(encoder.encode(parts)) == whole
