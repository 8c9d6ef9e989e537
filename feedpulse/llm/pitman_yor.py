"""A hierarchical Pitman-Yor language model: learned from some documents, scoring others.

Every word is a context, with a restaurant of its own for the word that follows. All share one
parent restaurant, which also seats the first words of texts, and whose own parent spreads its
mass evenly over the vocabulary and one unknown word. Customers are words of the corpus; every
table of a context sends one customer to the parent.

Pairs of context and word are rows of a table, and so are the totals of the restaurants, so the
model grows with the corpus and not with the memory of a task. Given the totals of the sweep
before, the tables of different pairs are independent: a sweep seats every pair anew and adds up
what each restaurant sends and gets. A pair that occurs once has one table in any case and takes
no part. Probabilities are averages over the last samples.

Words are counted by 64-bit hashes. Up to ``FREQUENT`` of the most frequent words then go by small
numbers: most pairs take a few bytes, and tasks hold the totals of these words. Those of rarer words
are joined. The score of a text is a sum over its words, its contexts and its pairs. Tasks hold the
parts of frequent words and of up to ``FREQUENT`` of the most frequent pairs; one join adds all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.buffers import LOWER, Chunk, mix, prefix_sums, span_hashes, text_chunks, words
from feedpulse.session import Scratch, stored

FREQUENT = 1 << 20
SWEEPS, SAMPLES = 4, 4
STRENGTH = 1.0

_END = np.uint64(0x5DEECE66D << 5)
"""The token after the last word of a text."""
_START = 0
"""Stands for the context of a text's first token, which has none."""
_RARE = np.uint64(1 << 63)
"""Set in the code of a word that has no number, which makes it negative."""
_AS_CONTEXT = 1 << 61
"""Tells a rare word as a context from the same word after a context."""
_NO_PAIR = 1 << 62
"""Set in keys that belong to a text as a whole and meet nothing."""


class Model(NamedTuple):
    words: DataFrame
    """For each word its count ``n``, its probability ``p`` without context, and as a context its
    ``share``: what part of ``p`` its restaurant passes on, so that its probabilities sum to one."""
    pairs: DataFrame
    """For each pair of ``context`` and ``word`` its count ``n`` and the ``score``: log10 of the
    probability of the word in this context."""
    gains: DataFrame
    """By the ``key`` of a pair its ``gain``: what its score has over that of a pair of the same words
    that was never met. Without the pairs in ``frequent``."""
    frequent: pa.Table
    """The same for up to ``FREQUENT`` of the most frequent pairs."""
    numbered: np.ndarray
    """The hashes of the words that have numbers, in order; the first has number 1."""
    unseen: float
    """The probability of a word that was not learned."""
    tokens: int
    vocabulary: int


def _tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts, and where the texts end."""
    own = words(chunk)
    hashes = span_hashes(prefix_sums(LOWER[chunk.data]), own.starts, own.ends)
    return np.insert(hashes, own.last, _END), own.last + np.arange(1, len(own.last) + 1)


def _found(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key its place among the ``known`` ones, which are in order, and whether it is there."""
    if not len(known):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def _codes(hashes: np.ndarray, numbered: np.ndarray) -> np.ndarray:
    at, found = _found(hashes, numbered)
    return np.where(found, at + 1, (hashes | _RARE).view(np.int64))


def _contexts(codes: np.ndarray, stops: np.ndarray) -> np.ndarray:
    contexts = np.concatenate([[_START], codes[:-1]])
    contexts[stops[:-1]] = _START
    return contexts


def _pair_keys(contexts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """One number for each pair: small and exact if both words have numbers, otherwise a hash."""
    hashes = mix(contexts.view(np.uint64) + np.uint64(1)) * np.uint64(3) + codes.view(np.uint64)
    return np.where((contexts >= 0) & (codes >= 0), contexts << 21 | codes, (mix(hashes) | _RARE).view(np.int64))


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs, by its hash; counted within each task as far as memory allows."""

    def combined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        hashes, n = map(np.concatenate, zip(*parts))
        hashes, at = np.unique(hashes, return_inverse=True)
        return hashes, np.bincount(at, n, len(hashes)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                parts.append(np.unique(_tokens(chunk)[0], return_counts=True))
                if sum(len(p[0]) for p in parts) > 2_000_000:
                    parts = [combined(parts)]
                    if len(parts[0][0]) > 1_000_000:
                        hashes, n = parts.pop()
                        yield _batch(hash=hashes.view(np.int64), n=n)
        if parts:
            hashes, n = combined(parts)
            yield _batch(hash=hashes.view(np.int64), n=n)

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _pair_counts(texts: DataFrame, numbered) -> DataFrame:
    """Counts of pairs of context and word, combined within each task as far as memory allows."""

    def combined(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        key, context, word, n = map(np.concatenate, zip(*parts))
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        return [key[first], context[order[first]], word[order[first]], np.add.reduceat(n[order], first)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = []
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                hashes, stops = _tokens(chunk)
                codes = _codes(hashes, numbered.value)
                contexts = _contexts(codes, stops)
                parts.append([_pair_keys(contexts, codes), contexts, codes, np.ones(len(codes), dtype=np.int64)])
                if sum(len(p[0]) for p in parts) > 3_000_000:
                    parts = [combined(parts)]
                    if len(parts[0][0]) > 1_500_000:
                        yield _batch(**dict(zip(("context", "word", "n"), parts.pop()[1:])))
        if parts:
            yield _batch(**dict(zip(("context", "word", "n"), combined(parts)[1:])))

    return texts.mapInArrow(count, "context long, word long, n long").groupBy("context", "word").agg(F.sum("n").alias("n"))


def _most_frequent(df: DataFrame) -> int:
    """The least count ``n`` with which there are at most ``FREQUENT`` rows."""
    least, held = (1 << 63) - 1, 0
    for row in df.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        held += row["count"]
        if held > FREQUENT:
            break
        least = row["n"]
    return least


def _discount(once: int, twice: int) -> float:
    return min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)


def learn(docs: DataFrame, text_column: str = "text") -> Model:
    """Learn from all rows. Null texts are empty; each text ends with a token of its own."""
    texts, context = docs.select(F.col(text_column).alias("text")), docs.sparkSession.sparkContext
    with Scratch(docs.sparkSession, "language_model") as scratch:
        counts = scratch.store(_word_counts(texts))
        top = counts.where(F.col("n") >= _most_frequent(counts)).select("hash").toArrow()
        numbered = np.sort(top["hash"].to_numpy().view(np.uint64))
        shared = context.broadcast(numbered)
        pairs = stored(_pair_counts(texts, shared), "language_model")
        inner, n = F.col("context") != _START, F.col("n")
        varied = scratch.store(pairs.where(inner & (n > 1)))
        # What doesn't change between sweeps: first words sit in the parent at once, single pairs have one table.
        settled = pairs.where(~inner | (n == 1)).select("context", "word", n.cast("double").alias("tables"))

        def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _batch(word=_codes(batch.column("hash").to_numpy().view(np.uint64), shared.value), n=batch.column("n").to_numpy())

        none = F.lit(0.0)
        vocabulary = counts.mapInArrow(coded, "word long, n long").select("word", "n", none.alias("arrived"), none.alias("tables"))
        fixed = scratch.store(_added(vocabulary, settled.mapInArrow(_totals(len(numbered)), _TOTALS)))
        seen = pairs.where(inner).agg(F.count_if(n == 1), F.count_if(n == 2)).first()
        row = fixed.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(n == 1), F.count_if(n == 2)).first()
        size, upper, lower = row[0], _discount(*row[2:]), _discount(*seen)

        def with_chances(state: DataFrame) -> tuple[DataFrame, float, float]:
            """The words with ``p`` and ``weight``, the weight of a new table in the parent for each word, and
            the probability of an unknown word."""
            arrived, root = (x or 0.0 for x in state.agg(F.sum("arrived"), F.sum("root")).first())
            new = (STRENGTH + upper * root) / (size + 1)
            p = (F.col("arrived") - upper * F.col("root") + new) / (STRENGTH + arrived)
            return state.withColumns({"p": p, "weight": STRENGTH + lower * F.col("tables")}), new, new / (STRENGTH + arrived)

        once = varied.select("context", "word", F.lit(1.0).alias("tables")).mapInArrow(_totals(len(numbered)), _TOTALS)
        state, new, unseen = with_chances(scratch.store(_added(fixed, once).withColumn("root", F.lit(1.0))))
        for sweep in range(SWEEPS + 1):
            samples = SAMPLES if sweep == SWEEPS else 1
            chances = context.broadcast(_chances(state, len(numbered)))
            seat, total = _seated(chances, lower, sweep, samples), _totals(len(numbered))
            party = _with_rare(varied, state.where("n > 1"))
            if sweep == SWEEPS:
                seated = stored(party.mapInArrow(seat, "context long, word long, n long, tables double"), "language_model")
                sums = seated.select("context", "word", "tables").mapInArrow(total, _TOTALS)
            else:
                sums = party.mapInArrow(lambda batches, seat=seat, total=total: total(seat(batches)), _TOTALS)
            moved = _added(fixed, sums)
            schema = T.StructType([*moved.schema.fields, T.StructField("root", T.DoubleType())])
            rooted = moved.mapInArrow(_rooted(upper, new, sweep, samples), schema)
            state, new, unseen = with_chances((scratch.store if sweep < SWEEPS else lambda df: stored(df, "language_model"))(rooted))

    every = pairs.where(inner & (n == 1)).withColumn("tables", F.lit(1.0)).unionByName(seated)
    least, gain = _most_frequent(seated), _gains(context.broadcast(_chances(state, len(numbered))), lower)
    frequent, others = (
        _with_rare(part, state).mapInArrow(gain, "key long, gain float") for part in (seated.where(n >= least), every.where(n < least))
    )
    table = state.select("word", "n", "p", (F.col("weight") / (STRENGTH + n)).alias("share"))
    own = F.when(inner, (F.col("n") - lower * F.col("tables")) / (STRENGTH + F.col("customers"))).otherwise(0.0)
    scored = every.unionByName(pairs.where(~inner).withColumn("tables", F.lit(1.0))).join(
        table.select(F.col("word").alias("context"), "share", F.col("n").alias("customers")), "context", "left"
    ).join(table.select("word", "p"), "word")
    scored = scored.select("context", "word", "n", F.log10(own + F.when(inner, F.col("share")).otherwise(1.0) * F.col("p")).alias("score"))
    return Model(table, scored, others, frequent.toArrow(), numbered, unseen, row[1], size)


_TOTALS = "word long, n long, arrived double, tables double"


def _added(words: DataFrame, totals: DataFrame) -> DataFrame:
    """The words with all that arrives for them in the parent, and with all tables of their restaurants."""
    sums = [F.sum(c).alias(c) for c in ("n", "arrived", "tables")]
    return words.unionByName(totals).groupBy("word").agg(*sums)


def _totals(numbers: int):
    """What the tables of pairs add to the totals of their words: numbered words are added up in each task."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {"arrived": np.zeros(numbers + 1), "tables": np.zeros(numbers + 1)}
        for batch in batches:
            tables = batch.column("tables").to_numpy()
            for column, name, other in (("word", "arrived", "tables"), ("context", "tables", "arrived")):
                codes = batch.column(column).to_numpy()
                rare = codes < 0
                sums[name] += np.bincount(codes[~rare], tables[~rare], numbers + 1)
                none = np.zeros(int(rare.sum()))
                part = {"word": codes[rare], "n": none.astype(np.int64), name: tables[rare], other: none}
                yield _batch(**{c: part[c] for c in ("word", "n", "arrived", "tables")})
        used = np.flatnonzero(sums["arrived"] + sums["tables"])
        used = used[used != _START]
        yield _batch(word=used, n=np.zeros(len(used), dtype=np.int64), **{c: x[used] for c, x in sums.items()})

    return total


def _chances(state: DataFrame, numbers: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``weight`` and ``p`` of the numbered words, by number."""
    rows = state.where("word > 0").select("word", "weight", "p").toArrow()  # as a list of rows would take many times the memory
    weight, p = np.ones(numbers + 1), np.ones(numbers + 1)
    weight[rows["word"].to_numpy()], p[rows["word"].to_numpy()] = rows["weight"].to_numpy(), rows["p"].to_numpy()
    return weight, p


def _with_rare(pairs: DataFrame, state: DataFrame) -> DataFrame:
    """The pairs with the ``weight`` of their context and the ``p`` of their word where these are rare."""
    rare, none = state.where("word < 0"), F.lit(None).cast("double")
    far = pairs.where("context < 0 or word < 0").join(
        rare.select(F.col("word").alias("context"), "weight"), "context", "left"
    ).join(rare.select("word", "p"), "word", "left")
    return pairs.where("context >= 0 and word >= 0").withColumns({"weight": none, "p": none}).unionByName(far)


def _chance(batch: pa.RecordBatch, held: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The weight of a new table for each pair."""
    out = np.ones(batch.num_rows)
    for column, own, values in zip(("context", "word"), ("weight", "p"), held):
        codes = batch.column(column).to_numpy()
        out *= np.where(codes < 0, batch.column(own).to_numpy(zero_copy_only=False), values[np.maximum(codes, 0)])
    return out


def _tables(customers: np.ndarray, chance: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """How many tables the customers of each dish take, one after the other; ``chance`` weighs a new
    table. Large parties are seated in groups of an eighth of those present."""
    tables, seated = np.minimum(customers, 1), np.minimum(customers, 1)
    active = np.flatnonzero(customers > seated)
    while len(active):
        here, new = seated[active], chance[active]
        group = np.minimum(np.maximum(here // 8, 1), customers[active] - here)
        tables[active] += random.binomial(group, new / (here - discount * tables[active] + new))
        seated[active] += group
        active = active[seated[active] < customers[active]]
    return tables


def _seated(chances, discount: float, seed: int, samples: int):
    """Seat the customers of each pair; ``tables`` is the mean of the samples."""

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                context, word, n = (batch.column(c).to_numpy() for c in ("context", "word", "n"))
                random = np.random.default_rng([seed, int(word[0]) & 0xFFFFFFFF, int(context[0]) & 0xFFFFFFFF])
                chance = _chance(batch, chances.value)
                tables = sum(_tables(n, chance, discount, random) for _ in range(samples)) / samples
                yield _batch(context=context, word=word, n=n, tables=tables)

    return seat


def _rooted(discount: float, new: float, seed: int, samples: int):
    """Seat the customers of the parent restaurant; ``root`` is the mean of its tables."""

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                arrived = batch.column("arrived").to_numpy().astype(np.int64)
                random = np.random.default_rng([seed, batch.column("word")[0].as_py() & 0xFFFFFFFF])
                root = sum(_tables(arrived, np.full(len(arrived), new), discount, random) for _ in range(samples)) / samples
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(root)], [*batch.schema.names, "root"])

    return seat


def _gains(chances, discount: float):
    def gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, n, tables = (batch.column(c).to_numpy() for c in ("context", "word", "n", "tables"))
            gains = np.log10(1 + (n - discount * tables) / _chance(batch, chances.value))
            yield _batch(key=_pair_keys(context, word), gain=gains.astype(np.float32))

    return gain


class _Held(NamedTuple):
    """What tasks hold to score texts: by number, the parts of words and contexts; by key, those of pairs."""

    numbered: np.ndarray
    base: np.ndarray
    word: np.ndarray
    context: np.ndarray
    keys: np.ndarray
    gains: np.ndarray


def _held(model: Model, bottom: int) -> _Held:
    rows = model.words.where("word > 0").select("word", "n", "p", "share").toArrow()
    n, p, share = (np.ones(len(model.numbered) + 1) for _ in range(3))
    for values, column in ((n, "n"), (p, "p"), (share, "share")):
        values[rows["word"].to_numpy()] = rows[column].to_numpy()
    order = np.argsort(model.frequent["key"].to_numpy())
    pairs = (model.frequent[c].to_numpy()[order] for c in ("key", "gain"))
    return _Held(model.numbered, np.log10((n + 1) / bottom), np.log10(p), np.log10(share), *pairs)


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens`` (words and the end), ``n_known`` (tokens that
    occur in what was learned), ``base_score`` and ``score``: log10 probabilities of the text under
    add-one counts of single tokens and under the model. Null and empty texts are an end alone."""
    bottom, unseen = model.tokens + model.vocabulary + 1, float(np.log10(model.unseen))
    shared = docs.sparkSession.sparkContext.broadcast(_held(model, bottom))
    texts = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"))
    part = T.DataType.fromDDL("part struct<tokens:bigint,known:bigint,base:double,score:double>, key bigint")
    schema = T.StructType([*texts.schema.fields[:2], *part.fields])

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, with what is known of it here, and one for each key that is still to be met."""
        held = shared.value
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                hashes, stops = _tokens(chunk)
                codes = _codes(hashes, held.numbered)
                contexts = _contexts(codes, stops)
                keys, near, starts = _pair_keys(contexts, codes), codes >= 0, np.concatenate([[0], stops[:-1]])
                at, found = _found(keys, held.keys)
                base = np.where(near, held.base[np.maximum(codes, 0)], -np.log10(bottom))
                score = np.where(near, held.word[np.maximum(codes, 0)], unseen) + held.context[np.maximum(contexts, 0)]
                score[found] += held.gains[at[found]]
                sums = [np.add.reduceat(x, starts) for x in (near.astype(np.int64), base, score)]
                ids, rows = (batch.column(c).slice(chunk.first, chunk.last - chunk.first) for c in ("id", "row"))
                part = pa.StructArray.from_arrays([pa.array(x) for x in (stops - starts, *sums)], ["tokens", "known", "base", "score"])
                yield pa.RecordBatch.from_arrays([ids, rows, part, pa.array(rows.to_numpy() | _NO_PAIR)], schema.names)

                text = np.repeat(rows.to_numpy(), stops - starts)
                open_pairs, far = ~found & (contexts != _START), contexts < 0
                text = np.concatenate([text[open_pairs], text[~near], text[far]])
                keys = np.concatenate([keys[open_pairs], codes[~near], contexts[far] ^ _AS_CONTEXT])
                yield pa.RecordBatch.from_arrays([pa.nulls(len(keys), ids.type), pa.array(text), pa.nulls(len(keys), part.type), pa.array(keys)], schema.names)

    rare, none = model.words.where("word < 0"), F.lit(0.0)
    parts = model.gains.select("key", F.lit(0).alias("known"), none.alias("base"), F.col("gain").cast("double").alias("score")).unionByName(
        rare.select(F.col("word").alias("key"), F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"), (F.log10("p") - unseen).alias("score"))
    ).unionByName(
        rare.select(F.col("word").bitwiseXOR(F.lit(_AS_CONTEXT)).alias("key"), F.lit(0).alias("known"), none.alias("base"), F.log10("share").alias("score"))
    )
    met = texts.mapInArrow(begin, schema).join(parts, "key", "left").where("part is not null or known is not null")
    total = lambda name: F.sum(F.coalesce(F.col(f"part.{name}"), F.col(name)))
    return stored(
        met.groupBy("row").agg(
            F.first("id", ignorenulls=True).alias(id_column), F.sum("part.tokens").alias("n_tokens"), total("known").alias("n_known"),
            total("base").alias("base_score"), total("score").alias("score"),
        ).drop("row"),
        "text_scores",
    )
