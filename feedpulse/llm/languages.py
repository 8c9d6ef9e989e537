"""Language labels for spans of text, learned from labelled documents.

Every word gets a score for each language from the four-byte strings in it. The script of a word
leaves only the languages that are written in it. The best path through the words, where every
change of language costs a penalty, labels the spans of a mixed text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.buffers import IS_SPACE, LOWER, Chunk, Words, text_chunks, words
from feedpulse.llm.documents import without

SLOTS = 1 << 18
SWITCH = 24.0
"""What a change of language costs, in natural log units: about four words of clear evidence."""
SCRIPT_SHARE = 0.01
"""A language is a candidate for a script that at least this share of its words is written in."""

#: First code points of ranges and their scripts, from the Unicode block list.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0700, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"), (0x0E00, "Thai"), (0x0E80, "other"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"),
]
NAMES = sorted({name for _, name in SCRIPTS})


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray
    """Natural log probability of each slot of four-byte strings, by language."""
    written: np.ndarray
    """For each script, which languages are candidates."""


def _script_table() -> np.ndarray:
    """The script of a character by the first two bytes of its UTF-8 form."""
    firsts = np.array([first for first, _ in SCRIPTS])
    numbers = np.array([NAMES.index(name) for _, name in SCRIPTS], dtype=np.uint8)
    lead, second = np.arange(65536) >> 8, np.arange(65536) & 63
    point = np.where(lead < 0xC0, lead & 0x7F, np.where(lead < 0xE0, (lead & 31) << 6 | second, (lead & 15) << 12 | second << 6))
    table = numbers[np.searchsorted(firsts, point, side="right") - 1]
    table[lead >= 0xF0] = NAMES.index("other")
    return table


def _features(chunk: Chunk) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a chunk, the slot of the four bytes around each byte, and each word's script."""
    data = np.where(IS_SPACE[chunk.data], np.uint8(0x20), LOWER[chunk.data])
    padded = np.concatenate([[0x20], data, [0x20, 0x20]]).astype(np.uint32)
    four = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    slots = (four * np.uint32(0x9E3779B1)) >> np.uint32(14)
    own = words(chunk)
    # A word that opens with ASCII may still be in another script only by its first longer character.
    wide = np.flatnonzero(data >= 0xC3)
    at = np.concatenate([wide, [len(data)]])[np.searchsorted(wide, own.starts)]
    at = np.where(at < own.ends, at, own.starts)
    follow = np.concatenate([data, [0]]).astype(np.int64)
    scripts = _script_table()[follow[at] << 8 | follow[at + 1]] if len(at) else np.zeros(0, np.uint8)
    return own, slots, scripts


def learn(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> Model:
    """Count four-byte strings and scripts by language over all ``labelled`` rows. Rows without a
    text or a language teach nothing."""
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("text is not null and lang is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for chunk in text_chunks(batch.column("text")):
                own, found, script = _features(chunk)
                byte_text = np.repeat(np.arange(len(chunk.starts)), chunk.ends - chunk.starts)
                word_text = np.repeat(np.arange(len(chunk.starts)), own.last - own.first)
                for lang in set(langs[chunk.first : chunk.last]):
                    mine = langs[chunk.first : chunk.last] == lang
                    slots[lang] = slots.get(lang, 0) + np.bincount(found[mine[byte_text]], minlength=SLOTS)
                    scripts[lang] = scripts.get(lang, 0) + np.bincount(script[mine[word_text]], minlength=len(NAMES))
        names = list(slots)
        blobs = [[table[n].astype(np.int64).tobytes() for n in names] for table in (slots, scripts)]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *[pa.array(b, pa.binary()) for b in blobs]], ["lang", "slots", "scripts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                parts = [np.frombuffer(row[c], np.int64) for c in ("slots", "scripts")]
                sums[row["lang"]] = [a + b for a, b in zip(sums.get(row["lang"], [0, 0]), parts)]
        columns = [pa.array([s[i].tobytes() for s in sums.values()], pa.binary()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), *columns], ["lang", "slots", "scripts"])

    schema = "lang string, slots binary, scripts binary"
    found = sorted(rows.mapInArrow(count, schema).repartition("lang").mapInArrow(add, schema).collect())
    counts = np.array([np.frombuffer(r.slots, np.int64) for r in found], dtype=np.float64).reshape(-1, SLOTS)
    scores = np.log((counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * SLOTS))
    scripts = np.array([np.frombuffer(r.scripts, np.int64) for r in found]).reshape(-1, len(NAMES))
    written = scripts >= np.maximum(SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True), 1)
    return Model([r.lang for r in found], np.ascontiguousarray(scores.T.astype(np.float32)), written.T)


def label(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Each row with ``language``, the one that most of the text is in, ``language_share``, its share
    of the text's words by length, and ``language_spans``: successive ``(start, stop, language)`` in
    bytes. Text that is null or has no letter is ``und`` with share 0 and no spans, as is all text
    under a model that has learned nothing. Input columns of these names are replaced."""
    docs = without(docs, "language", "language_share", "language_spans", "__label")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = "array<struct<start:int,stop:int,language:string>>"
    schema = T.StructType([*docs.schema.fields, *T.DataType.fromDDL(f"language string, language_share double, language_spans {span}").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, None], dtype=object)
        for batch in batches:
            for chunk in text_chunks(batch.column("__text")):
                best, share, spans = _label_chunk(chunk, shared.value)
                taken = batch.slice(chunk.first, chunk.last - chunk.first)
                bounds, start, stop, language = spans
                parts = pa.StructArray.from_arrays(
                    [pa.array(start, pa.int32()), pa.array(stop, pa.int32()), pa.array(names[language].tolist(), pa.string())],
                    ["start", "stop", "language"],
                )
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns[:-1], pa.array(names[best].tolist(), pa.string()), pa.array(share), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts)],
                    schema.names,
                )

    lettered = F.when(F.col(text_column).rlike(r"\p{L}"), F.col(text_column))
    if not model.languages:
        lettered = F.lit(None).cast("string")
    labelled = docs.withColumn("__text", lettered).mapInArrow(run, schema)
    return labelled.withColumn("language", F.coalesce("language", F.lit("und")))


def _label_chunk(chunk: Chunk, model: Model) -> tuple[np.ndarray, np.ndarray, tuple]:
    own, slots, scripts = _features(chunk)
    texts, count = len(chunk.starts), max(len(model.languages), 1)
    sizes = own.last - own.first
    if not len(own.starts) or not model.languages:
        none = np.zeros(0, dtype=np.int64)
        return np.full(texts, -1), np.zeros(texts), (np.zeros(texts + 1, dtype=np.int64), none, none, none)
    scores = np.add.reduceat(model.scores[slots], np.stack([own.starts, own.ends], axis=1).ravel()[: None if own.ends[-1] < len(slots) else -1], axis=0)[::2]
    allowed = model.written[scripts]
    allowed[~allowed.any(axis=1)] = True
    scores = np.where(allowed, scores, scores.min(axis=1, keepdims=True) - 4 * SWITCH)
    text = np.repeat(np.arange(texts), sizes)
    path, mixed = _single_languages(scores, text, own.first, sizes)
    found = _best_paths(scores, own.first[mixed], sizes[mixed])
    path = np.where(np.isin(np.arange(texts), mixed)[text], found, path)
    weight = np.bincount(text * count + path, weights=own.ends - own.starts, minlength=texts * count).reshape(texts, count)
    best, total = np.argmax(weight, axis=1), weight.sum(axis=1)
    share = weight[np.arange(texts), best] / np.maximum(total, 1)
    begins = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (text[1:] != text[:-1])]))
    ends = np.concatenate([begins[1:], [len(path)]]) - 1
    bounds = np.searchsorted(text[begins], np.arange(texts + 1))
    at = chunk.starts[text[begins]]
    return np.where(total > 0, best, -1), share, (bounds, own.starts[begins] - at, own.ends[ends] - at, path[begins])


def _single_languages(scores: np.ndarray, text: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best single language for each word's text, and the texts that may have a better path.

    A path with changes only wins if some run of words is better in another language by more than
    half the price of a change. The best run is the largest rise of the running difference."""
    held = np.flatnonzero(sizes)
    single = np.zeros(len(sizes), dtype=np.int64)
    single[held] = np.add.reduceat(scores, first[held], axis=0).argmax(axis=1)
    ahead = scores - scores[np.arange(len(text)), single[text]][:, None]
    rise = np.zeros(len(sizes), dtype=bool)
    for column in ahead.T:
        total = np.cumsum(column)
        before = total - column
        span = np.ptp(np.concatenate([total, before])) + 1
        low = np.minimum.accumulate(before - text * span) + text * span  # starts anew in each text
        rise[np.unique(text[total - low > SWITCH / 2])] = True
    return single[text], np.flatnonzero(rise)


def _best_paths(scores: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The language of each word on the best path of its text. All texts advance together, the
    longest first, so those still running are always a prefix."""
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(longest), side="left")  # texts with more words than t
    best = np.zeros((len(first), scores.shape[1]))
    stays = np.ones(scores.shape, dtype=bool)  # whether the path to a word keeps its language
    leader = np.zeros(len(scores), dtype=np.int64)  # the best language at a word
    for t, n in enumerate(running.tolist()):
        at = first[:n] + t
        if t:
            change = best[:n].max(axis=1, keepdims=True) - SWITCH
            stays[at] = best[:n] >= change
            best[:n] = np.maximum(best[:n], change)
        best[:n] += scores[at]
        leader[at] = best[:n].argmax(axis=1)
    path = np.zeros(len(scores), dtype=np.int64)
    now = np.zeros(len(first), dtype=np.int64)
    for t in range(len(running) - 1, -1, -1):
        n, after = running[t], running[t + 1] if t + 1 < len(running) else 0
        at = first[:n] + t
        now[after:n] = leader[at[after:]]
        kept = stays[at[:after] + 1, now[:after]]
        now[:after] = np.where(kept, now[:after], leader[at[:after]])
        path[at] = now[:n]
    return path
