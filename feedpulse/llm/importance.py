"""Importance resampling: draws the documents of a corpus that look most like a target corpus.

Texts are compared by their runs of one or two words, dealt into buckets by CRC-32. The distinct
runs of many texts are grouped by their length in bytes. Each group is a matrix with one column per
run, and a step through its rows updates the checksums of all runs at once; the buckets are then
scattered back to wherever the runs stand.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.buffers import LOWER, Chunk, prefix_sums, span_hashes, text_chunks, words
from feedpulse.llm.documents import without
from feedpulse.session import stored

IS_SEPARATOR = np.ones(256, dtype=bool)
IS_SEPARATOR[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
"""Words are runs of digits, lower-case letters and whatever isn't ASCII."""

LONG_BYTES = 256
"""Longer runs of words, which are rare, get their checksums one by one."""


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each byte string [start, end)."""
    out, sizes = np.zeros(len(starts), dtype=np.uint32), ends - starts
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = int(sizes[group[0]]) if len(group) else 0
        if size > LONG_BYTES:
            out[group] = [zlib.crc32(data[starts[i] : ends[i]]) for i in group]
            continue
        crc = np.full(len(group), 0xFFFFFFFF, dtype=np.uint32)
        for column in data[starts[group] + np.arange(size)[:, None]]:
            crc = CRC[(crc ^ column) & 0xFF] ^ crc >> 8
        out[group] = ~crc
    return out


class Features(NamedTuple):
    """The runs of words in a chunk of texts: the bucket of each, the text that it stands in, and how
    many words each text has."""

    buckets: np.ndarray
    texts: np.ndarray
    n_words: np.ndarray


def features(chunk: Chunk, longest: int, buckets: int) -> Features:
    """All runs of 1 to ``longest`` consecutive words, which are joined by one space."""
    chunk = chunk._replace(data=LOWER[chunk.data])
    found = words(chunk, IS_SEPARATOR)
    sizes = found.ends - found.starts
    starts = np.cumsum(sizes + 1) - sizes - 1
    data = np.full(int((sizes + 1).sum()), 0x20, dtype=np.uint8)
    solid = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)
    data[solid] = chunk.data[np.arange(len(solid)) + np.repeat(found.starts - np.cumsum(sizes) + sizes, sizes)]
    n_words = found.last - found.first
    text = np.repeat(np.arange(len(n_words)), n_words)
    spans = []
    for n in range(1, longest + 1):
        within = np.flatnonzero(text[n - 1 :] == text[: len(text) - n + 1])
        spans.append((starts[within], (starts + sizes)[within + n - 1], text[within]))
    begins, ends, texts = map(np.concatenate, zip(*spans))
    _, first, which = np.unique(span_hashes(prefix_sums(data), begins, ends), return_index=True, return_inverse=True)
    return Features((checksums(data, begins[first], ends[first]) % buckets)[which], texts, n_words)


def bucket_counts(texts: DataFrame, text_column: str = "text", longest: int = 2, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket. A task sends one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                counts += np.bincount(features(chunk, longest, buckets).buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    sums = texts.select(text_column).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, dtype=np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of how much more likely it is in the target than in
    the corpus, rounded down. Every bucket counts as met once more than it was."""
    size, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = ((target + 1.0) * size) / ((corpus + 1.0) * wanted)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], dtype=np.int64)


def weigh(docs: DataFrame, bucket_gains: np.ndarray, text_column: str = "text", longest: int = 2) -> DataFrame:
    """Each row with ``n_words``, ``n_features`` and ``weight``, the mean gain of its features rounded
    down. Null and empty texts have no features and weight 0; repeated rows are weighed alike. Input
    columns with these names are replaced."""
    rows = without(docs, "n_words", "n_features", "weight", "__text")
    added = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    schema = T.StructType([*rows.schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("__text")):
                found = features(chunk, longest, len(bucket_gains))
                count = np.bincount(found.texts, minlength=len(found.n_words))
                total = np.zeros(len(count), dtype=np.int64)
                np.add.at(total, found.texts, bucket_gains[found.buckets])
                taken = batch.slice(chunk.first, chunk.last - chunk.first)
                numbers = [pa.array(a.astype(np.int64)) for a in (found.n_words, count, total // np.maximum(count, 1))]
                yield pa.RecordBatch.from_arrays([*taken.columns[:-1], *numbers], schema.names)

    return rows.withColumn("__text", docs[text_column]).mapInArrow(run, schema)


def resample(weighed: DataFrame, percent: int, seed: int = 7, least_words: int = 20, id_column: str = "doc_id") -> DataFrame:
    """Each row with its ``score`` and, if it is drawn, its ``rank`` from 1 (else null).

    The score is the weight plus Gumbel noise, which depends on the seed and the id alone. The
    highest scores thus are a draw without replacement in which documents count by their weight. Of the
    rows with at least ``least_words`` words, ``percent`` in a hundred are drawn, rounded down; ties go
    to the smaller id, null ids last. Input columns ``score`` and ``rank`` are replaced.

    No task sorts all rows: scores are whole numbers that the noise spreads, so a rank is the number of
    rows with higher scores plus the place among those with the same score.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform)))
    rows = stored(without(weighed, "score", "rank").withColumn("score", score), "importance")
    takes_part = F.col("n_words") >= least_words
    levels = rows.where(takes_part).groupBy("score").agg(F.count("*").alias("__n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        "score", F.coalesce(F.sum("__n").over(higher), F.lit(0)).alias("__higher"), F.sum("__n").over(Window.partitionBy()).alias("__all")
    )
    alike = Window.partitionBy("score", takes_part).orderBy(F.asc_nulls_last(id_column), "weight", "n_features")
    rank = F.col("__higher") + F.row_number().over(alike)
    drawn = takes_part & (rank <= F.floor(F.col("__all") * percent / 100))
    return rows.join(levels, "score", "left").withColumn("rank", F.when(drawn, rank)).select(*rows.columns, "rank")
