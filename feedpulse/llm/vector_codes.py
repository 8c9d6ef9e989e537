"""Compression of vectors into short codes: each part of a vector becomes the number of the
nearest entry in a codebook of its own.

Nearest entries are found exactly, by slicing and intersecting. A codebook keeps its coordinates
sorted in each dimension, and for each place in that order a mask of the entries before it. An
initial radius selects a range of places per dimension. The two masks at its ends give the entries
within the range, and the masks of all dimensions ANDed together those within reach. Only these are
measured; while the best one lies beyond the radius, the radius grows to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.documents import without
from feedpulse.llm.vectors import is_finite, matrix

ROWS = 2048
"""Vectors that are compared at a time."""
LARGEST = 1 << 27
"""Steps up to which squared distances are exact in 64 bits."""


class Codebook:
    """The entries for one part of the vectors, as rows of whole steps."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        count, self.width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        words = -(-count // 64)
        bits = np.zeros((count, words), dtype=np.uint64)
        bits[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        self.before = np.zeros((self.width, count + 1, words), dtype=np.uint64)
        self.before[:, 1:] = np.bitwise_or.accumulate(bits[order.T], axis=1)
        # Vectors lie about as far from an entry as entries do from each other.
        some = entries[:: max(count // 32, 1)]
        apart = ((some[:, None] - entries[None]) ** 2).sum(axis=2)
        self.radius = int(np.median(np.where(apart > 0, apart, apart.max(initial=1)).min(axis=1)) ** 0.5) // 2 + 1

    def within(self, vectors: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that differ by at most ``radius`` in every dimension."""
        masks = np.full((len(vectors), self.before.shape[2]), ~np.uint64(0))
        for d in range(self.width):
            low = np.searchsorted(self.sorted[:, d], vectors[:, d] - radius, side="left")
            high = np.searchsorted(self.sorted[:, d], vectors[:, d] + radius, side="right")
            masks &= self.before[d, high] & ~self.before[d, low]
        return masks

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry nearest to each vector, the first of equally near ones, and its squared distance."""
        parts = [self._nearest(vectors[at : at + ROWS]) for at in range(0, len(vectors), ROWS)]
        return tuple(np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unknown = np.iinfo(np.int64).max
        entry, distance = np.zeros(len(vectors), np.int64), np.full(len(vectors), unknown)
        seen = np.zeros((len(vectors), self.before.shape[2]), dtype=np.uint64)
        open_rows, radius = np.arange(len(vectors)), np.full(len(vectors), self.radius)
        while len(open_rows):
            masks = self.within(vectors[open_rows], radius)
            fresh = np.unpackbits((masks & ~seen[open_rows]).view(np.uint8), axis=1, bitorder="little")
            seen[open_rows] = masks
            at, candidate = np.nonzero(fresh)
            row = open_rows[at]
            measured = ((vectors[row] - self.entries[candidate]) ** 2).sum(axis=1)
            order = np.lexsort((candidate, measured, row))
            best = order[np.diff(row[order], prepend=-1) > 0]
            row, candidate, measured = row[best], candidate[best], measured[best]
            nearer = (measured < distance[row]) | ((measured == distance[row]) & (candidate < entry[row]))
            entry[row[nearer]], distance[row[nearer]] = candidate[nearer], measured[nearer]
            found = distance[open_rows]
            reach = np.where(found == unknown, radius * 4, np.sqrt(found).astype(np.int64) + 1)
            going = reach > radius
            open_rows, radius = open_rows[going], reach[going]
        return entry, distance


class Codebooks:
    """A codebook for each of the equally long parts of a vector."""

    def __init__(self, entries: np.ndarray, steps: int) -> None:
        self.entries, self.steps = entries, steps  # (part, entry, position within the part)
        self.width = entries.shape[0] * entries.shape[2]

    def nearest(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per part: the vectors' own parts, their nearest entries and the squared distances."""
        for entries, own in zip(self.entries, np.split(vectors, len(self.entries), axis=1)):
            yield own, *Codebook(entries).nearest(own)


def whole_steps(column: pa.Array, steps: int) -> np.ndarray:
    """Vectors in whole steps of one ``steps``-th, rounded down."""
    scaled = np.floor(matrix(column) * steps)
    if np.abs(scaled).max(initial=0) > LARGEST:
        raise ValueError(f"a component exceeds {LARGEST // steps}, beyond which distances aren't exact")
    return scaled.astype(np.int64)


def learn(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, steps: int = 1024,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> Codebooks | None:
    """Codebooks for vectors in whole steps of one ``steps``-th.

    They start as the parts of the ``entries`` vectors with the smallest ids. In each round, every
    part of every vector goes to its nearest entry, and each entry that has any becomes their mean,
    rounded down. Tasks send sums per entry only. Vectors that are null, empty or hold null or
    non-finite components take no part, nor do those of another length than the first one. Without
    any vector there are no codebooks: None.
    """
    usable = vectors.where(is_finite(F.col(vector_column)))
    own = F.col(vector_column).alias("vector")
    first = usable.orderBy(F.asc_nulls_last(id_column), vector_column).limit(entries).select(own).toArrow()["vector"]
    if not len(first):
        return None
    width = len(first[0])
    if width % parts:
        raise ValueError(f"vectors of length {width} can't be cut into {parts} equal parts")
    start = whole_steps(pa.array([v for v in first.to_pylist() if len(v) == width]), steps)
    books = Codebooks(np.stack(np.split(start, parts, axis=1)), steps)
    usable = usable.where(F.size(vector_column) == width).select(own)
    for _ in range(rounds):
        sums = usable.mapInArrow(_sums(books), "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros((*books.entries.shape[:2], books.entries.shape[2] + 1), dtype=np.int64)
        totals.reshape(-1)[sums["cell"].to_numpy()] = sums["total"].to_numpy()
        count = totals[..., -1:]
        books = Codebooks(np.where(count > 0, totals[..., :-1] // np.maximum(count, 1), books.entries), steps)
    return books


def _sums(books: Codebooks):
    """For each entry, the sums of the parts that are nearest to it and, last, their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, count, width = books.entries.shape
        totals = np.zeros((parts, count, width + 1), dtype=np.int64)
        for batch in batches:
            for total, (own, entry, _) in zip(totals, books.nearest(whole_steps(batch.column(0), books.steps))):
                np.add.at(total, entry, np.column_stack([own, np.ones(len(own), np.int64)]))
        used = np.flatnonzero(np.repeat(totals[..., -1:] > 0, width + 1, axis=2))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.reshape(-1)[used])], ["cell", "total"])

    return run


def encode(vectors: DataFrame, books: Codebooks | None, vector_column: str = "embedding") -> DataFrame:
    """Each usable vector (see ``learn``) with its ``code``, one byte per part, and its ``error``, the
    squared distance to the entries of the code in steps. Repeated vectors have equal codes. Input
    columns with these names are replaced."""
    rows = without(vectors, "code", "error", "__vector")
    schema = T.StructType([*rows.schema.fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema)
    if books.entries.shape[1] > 256:
        raise ValueError("a code has one byte per part, so a codebook has up to 256 entries")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, entries, distances = zip(*books.nearest(whole_steps(batch.column("__vector"), books.steps)))
            codes = np.column_stack(entries).astype(np.uint8).tobytes()
            code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(entries)), batch.num_rows, [None, pa.py_buffer(codes)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], code.cast(pa.binary()), pa.array(sum(distances))], schema.names)

    usable = is_finite(F.col("__vector")) & (F.size("__vector") == books.width)
    return rows.withColumn("__vector", vectors[vector_column]).where(usable).mapInArrow(run, schema)


def decode(coded: DataFrame, books: Codebooks, code_column: str = "code") -> DataFrame:
    """Each row with ``approximation``, the vector that its code stands for; null without a code. An
    input column of that name is replaced."""
    coded = without(coded, "approximation")
    parts = []
    for i, part in enumerate((books.entries / books.steps).tolist()):
        number = F.conv(F.hex(F.substring(code_column, i + 1, 1)), 16, 10).cast("int")
        parts.append(F.get(F.array(*[F.array(*map(F.lit, entry)) for entry in part]), number))
    return coded.withColumn("approximation", F.concat(*parts))
