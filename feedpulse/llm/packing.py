"""Packing of documents into training sequences of several permitted lengths, by best fit.

A document goes into the open sequence that it fills best. If it fits none, a sequence opens for it.
Each permitted length is tried with the documents that are still to come, largest first, and the one
that costs least per unit of text it would hold is opened. At the end every sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.documents import identity

SHARD = 50_000
"""About how many pieces one task packs. Each shard leaves at most a few sequences half empty."""

OVERHEAD = 64
"""What a sequence costs besides its length, in the same unit."""


def pack(
    docs: DataFrame, lengths: Sequence[int], length: Column | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """A row per piece of a document: ``doc`` (its identity), ``start`` and ``length`` of the piece,
    the ``sequence`` that holds it, its ``position`` there and the sequence's ``capacity``.

    ``length`` measures a document and defaults to the characters of its text. A longer document
    than the longest sequence is cut into pieces of that length and a rest. Null and empty texts
    are pieces of length 0. Equal rows are one document and packed once.
    """
    measure = F.coalesce(length if length is not None else F.char_length(text_column), F.lit(0)).cast("int")
    longest = max(lengths)
    sizes = docs.select(identity(id_column, text_column).alias("doc"), measure.alias("total")).distinct()
    starts = F.sequence(F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(longest))
    pieces = sizes.select("doc", "total", F.explode(starts).alias("start")).select(
        "doc", "start", F.least(F.col("total") - F.col("start"), F.lit(longest)).alias("length")
    )
    shards = pieces.count() // SHARD + 1
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("doc", "start"), F.lit(shards)))
    schema = T.StructType(
        [*pieces.schema.fields[:3], T.StructField("sequence", T.LongType()), T.StructField("position", T.IntegerType()),
         T.StructField("capacity", T.IntegerType())]
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _shards(batches):
            number = table["shard"][0].as_py()
            sequence, position, capacity = best_fit(table["length"].to_numpy(), sorted(lengths))
            own = [table[c].combine_chunks() for c in ("doc", "start", "length")]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(sequence + (number << 32)), pa.array(position.astype(np.int32)), pa.array(capacity.astype(np.int32))],
                schema.names,
            )

    order = ["shard", F.desc("length"), "doc", "start"]
    return pieces.repartition(shards, "shard").sortWithinPartitions(*order).mapInArrow(packed, schema)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        edges = np.flatnonzero(shard[1:] != shard[:-1]) + 1
        for first, last in zip([0, *edges.tolist()], [*edges.tolist(), len(shard)]):
            if held and last > first and held[-1].column("shard")[0].as_py() != shard[first]:
                yield pa.Table.from_batches(held)
                held = []
            if last > first:
                held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held)


def best_fit(sizes: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence of each piece, its position there, and the sequence's final length. Pieces come
    in falling order of size; ``lengths`` rise."""
    sequence, position = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    rooms: list[tuple[int, int]] = []  # (room, sequence) of those not full, sorted
    filled: list[int] = []
    held: list[int] = []
    left = int(sizes.sum())
    falling = (-sizes).tolist()
    for i, size in enumerate(sizes.tolist()):
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            fitting = lengths[bisect_left(lengths, size) :]
            room = min(fitting, key=lambda c: ((c + OVERHEAD) / max(_held(falling, i, c), 1), c))
            number = len(filled)
            filled.append(0)
            held.append(0)
        sequence[i], position[i] = number, held[number]
        filled[number] += size
        held[number] += 1
        left -= size
        insort(rooms, (room - size, number))
        if rooms[0][0] == 0 and left:  # full, but kept for the empty pieces that come last
            rooms.pop(0)
    final = np.array(lengths)[np.searchsorted(lengths, filled)] if filled else np.zeros(0, dtype=np.int64)
    return sequence, position, final[sequence]


def _held(falling: list[int], first: int, room: int) -> int:
    """How much a new sequence would hold if it took piece ``first`` and then, again and again, the
    largest later piece that fits. ``falling`` has the sizes of all pieces, negated, in rising order."""
    left, at = room, first
    while at < len(falling) and falling[at]:
        left += falling[at]
        at = bisect_left(falling, -left, at + 1)
    return room - left
