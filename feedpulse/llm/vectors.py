"""Vectors in Arrow columns, and tasks that hold one block of vectors against a stream of others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a non-empty vector without null, infinite or NaN components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def blocks_with_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.RecordBatch]]:
    """Pairs of a whole block and some of the probes that it must meet.

    Rows arrive sorted by ``block`` and then ``is_probe``, so only one block is in memory."""
    held: list[pa.RecordBatch] = []
    table, current = None, None
    for batch in batches:
        block, probe = batch.column("block").to_numpy(), batch.column("is_probe").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((block[1:] != block[:-1]) | (probe[1:] != probe[:-1])) + 1
        for first, last in zip([0, *edges.tolist()], [*edges.tolist(), len(block)]):
            if last == first:
                continue
            if block[first] != current:
                held, table, current = [], None, block[first]
            if not probe[first]:
                held.append(batch.slice(first, last - first))
            elif held:
                table = table or pa.Table.from_batches(held)
                yield table, batch.slice(first, last - first)
