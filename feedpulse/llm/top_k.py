"""Exact search for the vectors with the highest inner products, by elimination with pivots.

Pivots are vectors of the table. A vector's distances to all of them together fix the part of it
that lies in their span, and how long the rest is; each block of vectors computes both once. A query
and a vector are closest if their rests point the same way, which bounds their distance from below
and their inner product from above, tighter than any single pivot does. A query looks at vectors in
the order of that bound and stops when no bound that is left reaches its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.vectors import blocks_with_probes, is_finite, matrix

BLOCK = 8192
"""Vectors that one task holds at a time; each query visits every block."""

PIVOT_SHARE, PIVOT_SAMPLE = 0.75, 1024
"""Pivots for each dimension, and how many vectors they are chosen from. They steer the search alone;
results are the same with any."""

STEP = 128
"""Vectors that a query looks at before it compares its k-th best score with the bounds again."""


def top_k(
    vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 10
) -> DataFrame:
    """For each query row its ``k`` highest inner products with other rows: ``query_id``, ``rank``
    from 1, ``id`` and ``score`` (long). Ties go to the smaller id.

    Components must be whole numbers; scores are exact while they fit in 53 bits. Vectors that are
    null or empty or hold a null or non-finite component take no part, nor do rows with a null id.
    Rows that share a query's id count as the query's own. Vectors of different length don't meet.
    """
    usable = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    ).where(F.col("id").isNotNull() & is_finite(F.col("vector")))
    sample = usable.select("vector").orderBy(F.xxhash64("vector")).limit(PIVOT_SAMPLE).collect()
    pivots = _pivots([np.array(r.vector) for r in sample])
    blocks = {r[0]: r[1] // BLOCK + 1 for r in usable.groupBy(F.size("vector")).count().collect()}
    count = F.lit(1)
    for width, number in blocks.items():
        count = F.when(F.size("vector") == width, number).otherwise(count)

    def block(lane: Column) -> Column:
        return (F.size("vector").cast("long") * (1 << 32) + lane).alias("block")

    held = usable.select(block(F.pmod(F.hash("id"), count)), F.lit(False).alias("is_probe"), "id", "vector")
    lanes = F.explode(F.sequence(F.lit(0), count - 1))
    asked = usable.where("query").select("id", "vector", lanes.alias("lane")).select(
        block(F.col("lane")), F.lit(True).alias("is_probe"), "id", "vector"
    )
    kind = usable.schema["id"].dataType.simpleString()
    best = (
        held.unionByName(asked).repartition("block").sortWithinPartitions("block", "is_probe", "id")
        .mapInArrow(lambda b: _best(b, pivots, k), f"query_id {kind}, id {kind}, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _pivots(sample: list[np.ndarray]) -> dict[int, np.ndarray]:
    """By vector length, an orthonormal basis of the pivots' span. Each pivot is the vector of the
    sample that accounts for most of what the pivots before it leave of the others."""
    bases = {}
    for width in {len(v) for v in sample}:
        rows = np.array([v for v in sample if len(v) == width])
        rows = rows / np.maximum(np.abs(rows).max(), 1)
        products = rows @ rows.T  # of what is left of the vectors
        least, chosen = 1e-9 * products.diagonal().max(), []
        while len(chosen) < PIVOT_SHARE * width:
            size = products.diagonal()
            gain = np.where(size > least, (products**2).sum(axis=0) / np.maximum(size, least or 1), 0)
            best = int(np.argmax(gain))
            if not gain[best]:
                break
            chosen.append(best)
            products = products - np.outer(products[best], products[best]) / size[best]
        bases[width] = np.linalg.qr(rows[chosen].T)[0]
    return bases


def _parts(rows: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The coordinates of each vector in the pivots' span, and the length of what lies outside."""
    inside = rows @ basis
    return inside, np.linalg.norm(rows - inside @ basis.T, axis=1)


def _search(rows: np.ndarray, query: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """The ``k`` best scores with their positions, ties in order of position, and how many vectors
    were looked at. Vectors with a bound of minus infinity take no part."""
    order = np.argsort(-bound)
    best = np.zeros((0, 2))
    for at in range(0, len(order), STEP):
        some = order[at : at + STEP]
        some = some[bound[some] >= (best[-1, 0] if len(best) == k else np.finfo(float).min)]
        if not len(some):
            return best, at
        best = np.concatenate([best, np.stack([rows[some] @ query, some], axis=1)])
        best = best[np.lexsort((best[:, 1], -best[:, 0]))[:k]]
    return best, len(order)


def _best(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows of each block for each query that visits it."""
    seen = None
    for table, probes in blocks_with_probes(batches):
        if table is not seen:
            seen, rows = table, matrix(table["vector"])
            # Rows are in the order of their ids, so the smaller position wins a tie.
            basis = pivots.get(rows.shape[1], np.zeros((rows.shape[1], 0)))
            (inside, outside), sizes = _parts(rows, basis), np.linalg.norm(rows, axis=1)
            names = table["id"].combine_chunks()
            positions: dict = {}
            for i, name in enumerate(names.to_pylist()):
                positions.setdefault(name, []).append(i)
        queries, names_asked = matrix(probes.column("vector")), probes.column("id").to_pylist()
        found: list[tuple[int, int, int]] = []
        for number, (query, within, rest) in enumerate(zip(queries, *_parts(queries, basis))):
            # Scores are whole numbers, so half of one covers rounding, with a share for very long vectors.
            bound = inside @ within + outside * rest + 1e-9 * np.linalg.norm(query) * sizes + 0.5
            bound[positions.get(names_asked[number], [])] = -np.inf
            best, _ = _search(rows, query, bound, k)
            found += [(number, int(i), int(score)) for score, i in best]
        at, i, score = (pa.array([f[c] for f in found], pa.int64()) for c in range(3))
        yield pa.RecordBatch.from_arrays([probes.column("id").take(at), names.take(i), score], ["query_id", "id", "score"])
