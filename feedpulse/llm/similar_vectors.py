"""Links between vectors of high cosine similarity, by comparing all of them in blocks.

In many dimensions, grids and distances to centres rule out few pairs, while each vector has to be
copied to ever more cells as a table grows. Here vectors are packed into blocks, and each two blocks
meet once, in a cross join that reads both from where they are stored. So a vector is written once,
however many others it is compared with. A product of two blocks finds the pairs near the threshold
or above it in single precision; what is too close to call is checked in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.components import components
from feedpulse.llm.documents import without
from feedpulse.llm.vectors import is_finite, matrix
from feedpulse.session import materialize, stored

BLOCK = 1024
"""Most vectors in a block."""

BLOCK_BYTES = 1 << 19
"""Most bytes in a block of more than one vector; a task holds some hundred blocks at a time."""


def similar_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95,
) -> DataFrame:
    """Each row of ``vectors`` with ``n_links``, the number of other rows whose cosine with it is at
    least ``cosine``, and ``component_id``, the smallest id reachable by links, itself included.

    Cosines are computed in double precision. Vectors that are null, empty or zero or hold a null
    or non-finite component link with nothing, nor do vectors of different length. Equal vectors
    link with each other, so a repeated row counts as another row. A null id is the smallest.
    Input columns named ``n_links`` or ``component_id`` are replaced.
    """
    vectors = without(vectors, "n_links", "component_id")
    v = F.col(vector_column)
    usable = is_finite(v) & F.exists(v, lambda x: x != 0)
    key = F.when(usable, F.transform(v, lambda x: x.cast("double") + 0.0))
    rows = vectors.withColumn("__vector", key)
    distinct = rows.where("__vector is not null").groupBy("__vector").agg(F.count("*").alias("copies"), F.min(id_column).alias("least"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "similar_vectors")
    number = "<f4" if vectors.schema[vector_column].dataType.elementType.typeName() == "float" else "<f8"
    found = []
    for width in [r[0] for r in distinct.select(F.size("__vector")).distinct().collect()]:
        found.append(_links(distinct.where(F.size("__vector") == width), width, cosine, number))
    if not found:
        return vectors.withColumn("n_links", F.lit(0).cast("long")).withColumn("component_id", F.col(id_column))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = stored(links, "similar_vectors")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = components(links.select("a", "b"))
    named = distinct.join(groups, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min(F.struct("least")).alias("name"))
    named = named.join(names, "component").select(
        "__vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("name.least").alias("component_id"),
        F.lit(True).alias("__linked"),
    )
    out = rows.join(named, "__vector", "left")
    return out.withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("long"))).withColumn(
        "component_id", F.when(F.col("__linked"), F.col("component_id")).otherwise(F.col(id_column))
    ).drop("__vector", "__linked")


def _links(distinct: DataFrame, width: int, cosine: float, number: str) -> DataFrame:
    """Rows ``(a, b, n)``: ``a`` links with ``n`` rows of other vectors in some block, and links connect
    it with ``b``. ``number`` is the type of the components, which blocks keep."""
    size = max(1, min(BLOCK, BLOCK_BYTES // (width * np.dtype(number).itemsize)))
    blocks = ceil(distinct.count() / size)
    dealt = distinct.select("node", "copies", "__vector").repartition(max(ceil(sqrt(blocks)), blocks // 64))
    packed = materialize(
        dealt.mapInArrow(lambda batches: _packed(batches, size, number), "first long, nodes binary, copies binary, vectors binary")
    )
    block = F.struct("first", "nodes", "copies", "vectors")
    pairs = packed.select(block.alias("x")).hint("shuffle_replicate_nl").join(packed.select(block.alias("y")), F.expr("x.first <= y.first"))
    # Rows of two blocks are large, and only a plain UDF gets few of them at a time.
    met = F.udf(lambda x, y: _met(x, y, width, cosine, number), "array<struct<a:long,b:long,n:long>>", useArrow=False)
    return pairs.select(F.inline(met("x", "y")))


def _packed(batches: Iterator[pa.RecordBatch], size: int, number: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            nodes, copies = (part.column(c).to_numpy() for c in ("node", "copies"))
            columns = [nodes.tobytes(), copies.tobytes(), matrix(part.column("__vector")).astype(number).tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[:1]), *(pa.array([c], pa.binary()) for c in columns)], ["first", "nodes", "copies", "vectors"]
            )


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _met(x, y, width: int, cosine: float, number: str) -> list[tuple[int, int, int]]:
    """The links between two blocks, or within one that meets itself, summed up by vector."""
    nodes, copies, units = zip(*(
        (np.frombuffer(z.nodes, np.int64), np.frombuffer(z.copies, np.int64), _unit(np.frombuffer(z.vectors, number).astype(np.float64).reshape(-1, width)))
        for z in (x, y)
    ))
    cosines = units[0].astype(np.float32) @ units[1].astype(np.float32).T
    unsure = (width + 8) * 2.0**-23  # more than single precision can be off
    i, j = np.nonzero(cosines >= cosine - unsure)
    linked = cosines[i, j] >= cosine + unsure
    close = np.flatnonzero(~linked)
    for at in range(0, len(close), 1 << 14):
        some = close[at : at + (1 << 14)]
        linked[some] = (units[0][i[some]] * units[1][j[some]]).sum(axis=1) >= cosine
    within = x.first == y.first
    if within:
        linked &= i != j
    i, j = i[linked], j[linked]
    if not len(i):
        return []
    counts = [np.bincount(i, copies[1][j], len(nodes[0])), np.bincount(j, copies[0][i], len(nodes[1]))]
    names = [nodes[0].copy(), nodes[0].copy() if within else nodes[1].copy()]
    before = None
    while before is None or (names[0] != before).any():  # the smallest node spreads along the links
        before = names[0].copy()
        np.minimum.at(names[1], j, names[0][i])
        np.minimum.at(names[0], i, names[1][j])
    return [
        (int(nodes[k][at]), int(names[k][at]), int(counts[k][at]))
        for k in range(1 if within else 2) for at in np.flatnonzero(counts[k])
    ]
