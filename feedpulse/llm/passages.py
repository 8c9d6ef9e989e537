"""Exact removal of passages that occur more than once in a corpus, by suffix sorting.

A byte goes if a string of ``width`` bytes that covers it also starts anywhere else. A plain
suffix array holds an entry of many bytes for every byte of text, so sorting works from a
sample, as induced sorting does, and only where text can repeat:

1. Every window of ``width`` bytes names an anchor: the short string in it with the smallest
   hash. Equal windows name equal anchors at equal offsets. Successive windows mostly share
   their anchor, so a text has one anchor per 170 bytes or so.
2. Anchors that occur once end the matter for their windows. Of runs of windows that occur
   whole in several places, one copy stays as representative and the others are settled.
3. The remaining anchors are sorted by the text that follows them, with the length of the
   prefix that each shares with its predecessor. The order of the suffixes that begin 1, 2, 3
   ... bytes earlier is induced from it, one preceding byte at a time. Two neighbours whose
   common prefix reaches ``width`` are a repeated window.

Spark deals the anchors to tasks and sorts them on disk, so no task holds more than the texts
of a batch, or the surroundings of ``SHARD`` equal anchors. An anchor with more distinct
surroundings than that is settled by counting its windows in a distributed aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.buffers import Chunk, prefix_sums, span_hashes, text_chunks, window_hashes
from feedpulse.llm.documents import identity, without
from feedpulse.session import Scratch, stored

ANCHOR_BYTES = 64
SHARD = 4096
"""Most distinct surroundings of one anchor that are sorted in one task."""

LONG = 400
"""A repeated run of this many bytes is long, however few words it has."""


def drop_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 400,
    least_words: int = 0,
) -> DataFrame:
    """Every row of ``docs`` with two more columns: ``kept`` (binary), the bytes of the text
    that no repeated string of ``width`` bytes covers, and ``removed``, an array of the maximal
    removed runs as ``(start, stop)`` in bytes, in order.

    Strings are judged on the input and never reach over the end of a document. A null text
    counts as empty. Equal rows are one document listed twice and don't repeat each other; a
    text that stands under two ids does. Input columns named ``kept`` or ``removed`` are replaced.

    With ``least_words``, removed runs that hold fewer whole words stay, unless they have ``LONG``
    bytes, as text without spaces may. A passage of n words has at least 2n - 1 bytes, so with this
    ``width`` none of that many words is missed. Repeated strings that touch count as one run.
    """
    if width <= ANCHOR_BYTES:
        raise ValueError(f"width must be over {ANCHOR_BYTES} bytes")
    docs = without(docs, "kept", "removed")
    doc, data = identity(id_column, text_column), F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    with Scratch(docs.sparkSession, "passages") as scratch:
        runs = stored(_merged(_repeated_runs(docs.select(doc.alias("doc"), data.alias("data")), width, scratch)), "passages")
    removed = F.coalesce("removed", F.array().cast("array<struct<start:int,stop:int>>"))
    if least_words:
        removed = F.filter(removed, lambda r: (r["stop"] - r["start"] >= LONG) | (_whole_words(data, r) >= least_words))
    return (
        docs.withColumn("__doc", doc)
        .join(runs.withColumnRenamed("doc", "__doc"), "__doc", "left")
        .drop("__doc")
        .withColumn("removed", removed)
        .withColumn("kept", _without_runs(data, F.col("removed")))
    )


def _whole_words(data: Column, run: Column) -> Column:
    """The number of words that lie in a run as a whole, judged with the byte on either side."""
    padded = F.concat(F.lit(b" "), data, F.lit(b" "))
    around = F.substring(padded, run["start"] + 1, run["stop"] - run["start"] + 2)
    return F.size(F.split(around.cast("string"), r"[\x20\x09-\x0D]+", -1)) - 2


def _without_runs(data: Column, removed: Column) -> Column:
    """The bytes between the removed runs. Spark joins strings without looking at their bytes."""
    starts = F.concat(F.array(F.lit(0)), F.transform(removed, lambda r: r["stop"]))
    stops = F.concat(F.transform(removed, lambda r: r["start"]), F.array(F.octet_length(data)))
    pieces = F.zip_with(starts, stops, lambda a, b: F.substring(data, a + 1, b - a).cast("string"))
    return F.when(F.size(removed) == 0, data).otherwise(F.array_join(pieces, "").cast("binary"))


def _merged(runs: DataFrame) -> DataFrame:
    """Overlapping and touching runs of each document as one; one row per document."""
    from pyspark.sql import Window

    order = Window.partitionBy("doc").orderBy("start", "stop")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start") > before).cast("int"), F.lit(1))
    return (
        runs.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(order))
        .groupBy("doc", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("removed"))
    )


def _repeated_runs(docs: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """Byte runs of each document in which every string of ``width`` bytes occurs elsewhere."""
    # Found twice rather than stored: most anchors occur once, and their rows need more room than the texts.
    places = _places(docs, width)
    repeated = places.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = scratch.store(places.join(repeated, "anchor"))

    place = F.struct("doc", "first")
    surroundings = shared.groupBy("anchor", "context").agg(
        F.min(place).alias("one"), F.max(place).alias("other"), F.first("before").alias("before"), F.first("more").alias("more"),
    )
    surroundings = scratch.store(
        surroundings.select(
            "anchor", "context", (F.col("one") != F.col("other")).alias("copied"),
            F.col("one.doc").alias("doc"), F.col("one.first").alias("first"), "before", "more",
        )
    )
    copied = surroundings.where("copied").select("anchor", "context")
    whole = shared.join(copied, ["anchor", "context"]).select(
        "doc", F.col("first").alias("start"), (F.col("first") + F.col("more") + width).alias("stop")
    )

    varied = surroundings.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    cuts = surroundings.join(varied, "anchor").groupBy("doc").agg(
        F.collect_list(F.struct("anchor", "variants", "copied", "first", "before", "more")).alias("cuts")
    )
    cut = F.transform(
        "cuts", lambda c: c.withField("data", F.substring(F.col("data"), c["first"] + 1, c["more"] + width))
    )
    texts = scratch.store(docs.join(cuts, "doc").select("doc", F.explode(cut).alias("cut")).select("doc", "cut.*"))
    sorted_shards = texts.where(F.col("variants") <= SHARD).repartition("anchor").sortWithinPartitions("anchor")
    schema = T.StructType([docs.schema["doc"], T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())])
    induced = sorted_shards.mapInArrow(lambda batches: _induced_runs(batches, width), schema)
    return whole.unionByName(induced).unionByName(_counted_windows(texts.where(F.col("variants") > SHARD), width))


def _places(docs: DataFrame, width: int) -> DataFrame:
    """A row for each anchor of each document: the window that starts at ``first`` and the ``more`` after
    it share the anchor, which stands ``before`` bytes behind ``first``; ``context`` is a hash of all
    bytes that these windows cover."""
    schema = T.StructType(
        [docs.schema["doc"]]
        + [T.StructField(c, T.LongType()) for c in ("anchor", "context")]
        + [T.StructField(c, T.IntegerType()) for c in ("first", "before", "more")]
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("data")):
                rows, (anchor, context, at, first, last) = anchors(chunk, width)
                numbers = anchor, context, first, at - first, last - first
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(rows + chunk.first)), *map(pa.array, numbers)], schema.names
                )

    return docs.mapInArrow(place, schema)


def anchors(chunk: Chunk, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The anchors of a chunk of texts: the text of each, and its anchor and context hashes,
    anchor position, first and last window, with positions counted from the text's start."""
    count = len(chunk.data) - width + 1
    if count <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none, [none, none, *[none.astype(np.int32)] * 3]
    sums = prefix_sums(chunk.data)
    hashes = window_hashes(sums, ANCHOR_BYTES)
    low = np.uint64(0xFFFFFFFF)
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # ties go to the leftmost
    at = (_sliding_minimum(ranked, width - ANCHOR_BYTES + 1) & low).astype(np.int64)

    text = np.repeat(np.arange(len(chunk.starts)), chunk.ends - chunk.starts)[:count]
    inside = np.arange(count) + width <= chunk.ends[text]
    same = inside[1:] & inside[:-1] & (at[1:] == at[:-1]) & (text[1:] == text[:-1])
    first = np.flatnonzero(inside & ~np.concatenate([[False], same]))
    last = np.flatnonzero(inside & ~np.concatenate([same, [False]]))
    rows, at = text[first], at[first]
    start = chunk.starts[rows]
    return rows, [
        hashes[at].view(np.int64), span_hashes(sums, first, last + width).view(np.int64),
        *[(x - start).astype(np.int32) for x in (at, first, last)],
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` successive values, from running minima of whole blocks."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def _induced_runs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Repeated runs of rows that arrive in the order of their anchors."""
    for table in _whole_groups(batches, "anchor", SHARD):
        repeated = repeated_windows(
            table["anchor"].to_numpy(), table["data"].to_pylist(), table["before"].to_numpy(),
            table["more"].to_numpy(), width,
        )
        repeated[table["copied"].to_numpy()] = False  # settled: all their windows are repeated
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, start = np.nonzero(edges == 1)
        stop = np.nonzero(edges == -1)[1] - 1 + width
        first = table["first"].to_numpy()[row]
        yield pa.RecordBatch.from_arrays(
            [table["doc"].combine_chunks().take(pa.array(row)), *[pa.array((first + x).astype(np.int32)) for x in (start, stop)]],
            ["doc", "start", "stop"],
        )


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``size`` rows that never part the rows of a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            keys = part.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and (cut or held[-1].column(key)[-1].as_py() != keys[-1]):
                yield pa.Table.from_batches([*held, part.slice(0, cut)])
                held = []
            elif cut:
                yield pa.Table.from_batches([part.slice(0, cut)])
            held.append(part.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def repeated_windows(
    anchor: np.ndarray, data: list[bytes], before: np.ndarray, more: np.ndarray, width: int
) -> np.ndarray:
    """For each row whether the window of ``width`` bytes that starts at each byte of its data
    also occurs in another row with the same anchor.

    ``before`` is the number of bytes before a row's anchor, and the last window starts at
    ``more``. Rows of one anchor must lie together.
    """
    rows = len(data)
    found = np.zeros((rows, int(more.max()) + 1), dtype=bool)
    order = np.array(sorted(range(rows), key=lambda i: (anchor[i], data[i][before[i] :])), dtype=np.int64)
    tails = np.zeros((rows, width), dtype=np.uint8)
    heads = np.zeros((rows, width), dtype=np.uint8)  # the bytes before the anchor, nearest first
    length = np.zeros(rows, dtype=np.int64)
    for rank, i in enumerate(order):
        tail = np.frombuffer(data[i], np.uint8, offset=before[i])[:width]
        tails[rank, : len(tail)], length[rank] = tail, len(tail)
        heads[rank, : before[i]] = np.frombuffer(data[i], np.uint8, count=before[i])[::-1]
    anchor, before, more = anchor[order], before[order], more[order]
    equal = np.concatenate([tails[1:] == tails[:-1], np.zeros((rows - 1, 1), dtype=bool)], axis=1)
    common = np.minimum(np.argmin(equal, axis=1), np.minimum(length[1:], length[:-1]))
    common = np.concatenate([[0], np.where(anchor[1:] == anchor[:-1], common, 0)])

    # Ranks of the suffixes that begin `back` bytes before the anchor, in the order induced so
    # far: by the bytes between, then by rank. `group` numbers those with equal bytes between.
    alive, group = np.arange(rows), np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]]))
    for back in range(int(before.max()) + 1):
        if back:
            held = before[alive] >= back
            alive, group = alive[held], group[held]
            if not len(alive):
                break
            keys = group * 256 + heads[alive, back - 1]
            induced = np.argsort(keys, kind="stable")
            alive, keys = alive[induced], keys[induced]
            joined = keys[1:] == keys[:-1]
            paired = np.concatenate([joined, [False]]) | np.concatenate([[False], joined])
            alive, keys = alive[paired], keys[paired]
            if not len(alive):
                break
            group = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
        follows = np.cumsum(common < width - back)[alive]  # equal where enough bytes follow alike
        match = (group[1:] == group[:-1]) & (follows[1:] == follows[:-1])
        both = alive[np.concatenate([match, [False]]) | np.concatenate([[False], match])]
        both = both[(before[both] - back <= more[both])]
        found[order[both], before[both] - back] = True
    return found


def _counted_windows(texts: DataFrame, width: int) -> DataFrame:
    """Repeated windows of anchors with very many surroundings, found by counting each window."""
    hashes = T.StructType(
        [texts.schema["doc"], T.StructField("start", T.IntegerType())]
        + [T.StructField(c, T.LongType()) for c in ("high", "low")]
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, mores = batch.column("first").to_numpy(), batch.column("more").to_numpy()
            for chunk in text_chunks(batch.column("data")):
                more = mores[chunk.first : chunk.last] + 1
                row = np.repeat(np.arange(len(more)), more)
                step = np.arange(len(row)) - np.repeat(np.cumsum(more) - more, more)
                at = chunk.starts[row] + step
                sums = prefix_sums(chunk.data)
                middle = at + width // 2
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc").take(pa.array(row + chunk.first)),
                        pa.array((firsts[row + chunk.first] + step).astype(np.int32)),
                        pa.array(span_hashes(sums, at, middle).view(np.int64)),
                        pa.array(span_hashes(sums, middle, at + width).view(np.int64)),
                    ],
                    hashes.names,
                )

    windows = texts.select("doc", "first", "more", "data").mapInArrow(split, hashes)
    place = F.struct("doc", "start")
    again = windows.groupBy("high", "low").agg(F.min(place).alias("one"), F.max(place).alias("other"))
    again = again.where("one != other").select("high", "low")
    return windows.join(again, ["high", "low"]).select("doc", "start", (F.col("start") + width).alias("stop"))
