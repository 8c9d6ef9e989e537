"""Groups of documents whose sets of word n-grams are similar by the Jaccard measure.

A prefix-tree join: all sets list their n-grams in one global order, rare ones first, and two
sets that are similar enough share an n-gram among the first few of each. Sets that meet there
are compared exactly, walking the sorted sets as a trie: what two successive sets have in common
is counted once, and a branch ends where the n-grams that remain can't reach the threshold.

No task sees a whole group of copies, and pairs within a group aren't listed. Every set is first
compared with one leader, with which it shares the most n-grams. Leaders are the sets with the
most common n-grams: of texts that each differ a little from one original, that is the original or
what is closest to it, so it links with nearly all. Only sets that are still apart and share enough
n-grams are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.buffers import LOWER, mix, prefix_sums, span_hashes, text_chunks, words
from feedpulse.llm.documents import identity
from feedpulse.operators.components import components
from feedpulse.session import Scratch, stored

SLOTS = 1 << 20
"""Counters for n-gram frequencies. They only set the global order, so their number bounds what
is sent to every task, and n-grams may share one."""

SALT = 4096
"""A leader with more sets to compare than this is copied to several tasks."""

RANK_BIT = 55
"""Row numbers begin with the rank of the set above this bit, so that the smallest number of a group
is its leader. The bits below number the rows of up to four million partitions."""


def similar_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, n: int = 5
) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (its identity), ``n_shingles``, ``component_id`` and
    ``first``, the identity of the smallest document of its component.

    Texts link when 100 times the size of the intersection of their sets is at least ``percent``
    times that of the union; ``component_id`` is the smallest id reachable by links. Words are
    runs of non-space characters with A-Z in lower case. A text with fewer than ``n`` words has
    the whole sequence as its only n-gram. Null, empty and blank texts have none and link with
    nothing, not even each other. A null id counts as smaller than any other. Components whose
    smallest documents share an id have the same ``component_id``, but not the same ``first``.
    """
    texts = docs.select(identity(id_column, text_column).alias("doc"), F.col(text_column).alias("text"))
    order = _frequencies(texts, n)
    with Scratch(docs.sparkSession, "similar_texts") as scratch:
        # The heads need the most room, and are deleted before whole sets are compared.
        with Scratch(docs.sparkSession, "similar_texts") as heads:
            sets = heads.store(
                _ordered_sets(texts, n, order, percent)
                .select("*", (F.shiftleft("rank", RANK_BIT) + F.monotonically_increasing_id()).alias("row")).drop("rank")
            )
            first = sets.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("row").alias("set"))
            rows = scratch.store(
                sets.select("row", "doc", "digest", "n_shingles").join(first, ["digest", "n_shingles"], "left")
                .select("row", "doc", "n_shingles", F.coalesce("set", "row").alias("set"))
            )
            met = scratch.store(_meetings(sets, rows))
        links = _links(texts, met, rows, n, order, percent, scratch)
        groups = components(links).withColumnRenamed("node", "set")
        rows = rows.join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
        smallest = rows.groupBy("component").agg(F.min("doc").alias("least"))
        named = rows.join(smallest, "component")
        return stored(named.select("doc", "n_shingles", F.col("least.id").alias("component_id"), F.col("least").alias("first")), "similar_texts")


def _meetings(sets: DataFrame, rows: DataFrame) -> DataFrame:
    """The n-grams that the heads of several sets share: where each stands in a set, and its leader."""
    # Dealt out once: the aggregation and the join both read this shuffle.
    heads = sets.select("row", F.posexplode("head").alias("position", "gram")).repartition("gram")
    leaders = heads.groupBy("gram").agg(F.min("row").alias("leader"), F.max("row").alias("last")).where("leader < last")
    met = heads.join(leaders.select("gram", "leader"), "gram")
    names = rows.select("row", "set", "n_shingles")
    return (
        met.join(names, "row")
        .join(names.select(F.col("row").alias("leader"), F.col("set").alias("lead"), F.col("n_shingles").alias("n_lead")), "leader")
        .select("gram", "position", "set", "lead", "n_shingles", "n_lead").distinct()
    )


def _links(texts: DataFrame, met: DataFrame, rows: DataFrame, n: int, order, percent: int, scratch: Scratch) -> DataFrame:
    """Links ``(a, b)`` between different sets that connect all sets which similarity connects."""
    likely = met.where("set != lead").groupBy(F.col("lead").alias("a"), F.col("set").alias("b"), "n_lead", "n_shingles")
    likely = likely.count().where(_enough_shared("n_lead", "n_shingles", percent))
    pairs = likely.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b")
    pairs = scratch.store(pairs)
    found = scratch.store(_verified(pairs, texts, rows, n, order, percent))

    groups = components(found).withColumnRenamed("node", "set")
    apart = met.join(groups, "set", "left").select("gram", "position", "set", "n_shingles", F.coalesce("component", "set").alias("component"))
    split = apart.groupBy("gram", "component").count().groupBy("gram").agg(F.max_by("component", "count").alias("main"), F.count("*").alias("parts"))
    apart = apart.join(split.where("parts > 1").select("gram", "main"), "gram").withColumn("main", F.col("component") == F.col("main"))
    rest = (
        _first_meetings(apart, percent)
        .join(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    )
    return found.unionByName(_verified(scratch.store(rest), texts, rows, n, order, percent))


def _first_meetings(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets of different components that may be similar, given where in each
    set the n-grams of its head stand, and whether it is of the main component of the n-gram.

    Before the first n-gram that two sets share, neither has one that counts, so what follows in
    each must still hold as many as similarity needs. For the smaller set, that n-gram lies in a part
    of the head that is set by its own size, so only this part enters the join: a passage that is
    common to many texts, but too short to make them similar, stands behind it. Sets of the main
    component meet only those of others, so that a large group isn't joined with itself."""
    own = F.ceil(F.col("n_shingles") * 2 * percent / (100 + percent) - 1e-6)
    smaller = apart.where(F.col("position") + own <= F.col("n_shingles")).withColumnRenamed("main", "of_main")
    meets = F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(True), F.lit(False)))
    larger = apart.select("gram", F.explode(meets).alias("of_main"), *[F.col(c).alias(f"{c}_b") for c in ("position", "set", "n_shingles", "component")])
    needed = F.ceil((F.col("n_shingles") + F.col("n_shingles_b")) * percent / (100 + percent) - 1e-6)
    return (
        smaller.join(larger, ["gram", "of_main"])
        .where(F.struct("n_shingles", "set") < F.struct("n_shingles_b", "set_b"))
        .where(F.col("component") != F.col("component_b"))
        .where((F.col("position") + needed <= F.col("n_shingles")) & (F.col("position_b") + needed <= F.col("n_shingles_b")))
        .select(F.least("set", "set_b").alias("a"), F.greatest("set", "set_b").alias("b")).distinct()
    )


def _enough_shared(size: str, other: str, percent: int) -> Column:
    """Whether two sets that share ``count`` n-grams of their heads may be similar.

    What they share beyond the heads lies in the tail of one of them, so the heads must hold the
    rest of the n-grams that similarity needs."""
    needed = F.ceil((F.col(size) + F.col(other)) * percent / (100 + percent) - 1e-6)
    tail = F.ceil(F.greatest(size, other) * percent / 100 - 1e-6) - 1
    return F.col("count") >= needed - tail


def _grams(chunk, n: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text of a chunk."""
    own = words(chunk)
    hashes = span_hashes(prefix_sums(LOWER[chunk.data]), own.starts, own.ends)
    joined = np.zeros(max(len(hashes) - n + 1, 0), dtype=np.uint64)
    for i in range(n):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(joined)]
    joined = mix(joined)
    grams = []
    for first, last in zip(own.first.tolist(), own.last.tolist()):
        if last - first >= n:
            grams.append(np.unique(joined[first : last - n + 1]))
        elif last > first:
            whole = np.uint64(last - first)
            for h in hashes[first:last]:
                whole = mix(np.array([whole]))[0] ^ h
            grams.append(np.array([whole]))
        else:
            grams.append(hashes[:0])
    return grams


def _frequencies(texts: DataFrame, n: int):
    """How often n-grams occur in the whole corpus, by slot, as a broadcast of fixed size."""
    parts = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                grams = np.concatenate([np.zeros(0, np.uint64), *_grams(chunk, n)])
                slots += np.bincount((grams % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        small = np.minimum(slots, 65535).astype(np.uint16).reshape(parts, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(parts)), pa.array([x.tobytes() for x in small])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint16).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "counts"]
        )

    schema = "part long, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    table = np.zeros((parts, SLOTS // parts), dtype=np.int64)
    for row in rows:
        table[row.part] = np.frombuffer(row.counts, np.int64)
    return texts.sparkSession.sparkContext.broadcast(np.minimum(table.ravel(), 2**31 - 1).astype(np.int32))


def _sorted_grams(grams: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Rare n-grams first; those of one frequency in the order of their hashes."""
    return grams[np.argsort(frequency[(grams % np.uint64(SLOTS)).astype(np.int64)], kind="stable")].view(np.int64)


def _rank(head: np.ndarray, frequency: np.ndarray) -> int:
    if not len(head):
        return 255
    return 255 - int(8 * np.log2(frequency[(head % np.uint64(SLOTS)).astype(np.int64)]).mean())


def _ordered_sets(texts: DataFrame, n: int, order, percent: int) -> DataFrame:
    """Each text's number of n-grams, a hash of its set, the head of its ordered set (so many
    n-grams that similar sets share one of them), and a rank from 0 to 255 that is the lower, the
    more common the n-grams of the head are."""
    schema = T.StructType(
        [texts.schema["doc"], T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.LongType()),
         T.StructField("head", T.ArrayType(T.LongType())), T.StructField("rank", T.LongType())]
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                grams = _grams(chunk, n)
                sizes = np.array([len(g) for g in grams])
                heads = [_sorted_grams(g, order.value)[: len(g) - (-(-len(g) * percent // 100)) + 1] for g in grams]
                digests = [int(np.bitwise_xor.reduce(mix(g + np.uint64(len(g))))) for g in grams]
                ranks = [_rank(h.view(np.uint64), order.value) for h in heads]
                bounds = np.cumsum([0, *map(len, heads)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc").slice(chunk.first, chunk.last - chunk.first), pa.array(sizes),
                        pa.array(np.array(digests, dtype=np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(heads))), pa.array(ranks, pa.int64()),
                    ],
                    schema.names,
                )

    return texts.mapInArrow(build, schema)


def _verified(pairs: DataFrame, texts: DataFrame, rows: DataFrame, n: int, order, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` of sets that are similar enough."""
    salts = pairs.groupBy("a").agg((F.count("*") / SALT).cast("int").alias("salts"))
    members = pairs.join(salts, "a").select(F.col("b").alias("row"), "a", F.expr("pmod(hash(b), salts + 1)").alias("salt"), "b")
    leads = salts.select(F.col("a").alias("row"), "a", F.explode(F.sequence(F.lit(0), "salts")).alias("salt"), F.lit(None).cast("long").alias("b"))
    places = members.unionByName(leads).groupBy("row").agg(F.collect_list(F.struct("a", "salt", "b")).alias("places"))
    places = places.join(rows.select("row", "doc"), "row").select("doc", "places")
    schema = T.StructType([places.schema["places"], T.StructField("grams", T.ArrayType(T.LongType()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                grams = [_sorted_grams(g, order.value) for g in _grams(chunk, n)]
                own = batch.column("places").slice(chunk.first, chunk.last - chunk.first)
                yield pa.RecordBatch.from_arrays([own, pa.array(grams, pa.list_(pa.int64()))], schema.names)

    full = texts.join(places, "doc").select("places", "text").mapInArrow(build, schema)
    trie = full.select(F.explode("places").alias("place"), "grams").select("place.*", "grams")
    trie = trie.repartition("a", "salt").sortWithinPartitions("a", "salt", F.isnotnull("b"), "grams")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = probe = None
        for batch in batches:
            similar = []
            grams = batch.column("grams")
            values, bounds = grams.values.to_numpy(), grams.offsets.to_numpy()
            for i, (a, b) in enumerate(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())):
                own = values[bounds[i] : bounds[i + 1]]
                if b is None:
                    lead, probe = a, Probe(own.copy(), percent)
                elif probe.similar(own):
                    similar.append((lead, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in similar], pa.int64()) for i in (0, 1)], ["a", "b"])

    return trie.mapInArrow(walk, "a long, b long")


class Probe:
    """Compares one set with others that come in the order of a trie over their n-grams."""

    def __init__(self, grams: np.ndarray, percent: int) -> None:
        self.sorted, self.size, self.percent = np.sort(grams), len(grams), percent
        self.path = grams[:0]  # the set before, as far as it was followed
        self.shared = np.zeros(1, dtype=np.int64)  # n-grams shared with the probe, by depth
        self.ended = None  # the depth at which the branch of the set before ended

    def needed(self, size: int) -> int:
        return -(-self.percent * (self.size + size) // (100 + self.percent))

    def similar(self, grams: np.ndarray) -> bool:
        upto = min(len(self.path), len(grams))
        differs = np.flatnonzero(self.path[:upto] != grams[:upto])
        depth = int(differs[0]) if len(differs) else upto
        if self.ended is not None and depth >= self.ended:
            return False
        found = np.minimum(np.searchsorted(self.sorted, grams[depth:]), self.size - 1)
        rest = self.shared[depth] + np.cumsum(self.sorted[found] == grams[depth:])
        self.path, self.shared = grams.copy(), np.concatenate([self.shared[: depth + 1], rest])
        longest = self.size * 100 // self.percent
        reach = self.shared + longest - np.arange(len(self.shared))  # if all that follows were shared
        ends = np.flatnonzero(reach < self.needed(longest))
        self.ended = int(ends[0]) if len(ends) else None
        return bool(self.shared[-1] >= self.needed(len(grams)))
