"""Vectorised work on Arrow text columns: chunks of whole texts as byte arrays, their words,
and rolling hashes.

Everything here works on the bytes of many texts at once, so tasks that read text in Arrow
batches spend their time in NumPy rather than in loops over characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
"""Texts are handled in chunks of about this many bytes; a longer text is a chunk of its own."""

_BASE = 0x9E3779B97F4A7C17
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Chunk(NamedTuple):
    """Consecutive texts of a batch: rows [first, last), their bytes, and where each begins
    and ends in those bytes."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of a string or binary column in chunks of whole texts; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = bounds[first : last + 1] - bounds[first]
        yield Chunk(first, last, data[bounds[first] : bounds[last]], own[:-1], own[1:])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve for order or buckets."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _enough_powers(base: int, size: int) -> np.ndarray:
    return _powers(base, max(CHUNK_BYTES + 1, 1 << (size - 1).bit_length()) + 1)[:size]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums of a polynomial over the bytes before each position, for ``span_hashes``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _enough_powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings [start, end): equal strings have equal hashes."""
    raw = (sums[ends] - sums[starts]) * _enough_powers(_BASE_INVERSE, len(sums))[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every byte string of ``width`` bytes, by where it starts."""
    count = len(sums) - width
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    return mix((sums[width:] - sums[:-width]) * _enough_powers(_BASE_INVERSE, len(sums))[:count])


class Words(NamedTuple):
    """The words of a chunk in order: their byte ranges, and the range of words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    last: np.ndarray


def words(chunk: Chunk, is_separator: np.ndarray = IS_SPACE) -> Words:
    """Words are runs of bytes that don't separate words; by default, those are space and the controls
    from tab to carriage return."""
    solid = np.zeros(len(chunk.data) + 2, dtype=bool)
    solid[1:-1] = ~is_separator[chunk.data]
    begins, stops = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    held = chunk.ends > chunk.starts
    begins[chunk.starts[held]] = solid[1:-1][chunk.starts[held]]  # texts touch without a space
    stops[chunk.ends[held] - 1] = solid[1:-1][chunk.ends[held] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, np.searchsorted(starts, chunk.starts), np.searchsorted(starts, chunk.ends))
