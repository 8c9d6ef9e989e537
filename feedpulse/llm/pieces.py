"""Encoding and decoding of text with a SentencePiece model of the BPE kind.

The distinct words of many texts are sorted, so that words with a common beginning follow each
other as in a trie. Each step forward finds the last piece of the encoding of one more character:
of all pieces that end there, only one would also be kept apart from the piece before it when both
are merged anew. These forward states are reused for all words with the same beginning, and NumPy
finds those of all beginnings of one length together. (Additive scores, as the unigram kind has, don't decide between BPE
encodings; the order of merges does.)
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.buffers import Chunk, prefix_sums, span_hashes, text_chunks
from feedpulse.llm.documents import without

MARK = "▁"
REMEMBERED = 300_000
"""Words, and pairs of pieces, that a worker remembers between batches."""

LONGEST = 48
"""Words of more bytes aren't remembered: they seldom occur again, and need the most memory. They are
also encoded one by one, as few others reach their length."""

OUTSIDE = 1 << 24


class Encoder:
    """BPE encoding of marked words with a vocabulary of pieces and their ranks.

    A character outside the vocabulary counts as a piece, with ``OUTSIDE`` plus its code point as number."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]) -> None:
        self.pieces, self.byte_ids = pieces, byte_ids
        self.names = {number: piece for piece, (number, _) in pieces.items()}
        self.longest = max(map(len, pieces), default=1)
        self.endings = {"": -1}  # what pieces end with, and the number of the piece that this is
        for piece in pieces:
            for start in range(len(piece) - 1, -1, -1):
                ending = piece[start:]
                if ending not in self.endings:
                    self.endings[ending] = pieces[ending][0] if ending in pieces else -1
        # The same as a trie from the last character of pieces to their first: from a node and the
        # character before it to the next node.
        node = {ending: i for i, ending in enumerate(self.endings)}
        steps = np.array([-1, *(node[e[1:]] << 21 | ord(e[0]) for e in self.endings if e)], dtype=np.int64)
        self.nodes = np.argsort(steps)
        self.steps, self.numbers = steps[self.nodes], np.array(list(self.endings.values()), dtype=np.int32)
        self.edges: dict[int, tuple] = {}
        self.apart: dict[int, bool] = {}
        self.known: dict[bytes, bytes] = {}

    def name(self, number: int) -> str:
        return chr(number - OUTSIDE) if number >= OUTSIDE else self.names[number]

    def edge(self, number: int) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """The first and the last part of a piece while it is merged from its characters, each with the
        score of the merge that ends it. Of neighbours whose union is a piece, those with the best score
        are merged first, then the leftmost."""
        if number not in self.edges:
            parts, first, last, least = list(self.name(number)), [], [], math.inf
            while True:
                joined = [(self.pieces[a + b][1], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
                score, at = max(joined, default=(-math.inf, 1))
                least = min(least, score)  # a merge that only now became possible waits for those before it
                if at == 0 or not joined:
                    first.append((parts[0], least))
                if -at == len(parts) - 2 or not joined:
                    last.append((parts[-1], least))
                if not joined:
                    break
                parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            self.edges[number] = first, last
        return self.edges[number]

    def _stay(self, left: int, right: int) -> bool:
        ends, begins = iter(self.edge(left)[1]), iter(self.edge(right)[0])
        (a, until), (b, upto) = next(ends), next(begins)
        while True:
            joined = self.pieces.get(a + b)
            if joined and joined[1] > until and joined[1] >= upto:
                return False
            if until == upto == -math.inf:
                return True
            if until >= upto:
                a, until = next(ends)
            else:
                b, upto = next(begins)

    def stay_apart(self, pairs: list[int]) -> list[bool]:
        """Whether no merge joins parts of two neighbouring pieces, for pairs ``left << 32 | right``."""
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        for pair in set(pairs).difference(self.apart):
            self.apart[pair] = self._stay(pair >> 32, pair & 0xFFFFFFFF)
        return [self.apart[pair] for pair in pairs]

    def ending_at(self, word: str, end: int) -> list[tuple[int, int]]:
        """Where the pieces start that end before ``end``, and their numbers, the shortest first."""
        found = []
        for start in range(end - 1, -1, -1):
            number = self.endings.get(word[start:end])
            if start == end - 1 and number in (None, -1):
                found.append((start, OUTSIDE + ord(word[start])))
            elif number is not None and number >= 0:
                found.append((start, number))
            if number is None:
                break
        return found

    def encode_long(self, words: list[str]) -> Iterator[list[int]]:
        """The pieces of each word, one after the other."""
        before, last = "", []  # last[i]: where the last piece of the first i + 1 characters starts, and its number
        for word in words:
            common = len(os.path.commonprefix([before, word]))
            del last[common:]
            for end in range(common + 1, len(word) + 1):
                for start, piece in reversed(self.ending_at(word, end)):
                    if not start or self.stay_apart([last[start - 1][1] << 32 | piece])[0]:
                        last.append((start, piece))
                        break
            before, at, out = word, len(word), []
            while at:
                at, piece = last[at - 1]
                out.append(piece)
            yield out[::-1]

    def encode_short(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of sorted words in a row, and how many each word has.

        All beginnings of one length take a step forward together, each once for all words that share it."""
        joined = b"".join(words)
        begins = np.cumsum([0, *map(len, words[:-1])])
        sizes = np.add.reduceat(np.frombuffer(joined, np.int8) >= -64, begins, dtype=np.int64)  # in characters
        columns = np.arange(sizes.max())
        held = columns < sizes[:, None]
        letters = np.zeros(held.shape, dtype=np.uint32)
        letters[held] = np.frombuffer(joined.decode().replace(" ", MARK).encode("utf-32-le"), np.uint32)
        differs = np.ones(held.shape, dtype=bool)
        differs[1:] = (letters[1:] != letters[:-1]) | ~held[:-1]
        new = np.logical_or.accumulate(differs, axis=1) & held
        ends, rows = np.nonzero(new.T)
        found = self._pieces_ending(letters, rows, ends)

        last = np.zeros(held.shape, dtype=np.int32)  # the last piece of the encoding up to each character
        starts = np.zeros(held.shape, dtype=np.int32)
        bounds = np.searchsorted(ends, np.arange(len(columns) + 1))
        for end in columns.tolist():
            row, ending = rows[bounds[end] : bounds[end + 1]], found[:, bounds[end] : bounds[end + 1]]
            piece, start = np.zeros(len(row), dtype=np.int32), np.zeros(len(row), dtype=np.int32)
            left = np.arange(len(row))
            for back in range(min(end, len(found) - 1), -1, -1):
                tried = left[ending[back, left] >= 0]
                if back < end and len(tried):
                    pairs = last[row[tried], end - back - 1].astype(np.int64) << 32 | ending[back, tried]
                    tried = tried[np.array(self.stay_apart(pairs.tolist()))]
                if len(tried):
                    piece[tried], start[tried] = ending[back, tried], end - back
                    left = np.setdiff1d(left, tried, assume_unique=True)
            reach = np.flatnonzero(held[:, end])
            shared = np.cumsum(new[reach, end]) - 1
            last[reach, end], starts[reach, end] = piece[shared], start[shared]

        taken, at, row = [], sizes - 1, np.arange(len(words))
        while len(row):
            taken.append((row, last[row, at]))
            at = starts[row, at] - 1
            row, at = row[at >= 0], at[at >= 0]
        count = np.bincount(np.concatenate([row for row, _ in taken]), minlength=len(words))
        stops, out = np.cumsum(count), np.zeros(count.sum(), dtype=np.int32)
        for i, (row, piece) in enumerate(taken):
            out[stops[row] - 1 - i] = piece
        return out, count

    def _pieces_ending(self, letters: np.ndarray, rows: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of the piece of 1, 2, 3 ... characters that ends at each place, or -1."""
        found = np.full((self.longest, len(rows)), -1, dtype=np.int32)
        place, node = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
        for back in range(self.longest):
            step = node << 21 | letters[rows[place], ends[place] - back]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[at] == step
            place, node = place[known], self.nodes[at[known]]
            found[back, place] = self.numbers[node]
            more = ends[place] > back
            place, node = place[more], node[more]
        return np.concatenate([np.where(found[:1] < 0, letters[rows, ends].astype(np.int32) + OUTSIDE, found[:1]), found[1:]])

    def with_bytes(self, numbers: np.ndarray) -> np.ndarray:
        """Piece numbers in which a character outside the vocabulary has become its bytes."""
        if not (numbers >= OUTSIDE).any():
            return numbers
        split = [[self.byte_ids[b] for b in self.name(n).encode()] if n >= OUTSIDE else [n] for n in numbers.tolist()]
        return np.array([n for part in split for n in part], dtype=np.int32)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Piece numbers, of four bytes each, of words given as bytes with spaces in place of marks."""
        if len(self.known) >= REMEMBERED:  # the words at hand include the common ones
            self.known = {w: self.known[w] for w in words if w in self.known}
        new = sorted(w for w in words if w not in self.known)  # in UTF-8, bytes sort like characters
        short, long = [w for w in new if len(w) <= LONGEST], [w for w in new if len(w) > LONGEST]
        if short:
            numbers, count = self.encode_short(short)
            stops = np.cumsum(count)
            data, bounds = numbers.tobytes(), [0, *(4 * stops).tolist()]
            self.known.update(zip(short, [data[a:b] for a, b in zip(bounds, bounds[1:])]))
            for i in set(np.searchsorted(stops, np.flatnonzero(numbers >= OUTSIDE), side="right").tolist()):
                self.known[short[i]] = self.with_bytes(numbers[stops[i] - count[i] : stops[i]]).tobytes()
        for word, pieces in zip(long, self.encode_long([w.decode().replace(" ", MARK) for w in long])):
            self.known[word] = self.with_bytes(np.array(pieces, dtype=np.int32)).tobytes()
        coded = [self.known[w] for w in words]
        for word in long:
            del self.known[word]
        return coded


class Vocabulary:
    """The pieces of a model file, as plain values that Spark can send to tasks."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        numbers = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in numbers]
        self.pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in numbers if not special[i]}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [b"" if special[i] else model.id_to_piece(i).replace(MARK, " ").encode() for i in numbers]
        for b, i in enumerate(self.byte_ids):
            self.texts[i] = bytes([b])
        if any(MARK in p.lstrip(MARK) or "\n" in p for p in self.pieces):
            raise ValueError("pieces that reach over words or lines aren't supported")


def default_model() -> str:
    """The BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


_encoders: dict[int, Encoder] = {}


def encode(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """Each row with ``pieces``, the numbers of the pieces of its text. Null and empty texts have
    none. The model file is read where the job is started. An input column ``pieces`` is replaced."""
    docs = without(docs, "pieces", "__text")
    sent, source = _with_column(docs, text_column, "string", "__text")
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    schema = T.StructType([*docs.schema.fields, T.StructField("pieces", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if id(shared.value) not in _encoders:
            _encoders.clear()
            _encoders[id(shared.value)] = Encoder(shared.value.pieces, shared.value.byte_ids)
        encoder = _encoders[id(shared.value)]
        for batch in batches:
            for chunk in text_chunks(batch.column(source)):
                numbers, bounds = _encode_chunk(_marked(chunk), encoder)
                taken = batch.slice(chunk.first, chunk.last - chunk.first)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(numbers, pa.int32()))
                yield pa.RecordBatch.from_arrays([*taken.columns[: len(schema) - 1], lists], schema.names)

    return sent.mapInArrow(run, schema)


def _with_column(docs: DataFrame, column: str, kind: str, name: str) -> tuple[DataFrame, int]:
    """``docs`` with ``column`` as ``kind``, and where it stands. Only a column of another type is added
    as ``name``, so that tasks don't hold the same texts twice."""
    if (column, kind) in docs.dtypes:
        return docs, docs.columns.index(column)
    return docs.withColumn(name, F.col(column).cast(kind)), len(docs.columns)


def _marked(chunk: Chunk) -> Chunk:
    """A chunk whose texts each start with a mark of their own, but for empty ones."""
    held = chunk.ends > chunk.starts
    after = np.cumsum(held)
    data = np.insert(chunk.data, chunk.starts[held], 0x20)
    return chunk._replace(data=data, starts=chunk.starts + after - held, ends=chunk.ends + after)


def _encode_chunk(chunk: Chunk, encoder: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """Piece numbers of all texts of a chunk in a row, and where those of each text begin."""
    space, feed = chunk.data == 0x20, chunk.data == 0x0A
    begins = np.zeros(len(chunk.data), dtype=bool)
    begins[1:] = (space[1:] & ~space[:-1]) | feed[1:] | feed[:-1]
    begins[chunk.starts[chunk.ends > chunk.starts]] = True
    starts = np.flatnonzero(begins)
    ends = np.concatenate([starts[1:], [len(chunk.data)]]).astype(np.int64) if len(starts) else starts
    _, first, which = np.unique(span_hashes(prefix_sums(chunk.data), starts, ends), return_index=True, return_inverse=True)
    data = chunk.data.tobytes()
    coded = encoder.encode_words([data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
    sizes = np.array([len(c) for c in coded], dtype=np.int64) // 4
    flat, offset = np.frombuffer(b"".join(coded), np.int32), np.cumsum(sizes) - sizes
    count = sizes[which]
    total = np.concatenate([[0], np.cumsum(count)])
    numbers = flat[np.repeat(offset[which] - total[:-1], count) + np.arange(total[-1])]
    return numbers, total[np.searchsorted(starts, np.concatenate([chunk.starts, [len(chunk.data)]]))]


def decode(docs: DataFrame, model_file: str, pieces_column: str = "pieces") -> DataFrame:
    """Each row with ``decoded``, the text of its pieces; null where the pieces are null. Bytes that
    aren't UTF-8 are replaced, as are input columns named ``decoded``."""
    docs = without(docs, "decoded", "__pieces")
    sent, source = _with_column(docs, pieces_column, "array<int>", "__pieces")
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file).texts)
    schema = T.StructType([*docs.schema.fields, T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.array(shared.value, dtype=object)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                decoded = []
                for row in part.column(source):
                    joined = None if not row.is_valid else b"".join(texts[row.values.to_numpy()].tolist())
                    decoded.append(None if joined is None else joined.removeprefix(b" ").decode(errors="replace"))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(schema) - 1], pa.array(decoded, pa.string())], schema.names)

    return sent.mapInArrow(run, schema)


