"""Encoding and decoding of text with a byte-level BPE vocabulary.

A text is split into short words by the vocabulary's published pattern, and each distinct word
is merged once. A word holds its parts and the ranks of its neighbouring pairs in one contiguous
array. Each step scans that array for the smallest rank, deletes the boundary between the two parts,
and looks up the ranks to both sides anew. Words of equal length form the rows of one array, so
that NumPy takes a step for thousands of words at a time.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.buffers import text_chunks
from feedpulse.llm.documents import without

# The published pattern of the byte-level vocabularies; white space is Unicode's.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SAFE_CUT = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
"""A single space always starts a new word."""

PART_CHARS = 1 << 20
"""Longer texts are split into words a part at a time."""
SHORT_BYTES = 64
"""Words of up to this many bytes are merged together with others of their length."""
REMEMBERED = 500_000
"""Words that a worker remembers; when full, it keeps those of the latest texts."""
UNMERGED = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand for
    themselves, the others for the letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class Vocabulary:
    """A vocabulary file as arrays that Spark can send to tasks."""

    def __init__(self, model_file: str) -> None:
        with open(model_file, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{model_file} isn't a byte-level BPE vocabulary without normalization")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that depend on their surroundings aren't supported")
        number, byte_of = model["vocab"], {letter: b for b, letter in enumerate(byte_letters())}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = [b""] * (max([*number.values(), *self.added.values()]) + 1)
        for token, i in number.items():
            self.texts[i] = bytes(byte_of[c] for c in token)
        for token, i in self.added.items():
            self.texts[i] = token.encode()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else m for m in model["merges"]]
        self.bytes = np.array([number[letter] for letter in byte_letters()], dtype=np.int32)
        left, right = (np.array([number[m[side]] for m in merges], dtype=np.int64) for side in (0, 1))
        self.merged = np.array([number[a + b] for a, b in merges], dtype=np.int32)
        made = np.full(len(self.texts), -1)
        made[self.merged] = np.arange(len(merges))
        if (np.maximum(made[left], made[right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge precedes the merges that make its parts")
        pairs = left << 32 | right
        self.rank = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.rank]


class Encoder:
    """Merges words with one vocabulary and remembers the common ones."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.model = vocabulary
        self.added = {w: np.int32(i).tobytes() for w, i in vocabulary.added.items()}
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.known = dict(self.added)
        alphabet = vocabulary.bytes
        self.byte_ranks = self.ranks(np.repeat(alphabet, 256), np.tile(alphabet, 256)).reshape(256, 256)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, or ``UNMERGED``."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.model.pairs, pairs), len(self.model.pairs) - 1)
        return np.where(self.model.pairs[at] == pairs, self.model.rank[at], UNMERGED).astype(np.int32)

    def merge_short(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokens of words of equal length, the rows of a matrix of bytes, as pairs of row numbers
        and a matrix with their tokens."""
        row = np.arange(len(words))
        parts = self.model.bytes[words]
        ranks = self.byte_ranks[words[:, :-1], words[:, 1:]]
        while len(row) and ranks.shape[1]:
            at = ranks.argmin(axis=1)
            each = np.arange(len(row))
            best = ranks[each, at]
            merging = best != UNMERGED
            if not merging.all():
                yield row[~merging], parts[~merging]
                row, parts, ranks, at, best = row[merging], parts[merging], ranks[merging], at[merging], best[merging]
                each = each[: len(row)]
            width = parts.shape[1] - 1
            after = np.arange(width) > at[:, None]  # columns that move up by one
            parts = np.where(after, parts[:, 1:], parts[:, :-1])
            parts[each, at] = self.model.merged[best]
            ranks = np.where(after[:, : width - 1] | (np.arange(width - 1) == at[:, None]), ranks[:, 1:], ranks[:, :-1])
            for side in (at - 1, at):
                has = np.flatnonzero((side >= 0) & (side < width - 1))
                ranks[has, side[has]] = self.ranks(parts[has, side[has]], parts[has, side[has] + 1])
        yield row, parts

    def merge_long(self, word: bytes) -> np.ndarray:
        """Tokens of one long word. A step merges all pairs of the smallest rank from left to right:
        what a merge makes only takes part in later merges."""
        data = np.frombuffer(word, dtype=np.uint8)
        parts, ranks = self.model.bytes[data], self.byte_ranks[data[:-1], data[1:]]
        while len(ranks) and (best := ranks.min()) != UNMERGED:
            at = np.flatnonzero(ranks == best)
            run = np.cumsum(np.diff(at, prepend=-2) > 1)  # in a run of equal parts, every other pair
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            parts[at] = self.model.merged[best]
            parts, ranks = np.delete(parts, at + 1), np.delete(ranks, at)
            now = at - np.arange(len(at))
            for side in (now - 1, now):
                side = side[(side >= 0) & (side < len(ranks))]
                ranks[side] = self.ranks(parts[side], parts[side + 1])
        return parts

    def learn(self, words: set[str]) -> None:
        """Merge the words that aren't known yet."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = self.added | {w: self.known[w] for w in words if w in self.known}
        by_length = defaultdict(list)
        for word, data in zip(new, map(str.encode, new)):
            if len(data) > SHORT_BYTES:
                self.known[word] = self.merge_long(data).tobytes()
            else:
                by_length[len(data)].append((word, data))
        for length, group in by_length.items():
            table = np.frombuffer(b"".join(data for _, data in group), dtype=np.uint8).reshape(-1, length)
            for rows, tokens in self.merge_short(table):
                flat, size = tokens.tobytes(), tokens.shape[1] * 4
                self.known.update((group[r][0], flat[i * size : (i + 1) * size]) for i, r in enumerate(rows.tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The tokens of each text as the bytes of an array of 32-bit integers."""
        split = [self.words(text) for text in texts]
        self.learn({word for words in split for word in words})
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def words(self, text: str) -> list[str]:
        """The words of a text; a token that was added to the vocabulary is one wherever it stands."""
        out, start = [], 0
        for match in self.added_pattern.finditer(text):
            out += [*WORD.findall(text, start, match.start()), match.group()]
            start = match.end()
        return out + WORD.findall(text, start)


def text_parts(text: str) -> Iterator[str]:
    """A text in parts that can be encoded one by one."""
    start = 0
    while len(text) - start > PART_CHARS and (cut := SAFE_CUT.search(text, start + PART_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def default_model() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


_encoders: dict[int, Encoder] = {}


def encode(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """Each row with ``tokens``, the token numbers of its text, which null and empty texts don't
    have any of (an empty array). Repeated rows are encoded alike. The vocabulary file is read where
    the job is started. An input column ``tokens`` is replaced."""
    docs = without(docs, "tokens", "__text")
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    schema = T.StructType([*docs.schema.fields, T.StructField("tokens", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if id(shared.value) not in _encoders:
            _encoders.clear()
            _encoders[id(shared.value)] = Encoder(shared.value)
        encoder = _encoders[id(shared.value)]
        for batch in batches:
            for chunk in text_chunks(batch.column("__text")):
                taken = batch.slice(chunk.first, chunk.last - chunk.first)
                texts = taken.column("__text").to_pylist()
                if len(texts) == 1:
                    coded = [b"".join(encoder.encode([part])[0] for part in text_parts(texts[0]))]
                else:
                    coded = encoder.encode(texts)
                bounds = np.cumsum([0, *map(len, coded)]) // 4
                tokens = pa.array(np.frombuffer(b"".join(coded), dtype=np.int32))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tokens)
                yield pa.RecordBatch.from_arrays([*taken.columns[:-1], lists], schema.names)

    return docs.withColumn("__text", F.coalesce(text_column, F.lit(""))).mapInArrow(run, schema)


def decode(docs: DataFrame, model_file: str, tokens_column: str = "tokens") -> DataFrame:
    """Each row with ``decoded``, the text of its tokens; null where the tokens are null. Bytes that
    aren't UTF-8 are replaced, as is an input column ``decoded``."""
    docs = without(docs, "decoded", "__tokens")
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file).texts)
    schema = T.StructType([*docs.schema.fields, T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = shared.value.__getitem__
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                decoded = [
                    b"".join(map(text_of, row.values.to_numpy().tolist())).decode(errors="replace") if row.is_valid else None
                    for row in part.column("__tokens")
                ]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(decoded, pa.string())], schema.names)

    return docs.withColumn("__tokens", F.col(tokens_column).cast("array<int>")).mapInArrow(run, schema)
