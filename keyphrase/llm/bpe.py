"""Byte-level BPE encoding and decoding of text columns.

Every piece that the split pattern finds is encoded on its own. A segment tree over the piece's
byte positions holds the rank of the pair that starts at each position; its root is the leftmost
pair of least rank. A merge changes three leaves (the merged pair and its two live neighbours),
so it costs a logarithmic number of updates, and a piece of n bytes costs O(n log n) however long
it is. Short pieces of one size class are merged side by side in numpy; results are remembered
per Python worker in a table that is emptied when it is full.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

# The split pattern of the byte-level vocabularies: contractions, then words, numbers and symbols
# with the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_CHARS = 2_000_000
REMEMBERED_PIECES = 300_000
SIDE_BY_SIDE_BYTES = 128
ROWS_AT_ONCE = 500
NONE = np.int64(1) << 60


class Vocabulary:
    """Token bytes by rank, and the rank of every pair of tokens that joins into a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        self.width = max(ranks.values()) + 1
        pairs = {}
        for text, rank in ranks.items():
            for i in range(1, len(text)):
                left, right = ranks.get(text[:i]), ranks.get(text[i:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()] + [NONE], np.int64)
        self.keys = np.append(self.keys, NONE)
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}
        by_rank = [b""] * self.width
        for text, rank in ranks.items():
            by_rank[rank] = text
        self.sizes = np.array([len(t) for t in by_rank], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(by_rank), np.uint8)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, NONE where the two don't join or one is missing (negative)."""
        key = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge_side_by_side(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Token ids (int32 bytes) of pieces of at most ``size`` bytes, a power of two."""
        n = len(pieces)
        data = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(n, size)
        length = np.array([len(p) for p in pieces])[:, None]
        place = np.arange(size)
        # two spare columns: `size` stands for "no neighbour"
        tokens = np.full((n, size + 1), -1, np.int64)
        tokens[:, :size] = np.where(place < length, self.single[data], -1)
        after = np.minimum(np.tile(place + 1, (n, 1)), size)
        before = np.tile(np.append(np.where(place > 0, place - 1, size), size), (n, 1))
        tree = np.full((n, 2 * size + 1), NONE)
        found = self.pair_ranks(tokens[:, : size - 1], tokens[:, 1:size])
        tree[:, size : 2 * size - 1] = np.where(found < NONE, found * size + place[:-1], NONE)
        width = size
        while width > 1:
            tree[:, width // 2 : width] = np.minimum(tree[:, width : 2 * width : 2], tree[:, width + 1 : 2 * width : 2])
            width //= 2
        row = np.flatnonzero(tree[:, 1] < NONE)
        while len(row):
            best = tree[row, 1]
            at, rank = best % size, best // size
            gone = after[row, at]
            right = np.where(gone + 1 <= size, after[row, np.minimum(gone, size - 1)], size)
            left = before[row, at]
            tokens[row, at], tokens[row, gone] = rank, -1
            after[row, at] = right
            before[row, right] = at
            spots = np.stack([gone, at, left])
            values = np.full(spots.shape, NONE)
            for k, (a, b) in enumerate(((at, right), (left, at)), start=1):
                joined = self.pair_ranks(tokens[row, a], tokens[row, b])
                values[k] = np.where(joined < NONE, joined * size + a, NONE)
            node = spots + size
            tree[row, node] = values
            node = np.minimum(node, 2 * size - 1) >> 1
            while node[0, 0]:
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
                node = node >> 1
            row = row[tree[row, 1] < NONE]
        live = tokens[:, :size] >= 0
        ends = np.cumsum(live.sum(axis=1)) * 4
        flat = tokens[:, :size][live].astype(np.int32).tobytes()
        return [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def merge_alone(self, piece: bytes) -> bytes:
        """Token ids (int32 bytes) of one long piece."""
        n = len(piece)
        size = 1 << (n - 1).bit_length()
        none, pairs, width = int(NONE), self.pairs, self.width
        tokens = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [none] * (2 * size)

        def leaf(i: int) -> int:
            rank = pairs.get(tokens[i] * width + tokens[after[i]]) if after[i] < n else None
            return none if rank is None else rank * size + i

        tree[size : size + n] = map(leaf, range(n))
        for i in range(size - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        while tree[1] < none:
            rank, at = divmod(tree[1], size)
            gone = after[at]
            tokens[at], tokens[gone] = rank, -1
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            tree[size + gone], tree[size + at] = none, leaf(at)
            spots = [gone, at]
            if before[at] >= 0:
                spots.append(before[at])
                tree[size + before[at]] = leaf(before[at])
            for spot in spots:
                i = (size + spot) >> 1
                while i:
                    tree[i] = min(tree[2 * i], tree[2 * i + 1])
                    i >>= 1
        return np.array([t for t in tokens if t >= 0], np.int32).tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces and remember the result."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        classes: dict[int, list[str]] = {}
        for piece in pieces:
            size = max(8, 1 << (len(piece.encode()) - 1).bit_length())
            classes.setdefault(size, []).append(piece)
        for size, members in classes.items():
            texts = [m.encode() for m in members]
            if size > SIDE_BY_SIDE_BYTES:
                self.known.update(zip(members, map(self.merge_alone, texts)))
            else:
                for i in range(0, len(members), 20_000):
                    part = slice(i, i + 20_000)
                    self.known.update(zip(members[part], self.merge_side_by_side(texts[part], size)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as int32 bytes."""
        found = [self.split.findall(t) for t in texts]
        unseen = set(chain.from_iterable(found))
        if len(self.known) + len(unseen) > REMEMBERED_PIECES:
            self.known.clear()
        self.learn(unseen.difference(self.known))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in found]

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the tokens of all rows, and where each row's bytes begin and end."""
        if len(tokens) and (tokens.min() < 0 or tokens.max() >= self.width or not self.sizes[tokens].all()):
            raise ValueError("a token id is not in the vocabulary")
        sizes = self.sizes[tokens]
        ends = np.append(0, np.cumsum(sizes))
        source = np.repeat(self.begins[tokens] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.bytes[source], ends[offsets]


@lru_cache(2)
def vocabulary(content: bytes) -> Vocabulary:
    lines = (line.split() for line in content.splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


def rank_file(spark: SparkSession, path: str):
    """The content of a rank file (about a megabyte) as a broadcast."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_array(texts: pa.Array, known: Vocabulary) -> pa.ListArray:
    out, batch, size = [], [], 0
    for i, value in enumerate(texts):
        batch.append(value.as_py() or "")
        size += len(batch[-1])
        if size >= SLICE_CHARS or i + 1 == len(texts):
            out += known.encode(batch)
            batch, size = [], 0
    offsets = np.append(0, np.cumsum([len(b) // 4 for b in out])).astype(np.int32)
    ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(out))])
    return pa.ListArray.from_arrays(pa.array(offsets), ids)


def decode_array(ids: pa.ListArray, known: Vocabulary) -> pa.Array:
    offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
    out = []
    for i in range(0, len(ids), 500):
        part = ids.slice(i, 500)
        at = offsets[i : i + 501].astype(np.int64)
        data, ends = known.decode(part.flatten().to_numpy(zero_copy_only=False), at - at[0])
        data = data.tobytes()
        out += [data[a:b] if ok else None for a, b, ok in zip(ends, ends[1:], part.is_valid().to_pylist())]
    return pa.array(out, pa.binary())


def encode(text: Column | str, spark: SparkSession, path: str) -> Column:
    """Token ids (array<int>) of a text column; a null or empty text gives an empty array.

    ``path`` is a file of base64 tokens and ranks that the Spark driver can read. Special strings
    in a text are ordinary text.
    """
    content = rank_file(spark, path)

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        return encode_array(texts, vocabulary(content.value))

    return tokens(text)


def decode(ids: Column | str, spark: SparkSession, path: str) -> Column:
    """The bytes (binary) that token ids stand for; null ids give null, an unknown id is an error."""
    content = rank_file(spark, path)

    @F.arrow_udf("binary")
    def texts(ids: pa.Array) -> pa.Array:
        return decode_array(ids, vocabulary(content.value))

    return texts(ids)


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the bytes that the ids decode to.

    Columns that already have these names are replaced, all others and all rows stay. Rows leave
    in small batches, so that a task never holds the ids of thousands of long texts.
    """
    content = rank_file(docs.sparkSession, path)
    rest = docs.drop("token_ids", "decoded")
    schema = StructType([*rest.schema.fields, StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(content.value)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                ids = encode_array(part.column(text), known)
                yield pa.RecordBatch.from_arrays([*part.columns, ids, decode_array(ids, known)], schema.names)

    return rest.mapInArrow(coded, schema)
