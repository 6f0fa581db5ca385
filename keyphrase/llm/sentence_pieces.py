"""SentencePiece BPE encoding and decoding of text columns.

Each space becomes a marker, and one marker is put before the text. No piece of these vocabularies
holds a marker behind another character, so merges never cross from one marked word into the next.
A text is therefore a row of places in a table of distinct marked words: each word is segmented once,
when it enters the table, and the ids of a text are joined back from the table by position. Every
Python worker keeps its own table and empties it when it is full.
"""

from __future__ import annotations

import codecs
import heapq
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from keyphrase.llm.batches import add_columns, text_bytes

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
TABLE_CHARS = 4_000_000
SHORT = 64
# Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
# What an unknown piece decodes to.
UNKNOWN_TEXT = " ⁇ "


def replace_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", replace_each_byte)


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (message[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if message[at - 1] < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield number, message[at : at + size]
        at += size


class PieceModel:
    """A vocabulary of pieces and the table of marked words segmented so far."""

    def __init__(self, content: bytes):
        pieces, settings = [], {}
        for number, value in fields(content):
            if number == 1:
                piece = dict(fields(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 3:
                settings = dict(fields(value))
        if settings.get(2) or settings.get(4, 1) or not settings.get(3, 1) or not settings.get(5, 1):
            raise ValueError("the model changes texts before it splits them")
        kinds = np.array([kind for _, _, kind in pieces])
        if np.isin(kinds, [USER_DEFINED, UNUSED]).any() or np.count_nonzero(kinds == BYTE) != 256:
            raise ValueError("the model has pieces of its users or lacks pieces for single bytes")
        if any(MARKER in text.lstrip(MARKER) for text, _, kind in pieces if kind == NORMAL):
            raise ValueError("a piece of the model crosses from one word into the next")
        self.ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == NORMAL}
        order = {score: i for i, score in enumerate(sorted({score for _, score, _ in pieces}, reverse=True))}
        self.ranks = {text: order[pieces[i][1]] for text, i in self.ids.items()}
        self.byte_ids = np.flatnonzero(kinds == BYTE).tolist()
        self.is_control = kinds == CONTROL
        self.is_marked = np.array([kind == NORMAL and text.startswith(MARKER) for text, _, kind in pieces])
        decoded = [text.replace(MARKER, " ").encode() for text, _, _ in pieces]
        for i in np.flatnonzero(kinds == UNKNOWN):
            decoded[i] = UNKNOWN_TEXT.encode()
        for value, i in enumerate(self.byte_ids):
            decoded[i] = bytes([value])
        self.sizes = np.array([len(d) for d in decoded])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(decoded), np.uint8)
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.chars = 0
        self.word_ids = np.empty(0, np.int32)
        self.word_ends = np.zeros(1, np.int64)

    def segment(self, word: str) -> list[int]:
        """Piece ids of one marked word: join the best neighbours, leftmost first, until none join."""
        found = []
        for part in self.join_short(word) if len(word) <= SHORT else self.join_long(word):
            piece = self.ids.get(part)
            found += [self.byte_ids[b] for b in part.encode()] if piece is None else [piece]
        return found

    def join_short(self, word: str) -> list[str]:
        """Look through all neighbours before every join."""
        parts, rank, none = list(word), self.ranks.get, len(self.sizes)
        ranks = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], none)
        return parts

    def join_long(self, word: str) -> Iterator[str]:
        """Keep the neighbours that can join in a heap."""
        parts, size = list(word), len(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = self.ranks
        waiting = [(ranks[pair], i, pair) for i, pair in enumerate(map("".join, zip(parts, parts[1:]))) if pair in ranks]
        heapq.heapify(waiting)
        while waiting:
            _, i, joined = heapq.heappop(waiting)
            gone = after[i]
            if not parts[i] or gone == size or parts[i] + parts[gone] != joined:
                continue
            parts[i], parts[gone] = joined, ""
            after[i] = after[gone]
            if after[i] < size:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < size:
                    pair = parts[left] + parts[after[left]]
                    if pair in ranks:
                        heapq.heappush(waiting, (ranks[pair], left, pair))
        return filter(None, parts)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        marked = [MARKED_WORD.findall(MARKER + t.replace(" ", MARKER)) if t else [] for t in texts]
        if self.chars > TABLE_CHARS:
            self.clear()
        new = list(set(chain.from_iterable(marked)).difference(self.places))
        if new:
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.chars += sum(map(len, new))
            found = [self.segment(word) for word in new]
            self.word_ids = np.append(self.word_ids, np.array(list(chain.from_iterable(found)), np.int32))
            self.word_ends = np.append(self.word_ends, self.word_ends[-1] + np.cumsum([len(f) for f in found]))
        counts = [len(m) for m in marked]
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(marked)), np.int64, sum(counts))
        begins, sizes = self.word_ends[at], self.word_ends[at + 1] - self.word_ends[at]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.word_ids[np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.append(0, np.cumsum(counts))]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of rows of ids; ``ends`` says where each row begins and ends."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.sizes)):
            raise ValueError("a piece id is not in the model")
        shown = ~self.is_control[ids]
        ends = np.append(0, np.cumsum(shown))[ends]
        ids = ids[shown]
        sizes = self.sizes[ids]
        places = np.append(0, np.cumsum(sizes))
        data = self.bytes[np.repeat(self.begins[ids] - places[:-1], sizes) + np.arange(places[-1])].tobytes()
        begins, stops = places[ends[:-1]], places[ends[1:]]
        filled = np.flatnonzero(ends[:-1] < ends[1:])
        begins[filled] += self.is_marked[ids[ends[filled]]]
        return [data[a:b].decode("utf-8", "replace_each_byte") for a, b in zip(begins.tolist(), stops.tolist())]


@lru_cache(2)
def piece_model(content: bytes) -> PieceModel:
    return PieceModel(content)


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``piece_ids``, without begin or end ids; a null or empty text gives an empty array.

    ``path`` is a BPE model file (half a megabyte) that the Spark driver can read. A column named
    ``piece_ids`` is replaced, others and all rows stay.
    """
    with open(path, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batch: pa.RecordBatch) -> list[pa.Array]:
        ids, ends = piece_model(content.value).encode([t.decode() for t in text_bytes(batch.column(text))])
        return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))]

    return add_columns(docs, text, StructType([StructField("piece_ids", ArrayType(IntegerType()))]), encoded)


def decode_documents(docs: DataFrame, path: str, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text that ids stand for; null ids give an empty text, an unknown id is an error.

    A marker that stood in the text itself comes back as a space. Ids of begin and end are left out.
    A column named ``decoded`` is replaced, others and all rows stay.
    """
    with open(path, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def decoded(batch: pa.RecordBatch) -> list[pa.Array]:
        lists = batch.column(ids)
        ends = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        return [pa.array(piece_model(content.value).decode(flat, ends))]

    return add_columns(docs, ids, StructType([StructField("decoded", StringType())]), decoded)
