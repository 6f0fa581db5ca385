"""Rearrange documents so that a model learns to fill in their middle.

A text is cut between words into prefix, middle and suffix. Marks are put before the three parts and
the parts change places inside one bytearray: two neighbouring blocks are exchanged by reversing each
of them and then both together. The same exchange turned round restores the text exactly.

Forms of the result:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: the text as it was; always so for empty texts and for those that hold a mark themselves
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyphrase.llm.batches import add_columns, text_bytes

PREFIX, MIDDLE, SUFFIX = MARKS = b"<P>", b"<M>", b"<S>"
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
ADDED = StructType([
    StructField("n_units", LongType()),
    StructField("form", StringType()),
    StructField("prefix_chars", LongType()),
    StructField("middle_chars", LongType()),
    StructField("rearranged", StringType()),
])


def unit_ends(text: bytes) -> np.ndarray:
    """Where the units of a text end: words with the white space before them, then white space left over."""
    space = IS_SPACE[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(np.append(~space[:-1] & space[1:], True)) + 1 if text else np.empty(0, np.int64)


def exchange(data: bytearray, begin: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``begin:middle`` and ``middle:end`` by three reversals."""
    for a, b in ((begin, middle), (middle, end), (begin, end)):
        data[a:b] = data[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """Mark and rearrange a text whose middle is ``first:second``."""
    data = bytearray(text)
    data[second:second] = SUFFIX
    data[first:first] = MIDDLE
    data[:0] = PREFIX
    middle_at, suffix_at = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(data, middle_at if form == "psm" else 0, suffix_at, len(data))
    return bytes(data)


def restore(rearranged: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given."""
    if form == "plain":
        return rearranged
    data, end = bytearray(rearranged), len(rearranged)
    moved_at = data.index(SUFFIX)
    back_at = data.index(MIDDLE if form == "psm" else PREFIX)
    middle_at = moved_at if form == "psm" else data.index(MIDDLE) - back_at
    suffix_at = end - (back_at - moved_at)
    exchange(data, moved_at, back_at, end)
    for at, mark in ((suffix_at, SUFFIX), (middle_at, MIDDLE), (0, PREFIX)):
        del data[at : at + len(mark)]
    return bytes(data)


def draws(seed: int, key: str) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document's key alone."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def char_count(text: bytes) -> int:
    """Code points of UTF-8 bytes: all bytes that don't continue a character."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50, suffix_first_percent: int = 80
) -> DataFrame:
    """Rearrange about ``percent`` of all texts, ``suffix_first_percent`` of them with the suffix first.

    Adds ``n_units`` (units of the text), ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain)
    and ``rearranged``; columns of these names are replaced, others and all rows stay. Cuts and form
    follow from the seed and the key, so that copies of a row are treated alike and a rerun gives the same.
    A null text is empty, a null key an empty key.
    """

    def rearranged(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for name, data in zip(batch.column(key).cast(pa.string()).to_pylist(), text_bytes(batch.column(text))):
            ends = np.append(0, unit_ends(data))
            one, two, chance, order = draws(seed, name or "")
            if not data or chance % 100 >= percent or any(mark in data for mark in MARKS):
                rows.append((len(ends) - 1, "plain", None, None, data))
                continue
            first, second = sorted((int(ends[one % len(ends)]), int(ends[two % len(ends)])))
            form = "spm" if order % 100 < suffix_first_percent else "psm"
            rows.append((len(ends) - 1, form, char_count(data[:first]), char_count(data[first:second]), rearrange(data, first, second, form)))
        return [pa.array(column) for column in zip(*rows)]

    return add_columns(docs, text, ADDED, rearranged)


def restore_documents(docs: DataFrame, rearranged: str = "rearranged", form: str = "form") -> DataFrame:
    """Add ``restored``: the text rebuilt from a rearranged one and its form alone.

    A null rearranged text gives an empty one, a null form is plain. A column named ``restored`` is
    replaced, others and all rows stay.
    """

    def restored(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = zip(text_bytes(batch.column(rearranged)), batch.column(form).to_pylist())
        return [pa.array([restore(data, how or "plain") for data, how in rows], pa.binary())]

    return add_columns(docs, rearranged, StructType([StructField("restored", StringType())]), restored)
