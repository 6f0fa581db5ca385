"""Words of texts as arrays of numbers, for operators that work on them in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 4_000_000


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


class Numbers(dict):
    """Gives each new word the next number when it is looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Words:
    """Numbers words as a task meets them, with hash and class in arrays; emptied when full."""

    def __init__(self, word_class: Callable[[bytes], int] = lambda word: 0, most: int = 600_000):
        self.word_class, self.most = word_class, most
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbers()
        self.classes = np.empty(0, np.uint8)
        self.hashes = np.empty(0, np.int64)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts in a row, and the number of words of each text."""
        found = [t.lower().split() for t in texts]
        if len(self.numbers) > self.most:
            self.clear()
        sizes = np.array([len(f) for f in found], np.int64)
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(found)), np.int64, int(sizes.sum()))
        if fresh := len(self.numbers) - len(self.hashes):
            new = list(islice(reversed(self.numbers), fresh))[::-1]
            self.classes = np.append(self.classes, np.array([self.word_class(w) for w in new], np.uint8))
            self.hashes = np.append(self.hashes, np.array([word_hash(w) for w in new], np.int64))
        return numbers, sizes


def slices(batches: Iterator[pa.Array]) -> Iterator[list[bytes]]:
    """UTF-8 texts in lists of limited size; null is empty."""
    held, size = [], 0
    for texts in batches:
        for text in texts:
            held.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
            size += len(held[-1])
            if size >= SLICE_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held
