"""Phrases of any length that recur in texts: set expressions, quotations and reprinted parts.

A recurring phrase is listed when no longer one takes its place: its occurrences don't all have the
same word before them, nor the same word behind them. The runs of words of all texts are counted by
fixed-size keys that are computed for any run in constant time, however long. Lengths are looked at in
bands, each twice as wide as the one before, and only where a run of the band's least length recurs, so
the number of passes grows with the logarithm of the longest phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyphrase.functions.words import segment_words, text_segments
from keyphrase.operators.ordering import rank_rows
from keyphrase.plans.common import materialise

# Four primes below 2^31 and a base for each: a run's key is its polynomial value under all of them.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
BASES = (911382323, 972663749, 1000003, 69069069)
PLACE_BITS = 25  # words of one text, at most
WORDS_AT_ONCE = 100_000  # a word takes some hundred bytes while its runs are keyed
RUN = "text_id bigint, start int, words int, key bigint, key2 bigint, before bigint, after bigint, is_first int"


@lru_cache(16)
def powers(base: int, prime: int, size: int) -> np.ndarray:
    """``base`` to the power of 0 up to ``size``, a power of two, modulo ``prime``."""
    found = np.ones(1, np.int64)
    while len(found) <= size:
        found = np.append(found, found * pow(base, len(found), prime) % prime)
    return found


class RunKeys:
    """Keys of all runs of a row of word values."""

    def __init__(self, values: np.ndarray):
        self.values = values
        size = 1 << len(values).bit_length()
        self.sums, self.inverse = [], []
        for base, prime in zip(BASES, PRIMES):
            terms = (values % prime) * powers(base, prime, size)[: len(values)] % prime
            self.sums.append(np.append(0, np.cumsum(terms)))
            self.inverse.append(powers(pow(base, -1, prime), prime, size))

    def of(self, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        parts = [
            (sums[starts + words] - sums[starts]) % prime * inverse[starts] % prime
            for sums, inverse, prime in zip(self.sums, self.inverse, PRIMES)
        ]
        return parts[0] << 31 | parts[1], parts[2] << 31 | parts[3]


def few_words(batch: pa.RecordBatch, most: int = WORDS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts that begin within ``most`` words each; no text is cut."""
    lengths = batch.column("word_values").value_lengths().to_numpy(zero_copy_only=False)
    part = (np.cumsum(lengths) - lengths) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def runs(texts: DataFrame, least: int, most: int) -> DataFrame:
    """One row per run of ``least`` to ``most`` words that begins at one of a text's ``starts`` (null: anywhere).

    ``before`` and ``after`` are the words next to the run in its segment, ``is_first`` is 1 for the first
    of the equal runs in a text.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(few_words, batches)):
            ids, values, sizes, starts = batch.columns
            lengths = values.value_lengths().to_numpy(zero_copy_only=False)
            offsets = np.cumsum(lengths) - lengths
            text = np.repeat(np.arange(len(lengths)), lengths)
            segment_sizes = sizes.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.repeat(np.cumsum(segment_sizes), segment_sizes)
            firsts = ends - np.repeat(segment_sizes, segment_sizes)
            keys = RunKeys(values.flatten().to_numpy(zero_copy_only=False))
            every = np.arange(len(text))
            if starts.null_count == 0:
                counts = starts.value_lengths().to_numpy(zero_copy_only=False)
                every = starts.flatten().to_numpy(zero_copy_only=False) + np.repeat(offsets, counts)
            ids = ids.to_numpy()
            for words in range(least, most + 1):
                every = every[every + words <= ends[every]]
                if not len(every):
                    break
                key, key2 = keys.of(every, words)
                order = np.lexsort((every, key2, key, text[every]))
                same = [np.diff(part[order]) == 0 for part in (text[every], key, key2)]
                is_first = np.ones(len(every), np.int32)
                is_first[order[1:]] = ~np.logical_and.reduce(same)
                behind = every + words
                before = pa.array(keys.values[np.maximum(every - 1, 0)], mask=every == firsts[every])
                after = pa.array(keys.values[np.minimum(behind, len(text) - 1)], mask=behind == ends[every])
                columns = [ids[text[every]], (every - offsets[text[every]]).astype(np.int32), np.full(len(every), words, np.int32), key, key2]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), before, after, pa.array(is_first)], names)

    names = [part.split()[0] for part in RUN.split(", ")]
    return texts.select("text_id", "word_values", "segment_sizes", "starts").mapInArrow(found, RUN)


def recurring_starts(texts: DataFrame, words: int) -> DataFrame:
    """The texts and ``starts`` where a run of this many words begins that occurs elsewhere too."""
    found = runs(texts, words, words).select("text_id", "start", "key")
    keys = found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    starts = found.join(keys, "key", "left_semi").groupBy("text_id").agg(F.collect_list("start").alias("starts"))
    return texts.drop("starts").join(starts, "text_id")


def recurring_runs(texts: DataFrame, least: int, most: int) -> DataFrame:
    """Listed runs of ``least`` to ``most`` words: their number, the texts that hold them, and one place."""
    place = F.shiftleft("text_id", PLACE_BITS) + F.col("start")
    ends = [f(c).alias(f"{name}_{c}") for c in ("before", "after") for name, f in (("n", F.count), ("min", F.min), ("max", F.max))]
    counted = runs(texts, least, most).groupBy("key", "key2", "words").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_first").alias("texts"), F.min(place).alias("place"), *ends
    )
    open_at = lambda side: f"(n_{side} < n or min_{side} <> max_{side})"
    return counted.filter(f"n > 1 and {open_at('before')} and {open_at('after')}").select("words", "n", "texts", "place")


def repeated_phrases(texts: DataFrame, least: int = 3, text: str = "text") -> DataFrame:
    """``phrase, words, n, texts``: phrases of ``least`` or more words that occur twice or more.

    Texts that are equal byte for byte count once, null texts not at all. A phrase lies within one segment
    of a text; ``n`` counts its places, overlapping ones too, and ``texts`` the texts that hold it.
    """
    different = rank_rows(texts.select(F.col(text).alias("text")).filter("text is not null").distinct(), [F.col("text")], "text_id")
    segments = F.transform(text_segments("text"), segment_words)
    stored = materialise(
        different.select("text_id", F.flatten(segments).alias("text_words"), F.transform(segments, F.size).alias("segment_sizes")), "texts_in_words"
    )
    left = stored.select(
        "text_id", F.transform("text_words", lambda w: F.xxhash64(w)).alias("word_values"), "segment_sizes", F.lit(None).cast("array<int>").alias("starts")
    )
    found, words = [], least
    while True:
        left = materialise(recurring_starts(left, words), "recurring_starts")
        found.append(materialise(recurring_runs(left, words, 2 * words - 1), "recurring_runs"))
        words *= 2
        if left.isEmpty():
            break
    listed = reduce(DataFrame.unionByName, found)
    listed = listed.withColumns({"text_id": F.shiftright("place", PLACE_BITS), "start": F.col("place").bitwiseAND((1 << PLACE_BITS) - 1).cast("int")})
    phrase = F.array_join(F.slice("text_words", F.col("start") + 1, F.col("words")), " ")
    return listed.join(stored, "text_id").select(phrase.alias("phrase"), "words", "n", "texts")
