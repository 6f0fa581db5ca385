"""Words of phrases and of free text.

A phrase is split at single spaces (U+0020) into pieces; a leading, trailing or doubled space
leaves an empty piece. ``x`` and ``y`` are the first two pieces of a bigram.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 15 default stop words, matched whole-word and case-sensitively.
DEFAULT_STOP_WORDS = ("i", "the", "to", "and", "a", "an", "of", "it", "you", "that", "in", "my", "is", "was", "for")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pieces(phrase: Column | str) -> Column:
    """The phrase split at every single space, empty pieces kept."""
    return F.split(_col(phrase), " ", -1)


def is_bigram(phrase: Column | str) -> Column:
    """A phrase is a bigram when it contains a space, whatever file it came from."""
    return _col(phrase).contains(" ")


def first_word(phrase: Column | str) -> Column:
    """``x``: the text before the first space."""
    return F.get(pieces(phrase), 0)


def second_word(phrase: Column | str) -> Column:
    """``y``: the text after the first space, up to the next space or the end."""
    return F.get(pieces(phrase), 1)


def has_stop_word(phrase: Column | str, stop_words: Iterable[str | None] = DEFAULT_STOP_WORDS) -> Column:
    """True when any piece of the phrase equals a stop word exactly.

    NULL terms match nothing; an empty term matches the empty piece of a leading, trailing or
    doubled space. The list becomes a literal hash set, so the test costs one probe per piece.
    """
    terms = sorted({t for t in stop_words if t is not None})
    if not terms:
        return F.lit(False)
    return F.exists(pieces(phrase), lambda piece: piece.isin(terms))


# Characters that end a text segment: anything that is neither a letter nor the space U+0020.
SEGMENT_BREAK = r"[^\p{L} ]+"
# A word is a maximal run of letters (Unicode category L).
WORD = r"\p{L}+"


def text_segments(text: Column | str) -> Column:
    """Lower-cased text cut into segments at every non-letter, non-space character.

    Lower-casing uses the JVM's full Unicode case mapping; no normalisation is done, so a
    combining accent ends a segment.
    """
    return F.split(F.lower(_col(text)), SEGMENT_BREAK, -1)


def segment_words(segment: Column) -> Column:
    """The words of one segment, in order.

    A segment holds only letters and spaces, so its maximal letter runs are exactly the
    non-empty pieces between spaces; a literal split is cheaper than a regex match.
    """
    return F.array_remove(F.split(segment, " ", -1), "")


def adjacent_pairs(words: Column) -> Column:
    """Each pair of neighbouring words, joined by one space."""
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.concat(a, F.lit(" "), b)
    )


def text_ngrams(text: Column | str) -> Column:
    """Every word occurrence and every adjacent word pair of a text, as one array."""
    words_per_segment = F.transform(text_segments(text), segment_words)
    unigrams = F.flatten(words_per_segment)
    bigrams = F.flatten(F.transform(words_per_segment, adjacent_pairs))
    return F.concat(unigrams, bigrams)


def text_bigrams(text: Column | str) -> Column:
    """Every adjacent word pair of a text."""
    return F.flatten(F.transform(F.transform(text_segments(text), segment_words), adjacent_pairs))
