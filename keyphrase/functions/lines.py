"""Fields of tab-separated lines and strict unsigned 64-bit count text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^63 - 1, the largest value of a 64-bit count, as text of 19 digits.
MAX_COUNT_TEXT = "9223372036854775807"


def tab_fields(line: Column | str) -> Column:
    """All tab-separated fields of a line, trailing empty fields kept."""
    return F.split(F.col(line) if isinstance(line, str) else line, "\t", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based), NULL when the line has fewer fields."""
    return F.get(fields, index)


def is_count_text(text: Column) -> Column:
    """True when ``text`` is 1 to 19 ASCII digits with a value of at most 2^63 - 1.

    Signs, spaces, decimal points, separators and non-ASCII digits are all rejected; NULL is
    not a count. Nineteen-digit values are compared as text against the 64-bit maximum.
    """
    digits = text.rlike(r"\A[0-9]{1,19}\z")
    in_range = (F.length(text) < 19) | (text <= F.lit(MAX_COUNT_TEXT))
    return F.coalesce(digits & in_range, F.lit(False))


def count_value(text: Column) -> Column:
    """The 64-bit value of a count field, NULL unless ``is_count_text`` holds."""
    return F.when(is_count_text(text), text.try_cast("bigint"))
