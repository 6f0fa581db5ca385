"""Operators that add columns to documents in Python, a limited amount of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_SIZE = 1_000_000
BATCH_ROWS = 2_000


def text_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null is empty."""
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]


def small_batches(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of limited text (or list entries); a longer one is a batch of its own."""
    values = batch.column(column)
    sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    begin = held = 0
    for i, size in enumerate(sizes.fill_null(0).to_pylist()):
        if i > begin and (held + size > BATCH_SIZE or i - begin == BATCH_ROWS):
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += size
    if batch.num_rows > begin:
        yield batch.slice(begin)


def add_columns(docs: DataFrame, column: str, added: StructType, make: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Add the columns that ``make`` computes from every batch of rows, small by the size of ``column``.

    Columns that already have one of the added names are replaced; all others and all rows stay.
    """
    kept = [f for f in docs.schema.fields if f.name not in added.names]
    schema = StructType([*kept, *added.fields])
    types = to_arrow_schema(added).types

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, column):
                old = [part.column(f.name) for f in kept]
                new = [values.cast(kind) for values, kind in zip(make(part), types)]
                yield pa.RecordBatch.from_arrays([*old, *new], schema.names)

    return docs.mapInArrow(mapped, schema)
