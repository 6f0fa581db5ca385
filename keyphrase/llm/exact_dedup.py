"""Find texts that are equal but for white space.

Comparing all texts would shuffle all texts. Instead, every task sorts the fingerprints of its
rows and sends them, Golomb-coded, to the owners of the fingerprint ranges. An owner answers with a
bitmap of its range in which a bit is set where a fingerprint came up more than once. Rows whose
bit is clear have no equal; the texts of the others are shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyphrase.llm.storage import saved

BLANKS = r"[\x20\x09-\x0D]+"
PRINT_BITS = 48  # of the 64 bits of a fingerprint that are exchanged
MOST_BITMAP_BITS = 27  # the bitmaps of all owners together take at most 16 MB
SENT_AT_ONCE = 1_000_000
OWNED_PRINTS = 500_000


def golomb_encode(values: np.ndarray, low_bits: int) -> tuple[bytes, bytes]:
    """Code sorted integers as gaps: quotients in unary, then the ``low_bits`` of each remainder."""
    gaps = np.diff(values, prepend=0)
    ends = np.cumsum((gaps >> low_bits) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    low = (gaps[:, None] >> np.arange(low_bits)) & 1
    return np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def golomb_decode(unary: bytes, low: bytes, n: int, low_bits: int) -> np.ndarray:
    """The integers that :func:`golomb_encode` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    high = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(low, np.uint8), count=n * low_bits).reshape(n, low_bits)
    return np.cumsum((high << low_bits) + bits.astype(np.int64) @ (1 << np.arange(low_bits, dtype=np.int64)))


def duplicate_bitmap(prints: DataFrame) -> tuple[bytes, int]:
    """A bitmap over the leading bits of all fingerprints, set where one occurs more than once.

    ``prints`` has one bigint column. Returns the bitmap and how many leading bits index it. The
    bitmap has about 16 bits a row up to its greatest size; beyond that more rows share a bit and
    are compared needlessly, which changes no result.
    """
    rows = max(2, prints.count())
    index_bits = min(MOST_BITMAP_BITS, (rows - 1).bit_length() + 4)
    owner_bits = min(index_bits - 3, max(4, (rows // OWNED_PRINTS).bit_length()))
    range_bits = PRINT_BITS - owner_bits

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def coded(parts: list[np.ndarray]) -> pa.RecordBatch:
            values = (np.concatenate(parts).view(np.uint64) >> np.uint64(64 - PRINT_BITS)).astype(np.int64)
            values, counts = np.unique(values, return_counts=True)
            out = []
            for twice, own in ((False, values), (True, values[counts > 1])):
                cuts = np.searchsorted(own, np.arange((1 << owner_bits) + 1) << range_bits)
                for owner in np.flatnonzero(np.diff(cuts)).tolist():
                    part = own[cuts[owner] : cuts[owner + 1]] - (owner << range_bits)
                    low_bits = max(1, range_bits - len(part).bit_length())
                    out.append((owner, twice, len(part), low_bits, *golomb_encode(part, low_bits)))
            names = ["owner", "twice", "n", "low_bits", "unary", "low"]
            types = [pa.int32(), pa.bool_(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy(zero_copy_only=False))
                size += batch.num_rows
            if size >= SENT_AT_ONCE:
                yield coded(held)
                held, size = [], 0
        if held:
            yield coded(held)

    def answer(lists: pa.Table) -> pa.Table:
        seen, twice = [], []
        for row in lists.to_pylist():
            part = golomb_decode(row["unary"], row["low"], row["n"], row["low_bits"])
            (twice if row["twice"] else seen).append(part)
        values, counts = np.unique(np.concatenate(seen), return_counts=True)
        found = np.concatenate([values[counts > 1], *twice])
        bits = np.zeros(1 << (index_bits - owner_bits), np.uint8)
        bits[found >> (PRINT_BITS - index_bits)] = 1
        return pa.table({"owner": lists["owner"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    sent = prints.mapInArrow(send, "owner int, twice boolean, n int, low_bits int, unary binary, low binary")
    answers = sent.groupBy("owner").applyInArrow(answer, "owner int, bits binary").collect()
    size = 1 << (index_bits - owner_bits - 3)
    bitmap = bytearray(size << owner_bits)
    for row in answers:
        bitmap[row["owner"] * size : (row["owner"] + 1) * size] = row["bits"]
    return bytes(bitmap), index_bits


def in_bitmap(fingerprint: Column, bitmap: bytes, index_bits: int, df: DataFrame) -> Column:
    """Whether the bit of a fingerprint is set."""
    shared = df.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def marked(prints: pa.Array) -> pa.Array:
        at = (prints.to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - index_bits)).astype(np.int64)
        bits = np.frombuffer(shared.value, np.uint8)
        return pa.array((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool))

    return marked(fingerprint)


def squeezed(text: Column | str) -> Column:
    """The text without ASCII white space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "")


def equal_texts(docs: DataFrame, bitmap: tuple[bytes, int], text: str, key: str) -> DataFrame:
    """One row per text that several rows share: its SHA-256, the row that stays and the number of rows.

    Grouping by the text itself compares bytes. Each task first merges its own copies, so a text
    that fills a third of the table crosses the network once per task.
    """
    rows = docs.select(F.col(key).alias("key"), F.length(F.coalesce(text, F.lit(""))).alias("size"), squeezed(text).alias("body"))
    suspects = rows.where(in_bitmap(F.xxhash64("body"), *bitmap, docs))
    best = F.min(F.struct((-F.col("size")).alias("size"), "key"))["key"]
    groups = suspects.groupBy("body").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    return groups.where("group_size > 1").select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")


def exact_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row the copy that stays: key, keep_id, group_size, kept and text_sha256.

    Texts are equal when nothing but ASCII white space differs; null counts as empty. Of equal
    texts the one with most characters stays, then the least key. The SHA-256 is of the text
    without white space. Rows that repeat a key with an equal text all count and are all kept.
    """
    body = squeezed(text)
    slim = saved(docs.select(key, F.xxhash64(body).alias("print"), F.sha2(body, 256).alias("text_sha256")), "exact-dedup")
    groups = equal_texts(docs, duplicate_bitmap(slim.select("print")), text, key)
    keep = F.when(F.col("group_size").isNull(), F.col(key)).otherwise(F.col("keep_id"))
    return slim.drop("print").join(groups, "text_sha256", "left").select(
        key,
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col(key)).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without copies, all columns unchanged; see :func:`exact_groups` for the rule.

    Rows without an equal are passed on where they are; only suspects are shuffled. Rows that
    repeat both key and text are copies too: one stays.
    """
    fingerprint = F.xxhash64(squeezed(text))
    bitmap = duplicate_bitmap(saved(docs.select(fingerprint.alias("print")), "exact-dedup"))
    groups = saved(equal_texts(docs, bitmap, text, key), "exact-dedup")
    body = F.sha2(squeezed(text), 256)
    marked = docs.withColumn("_suspect", in_bitmap(fingerprint, *bitmap, docs))
    suspects = marked.where("_suspect").withColumn("_sha", body).drop("_suspect")
    shared = groups.select(F.col("text_sha256").alias("_sha"), F.col("keep_id").alias("_keep"))
    alone = suspects.join(shared.select("_sha"), "_sha", "left_anti")
    best = suspects.join(
        shared.withColumnRenamed("_sha", "_shared"), (F.col("_sha") == F.col("_shared")) & F.col(key).eqNullSafe(F.col("_keep"))
    ).dropDuplicates(["_sha"])
    columns = docs.columns
    return marked.where("not _suspect").select(columns).unionByName(alone.select(columns)).unionByName(best.select(columns))
