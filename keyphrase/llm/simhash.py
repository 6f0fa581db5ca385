"""Near-duplicates by SimHash: fingerprints that differ in few bits.

The comparison is exact. Distinct fingerprints are dealt to tiles by the population counts of
their four 16-bit parts. Each bit in which two fingerprints differ changes one of these counts by
one, so tiles whose counts differ by more than the radius hold no match and are never paired. Tile
pairs that remain are compared by exclusive-or and bit counts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyphrase.llm.components import connected_components
from keyphrase.llm.storage import saved

HASH_SEED = 42
TILE_PRINTS = 50_000
PAIRS_AT_ONCE = 4_000_000


def text_print(text: str, width: int) -> int:
    """SimHash of a text: a bit is set where over half of its shingles' hashes have it set."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.append(0, ends[:-1] + 1)[: len(words) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(begins), 50_000):
        part = zip(begins[i : i + 50_000], ends[i : i + 50_000])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in part], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(begins), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, width: int = 3) -> Column:
    """64-bit SimHash (bigint) over shingles of ``width`` words, repeats included.

    Words stand between ASCII white space; A to Z count as lower case. A shorter text is one
    shingle; a text without words, or null, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([text_print(t.as_py() or "", width) for t in texts], pa.int64())

    return prints(text)


def part_counts(prints: np.ndarray) -> np.ndarray:
    """Population counts of the four 16-bit parts of each fingerprint."""
    return np.bitwise_count(np.ascontiguousarray(prints).view(np.uint16).reshape(-1, 4)).astype(np.int64)


def tile_rows(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Send each fingerprint to its own tile and, as a guest, to one half of the tiles in reach."""
    steps = np.array([s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)])
    guest = np.any(steps != 0, axis=1)
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        counts = part_counts(prints)[:, None, :] + steps
        row, step = np.nonzero(((counts >= 0) & (counts <= 16)).all(axis=2))
        tile = counts[row, step] @ np.array([4913, 289, 17, 1])
        yield pa.RecordBatch.from_arrays([pa.array(tile), pa.array(guest[step]), pa.array(prints[row])], ["tile", "guest", "print"])


class Links:
    """Links found in one tile, reduced to those that join parts not yet joined."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    def joining(self, pairs: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        for a, b in pairs:
            x, y = self.root(a), self.root(b)
            if x != y:
                self.parent[max(x, y)] = min(x, y)
                yield a, b


def compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within sorted tiles: a tile's own fingerprints come first, then its guests."""
    tile, own, links = None, np.empty(0, np.uint64), Links()
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)])
        prints = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)
        cuts = np.append(np.flatnonzero(np.append(True, (np.diff(keys) != 0).any(axis=0))), len(prints))
        found: list[tuple[int, int]] = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if tile != (now := (keys[0, a], keys[1, a])):
                tile, own, links = now, np.empty(0, np.uint64), Links()
            part = prints[a:b]
            if not keys[2, a]:
                own = np.concatenate([own, part])
            rows = max(1, PAIRS_AT_ONCE // max(1, len(own)))
            for i in range(0, len(part) if len(own) else 0, rows):
                block = part[i : i + rows]
                x, y = np.nonzero(np.bitwise_count(block[:, None] ^ own) <= radius)
                pairs = zip(block[x].view(np.int64).tolist(), own[y].view(np.int64).tolist())
                found += links.joining(pairs)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])


def print_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``radius`` bits.

    A tile's links are thinned to those that connect something new, so their number grows with
    the fingerprints. A tile of more than ``TILE_PRINTS`` is split; guests then visit each part,
    and its own fingerprints visit the parts after theirs.
    """
    dealt = saved(prints.mapInArrow(lambda b: tile_rows(b, radius), "tile long, guest boolean, print long"), "simhash-tiles")
    sizes = dealt.where("not guest").groupBy("tile").agg(F.ceil(F.count("*") / TILE_PRINTS).cast("int").alias("parts"))
    rows = dealt.join(F.broadcast(sizes), "tile")  # at most 17 ** 4 tiles
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    visits = F.when(F.col("guest"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.sequence(own, F.col("parts") - 1))
    rows = rows.withColumn("own", own).withColumn("part", F.explode(visits))
    guest = (F.col("guest") | (F.col("part") != F.col("own"))).cast("int")
    placed = rows.select("tile", F.col("part").cast("long"), guest.alias("guest"), "print")
    sorted_rows = placed.repartition("tile", "part").sortWithinPartitions("tile", "part", "guest")
    return sorted_rows.mapInArrow(lambda b: compare(b, radius), "a long, b long")


def grouped_texts(docs: DataFrame, width: int, radius: int, text: str, key: str) -> DataFrame:
    """The rows of :func:`near_groups` with ``text_hash``, which tells the texts of a repeated key apart."""
    slim = saved(docs.select(key, fingerprint(text, width).alias("fingerprint"), F.xxhash64(text).alias("text_hash")), "simhash")
    firsts = saved(slim.groupBy("fingerprint").agg(F.min(key).alias("first")), "simhash")
    roots = connected_components(print_links(firsts.select("fingerprint"), radius))
    linked = firsts.join(roots, firsts["fingerprint"] == roots["node"], "left")
    linked = saved(linked.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "simhash")
    least = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = linked.join(least, "root").select("fingerprint", "component_id")
    return slim.join(named, "fingerprint").select(key, "fingerprint", "component_id", "text_hash")


def near_groups(docs: DataFrame, width: int = 3, radius: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row: key, fingerprint (bigint) and component_id, the least key it is linked to.

    Two texts are linked when their fingerprints differ in at most ``radius`` bits; links pass on.
    Texts with equal fingerprints, empty ones too, are linked. Rows are never dropped.
    """
    return grouped_texts(docs, width, radius, text, key).drop("text_hash")


def drop_near_copies(docs: DataFrame, width: int = 3, radius: int = 2, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with one of each group of near-duplicates, the one with the least key.

    All columns stay. Rows with the same key but other texts are judged one by one.
    """
    groups = grouped_texts(docs, width, radius, text, key)
    copies = groups.where(~F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("_copy"), "text_hash")
    return docs.join(copies, (F.col(key) == F.col("_copy")) & (F.xxhash64(docs[text]) == copies["text_hash"]), "left_anti")
