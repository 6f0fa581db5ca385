"""Order statistics that a plain window cannot express.

``rank_rows`` numbers rows 1..N in a global order without pulling the table into one task:
a range-partitioned sort, a count per sorted partition (one small row each), and the running
offsets joined back. ``dominated_counts`` counts, per row, the rows of its group with a greater
key and a smaller value, over a grid of equal blocks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark import cloudpickle

# Ship this module's per-group code to the Python workers by value, so executors need only
# numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in ``order`` (a total order).

    The sorted table is checkpointed once (reliably, under the checkpoint root) so the
    partition-local positions stay fixed between the counting pass and the final pass.
    """
    sorted_df = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_pos"),
    )
    sorted_df = sorted_df.checkpoint(eager=True)
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    ranked = sorted_df.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")).drop("_part", "_pos", "_offset")


def _pairs_in_block(key: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def count(block: pd.DataFrame) -> pd.DataFrame:
        keys, values = block[key].to_numpy(), block["_b"].to_numpy()
        ahead = ((keys > keys[:, None]) & (values < values[:, None])).sum(axis=1)
        return pd.DataFrame({"_a": block["_a"], "n": ahead})

    return count


def dominated_counts(df: DataFrame, group: str, key: str, value: str, out: str, block_rows: int = 4_000) -> DataFrame:
    """Per row: rows of the same ``group`` with a byte-greater ``key`` and a smaller ``value``.

    Keys must be unique within a group; a row whose key or value is null counts 0 and is not counted.
    Rows are numbered by key and by value, both within the order of groups, and cut into blocks of
    ``block_rows`` numbers. Whole cells of the grid of blocks are added up by running sums; single
    rows are compared only with those in the same block, so no task depends on a group's size.
    """
    spark = df.sparkSession
    by_key = rank_rows(df, [F.col(group).asc(), F.col(key).asc()], "_a")
    # among equal values the greater key comes later, so that it is not counted
    placed = rank_rows(by_key, [F.col(group).asc(), F.col(value).asc_nulls_last(), F.col(key).asc()], "_b")
    placed = placed.withColumns({"_p": F.floor((F.col("_a") - 1) / block_rows), "_q": F.floor((F.col("_b") - 1) / block_rows)})
    blocks = -(-placed.count() // block_rows)

    numbers = F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))
    grid = spark.range(blocks).select(F.col("id").alias("_p"), F.explode(numbers).alias("_q"))
    cells = grid.join(placed.groupBy("_p", "_q").agg(F.count(F.lit(1)).alias("rows")), ["_p", "_q"], "left")
    smaller = Window.partitionBy("_p").orderBy("_q").rowsBetween(Window.unboundedPreceding, -1)
    greater = Window.partitionBy("_q").orderBy(F.col("_p").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("smaller", F.sum("rows").over(smaller)).withColumn("n", F.sum("smaller").over(greater))

    found = placed.join(cells.select("_p", "_q", "n"), ["_p", "_q"]).select("_a", "n")
    for block, compared in (("_p", "_a"), ("_q", "_p")):
        columns = dict.fromkeys((block, compared, "_a", "_b"))
        found = found.unionByName(placed.select(*columns).groupBy(block).applyInPandas(_pairs_in_block(compared), "_a bigint, n bigint"))
    sums = found.groupBy("_a").agg(F.sum("n").alias("n"))
    usable = F.col(key).isNotNull() & F.col(value).isNotNull()
    counted = F.when(usable, F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint")
    return placed.join(sums, "_a").select(*df.columns, counted.alias(out))
