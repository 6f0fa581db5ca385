"""Keyed tables kept up to date by a streaming aggregation.

A stateful aggregation in ``update`` mode emits, per micro-batch, the new value of every key
that changed. ``foreachBatch`` writes those rows to ``{table}/batch_id=N``; a replayed batch
after a restart overwrites its own folder, so the sink is idempotent and the streaming
checkpoint gives exactly-once results. The current table is the row of each key from its
latest batch; tables of changes add the rows of each key up instead.

After a while the batches so far are merged into ``{table}_merged/upto=N``, which is complete once it
has its commit marker. Reads start from the latest complete one and skip the batches it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyphrase.sources import stages

MERGE_AFTER = 20
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) instead of the JVM heap.

    De-duplication state holds one key per delivered line, far more than fits in memory at
    scale. Set before a query first starts; a checkpoint keeps the provider it began with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def batch_writer(table_path: str, after: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function appending each batch's updated rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        if after is not None:
            after(batch, batch_id)

    return write


def _numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    return sorted(int(d.split("=")[1]) for d in stages.list_dirs(spark, path) if d.startswith(f"{name}="))


def _batches(spark: SparkSession, table_path: str) -> tuple[DataFrame, int]:
    """Rows with their ``batch_id`` since the last merge, the merged ones included, and the number of batches."""
    merged = [n for n in _numbers(spark, f"{table_path}_merged", "upto") if stages.is_complete(spark, f"{table_path}_merged/upto={n}")]
    last = merged[-1] if merged else -1
    new = [n for n in _numbers(spark, table_path, "batch_id") if n > last]
    if not merged and not new:
        raise FileNotFoundError(f"no streaming table at {table_path}")
    parts = [spark.read.parquet(f"{table_path}_merged/upto={last}").withColumn("batch_id", F.lit(last))] if merged else []
    if new:
        parts.append(spark.read.option("basePath", table_path).parquet(*(f"{table_path}/batch_id={n}" for n in new)))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), max([last, *new]) if len(new) > MERGE_AFTER else -1


def _merged(spark: SparkSession, table_path: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    rows, upto = _batches(spark, table_path)
    current = merge(rows)
    return stages.save_and_load(current, f"{table_path}_merged/upto={upto}") if upto >= 0 else current


def current_rows(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key written by ``batch_writer``."""

    def latest(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*keys, "batch_id")]
        found = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return found.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    return _merged(spark, table_path, latest)


def summed_rows(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The sum over all batches of every key's other columns, for tables of changes."""

    def sums(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*keys, "batch_id")]
        return rows.groupBy(*keys).agg(*(F.sum(c).cast("bigint").alias(c) for c in values))

    return _merged(spark, table_path, sums)


def run_to_end(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop (a restart resumes from ``checkpoint``)."""
    query: StreamingQuery = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
