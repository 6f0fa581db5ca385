"""Incremental maintenance of a saved phrase_counts table.

The table lives in numbered versions ``{table}/v=000001``, each holding ``counts`` and
``ledger`` (the file versions whose lines it includes). A merge reads the latest complete
version, adds the lines of file versions not in its ledger, and commits the next version;
the table's current state is always its highest complete version. A file version is one
(source, shard, written_at), so a re-sent file is a separate delivery that counts, while
rerunning a merge with the same files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyphrase.operators.counts import DEFAULT_FOREGROUND, drop_stop_phrases, phrase_counts
from keyphrase.plans.common import parsed_rows
from keyphrase.session import new_scratch_dir
from keyphrase.sources import stages

FILE_VERSION = ["source", "shard", "written_at"]


def _versions(spark: SparkSession, table: str) -> list[int]:
    done = []
    for name in stages.list_dirs(spark, table):
        if name.startswith("v=") and stages.is_complete(spark, f"{table}/{name}/counts") and stages.is_complete(
            spark, f"{table}/{name}/ledger"
        ):
            done.append(int(name[2:]))
    return sorted(done)


def current_version(spark: SparkSession, table: str) -> int | None:
    versions = _versions(spark, table)
    return versions[-1] if versions else None


def load_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current phrase_counts of a maintained table."""
    v = current_version(spark, table)
    if v is None:
        raise FileNotFoundError(f"no committed version of {table}")
    return stages.load(spark, f"{table}/v={v:06d}/counts", "phrase_counts")


def _commit(spark: SparkSession, table: str, version: int, counts: DataFrame, ledger: DataFrame) -> None:
    base = f"{table}/v={version:06d}"
    stages.save(ledger, f"{base}/ledger")
    stages.save(counts, f"{base}/counts")


def create_counts_table(rows: DataFrame, table: str, foreground: str = DEFAULT_FOREGROUND) -> None:
    """Save phrase_counts of ``rows`` (parsed rows with file-version columns) as version 1."""
    spark = rows.sparkSession
    counts = phrase_counts(drop_stop_phrases(rows), foreground)
    _commit(spark, table, 1, counts, rows.select(*FILE_VERSION).distinct())


def merge_counts(rows: DataFrame, table: str, foreground: str = DEFAULT_FOREGROUND) -> int:
    """Merge the rows of file versions the table has not seen; returns the current version."""
    spark = rows.sparkSession
    v = current_version(spark, table)
    if v is None:
        create_counts_table(rows, table, foreground)
        return 1
    base = f"{table}/v={v:06d}"
    ledger = spark.read.parquet(f"{base}/ledger")
    fresh = rows.join(ledger, FILE_VERSION, "left_anti")
    new_versions = fresh.select(*FILE_VERSION).distinct()
    if new_versions.limit(1).count() == 0:
        return v
    delta = phrase_counts(drop_stop_phrases(fresh), foreground)
    old = stages.load(spark, f"{base}/counts", "phrase_counts")
    merged = old.alias("o").join(delta.alias("d"), "phrase", "full_outer").select(
        "phrase",
        F.coalesce("o.is_bigram", "d.is_bigram").alias("is_bigram"),
        (F.coalesce("o.bg_count", F.lit(0)) + F.coalesce("d.bg_count", F.lit(0))).alias("bg_count"),
        (F.coalesce("o.fg_count", F.lit(0)) + F.coalesce("d.fg_count", F.lit(0))).alias("fg_count"),
    )
    _commit(spark, table, v + 1, merged, ledger.unionByName(new_versions))
    return v + 1


def upsert_phrase_counts(spark: SparkSession, tables_dir: str, cutoff: str = "2024-02-15 00:00:00", table: str | None = None) -> DataFrame:
    """Save phrase_counts of the lines written before ``cutoff`` (UTC), then merge the later ones.

    The merged table equals a full recount; merging the same files again changes nothing.
    """
    table = table or new_scratch_dir(spark, "phrase_counts_table")
    rows = parsed_rows(spark, tables_dir)
    before = F.col("written_at") < F.to_timestamp(F.lit(cutoff))
    if current_version(spark, table) is None:
        create_counts_table(rows.filter(before), table)
    merge_counts(rows.filter(~before), table)
    return load_counts(spark, table)
