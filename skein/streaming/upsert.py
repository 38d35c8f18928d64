"""Streaming upsert of a record stream into a keyed table.

Each micro-batch is reduced to its winning record per (topic, key) -- the
greatest (timestamp, partition, offset), tombstones included -- and stored as
one change set (``changes/epoch=N``, rewritten on a re-run).  The keyed table
is the winner over the newest base version and all later change sets; keys whose
winner is a tombstone are deleted.  Because the winner rule does not depend on
arrival order, keeping tombstones makes a late, older record unable to resurrect
a deleted key, however late it comes.  The job merges the change sets into a new
base version every few micro-batches, so reads stay proportional to the table,
not its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.records import newest_per_key
from skein.streaming.runner import run_foreach_batch

COLUMNS = ["topic", "key", "value", "timestamp", "partition", "offset"]
# Micro-batches between two merges into the base table.
MERGE_EVERY = 20


def run_keyed_upsert(spark: SparkSession, records: DataFrame, job_dir: str,
                     trigger: dict | None = None, merge_every: int = MERGE_EVERY,
                     wait: bool = True):
    """Keep the keyed table in ``job_dir`` up to date with ``records``; returns the query."""
    def per_batch(batch: DataFrame, epoch: int) -> None:
        src = batch.select("topic", "partition", "offset", "key", "value", "timestamp")
        (newest_per_key(src).select(*COLUMNS)
         .write.mode("overwrite").parquet(f"{job_dir}/changes/epoch={epoch}"))
        if (epoch + 1) % merge_every == 0:
            compact(spark, job_dir)

    return run_foreach_batch(records, per_batch, f"{job_dir}/checkpoint", "keyed_upsert", trigger, wait)


def _latest_base(spark: SparkSession, job_dir: str) -> int | None:
    """The newest base version whose write has finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    base = path(f"{job_dir}/base")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    folders = [status.getPath() for status in fs.listStatus(base)]
    return max((int(f.getName().removeprefix("version=")) for f in folders
                if f.getName().startswith("version=") and fs.exists(path(f, "_SUCCESS"))), default=None)


def _winners(spark: SparkSession, job_dir: str) -> DataFrame:
    base_version = _latest_base(spark, job_dir)
    changes = spark.read.parquet(f"{job_dir}/changes")
    if base_version is None:
        parts = changes.select(*COLUMNS)
    else:
        parts = spark.read.parquet(f"{job_dir}/base/version={base_version}").select(*COLUMNS).unionByName(
            changes.filter(F.col("epoch") > base_version).select(*COLUMNS))
    return newest_per_key(parts).select(*COLUMNS)


def read_keyed_table(spark: SparkSession, job_dir: str) -> DataFrame:
    """The keyed table: one row per live (topic, key) with its newest value."""
    return _winners(spark, job_dir).filter(F.col("value").isNotNull())


def compact(spark: SparkSession, job_dir: str) -> int:
    """Merge all change sets into a new base version (tombstones kept); returns it.

    Readers use the older version until the new one is complete, and a complete version is
    never rewritten.
    """
    last = spark.read.parquet(f"{job_dir}/changes").agg(F.max("epoch")).first()[0]
    if _latest_base(spark, job_dir) != last:
        (_winners(spark, job_dir).write.mode("overwrite")
         .parquet(f"{job_dir}/base/version={last}"))
    return last
