"""Exports by users whose rights were revoked.

Micro-batches store the entries of the audit log that matter, each once.  What a user was allowed
at the time of an export is looked up among all stored entries, so entries may arrive in any order
and at any delay, and a restart remembers everything.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.codecs import is_utf8
from skein.operators.common import materialize
from skein.operators.offsets import OFFSET_BLOCK_BITS
from skein.streaming.once import unseen
from skein.streaming.runner import run_foreach_batch

# Microseconds per block (2^32, about 72 minutes) when a user's entries are scanned in order.
TIME_BLOCK_BITS = 32
RIGHTS = ("grant", "revoke")
_ENTRY = r"\Auser=([^ ]+) action=([^ ]+)(?: |\z)"


def audit_entry(value: Column | str) -> tuple[Column, Column]:
    """User and action (A-Z in lower case) of an audit record's value; empty where it is none."""
    value = F.col(value) if isinstance(value, str) else value
    text = F.when(is_utf8(value), value.cast("string"))
    action = F.translate(F.regexp_extract(text, _ENTRY, 2), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract(text, _ENTRY, 1), action


def run_access_watch(spark: SparkSession, records: DataFrame, job_dir: str, trigger: dict | None = None,
                     wait: bool = True):
    """Store grants, revokes and exports of an audit record stream; returns the streaming query."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        user, action = audit_entry("value")
        entries = (batch.select("partition", "offset", "timestamp", user.alias("user"), action.alias("action"))
                   .filter(F.col("action").isin(*RIGHTS, "export")))
        with unseen(entries, f"{job_dir}/seen", batch_id, ["partition", "offset"],
                    F.shiftright("offset", OFFSET_BLOCK_BITS)) as fresh:
            fresh.write.mode("overwrite").parquet(f"{job_dir}/entries/batch_id={batch_id}")

    return run_foreach_batch(records, per_batch, f"{job_dir}/checkpoint", "access_watch", trigger, wait)


def read_exports_after_revoke(spark: SparkSession, job_dir: str) -> DataFrame:
    """Every export for which the user's latest earlier grant or revoke is a revoke.

    Entries are ordered by time, partition and offset.  They are scanned in blocks of time, and
    the last change of each block is carried on, so no task orders all entries of a busy user.
    """
    order = ["timestamp", "partition", "offset"]
    change = F.when(F.col("action").isin(*RIGHTS), F.struct(*order, "action"))
    block = F.shiftright(F.unix_micros("timestamp"), TIME_BLOCK_BITS)
    entries = materialize(spark.read.parquet(f"{job_dir}/entries")
                          .select("user", *order, "action", change.alias("change"), block.alias("block")))
    inside = Window.partitionBy("user", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("user").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (entries.groupBy("user", "block").agg(F.max("change").alias("last"))
               .select("user", "block", F.max("last").over(before).alias("carried")))
    return (entries.withColumn("recent", F.max("change").over(inside)).filter("action = 'export'")
            .join(carried, ["user", "block"]).withColumn("latest", F.coalesce("recent", "carried"))
            .filter("latest.action = 'revoke'")
            .select("partition", "offset", "user", F.col("timestamp").alias("exported_at"),
                    F.col("latest.timestamp").alias("revoked_at")))
