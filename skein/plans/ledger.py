"""Queries over the offset ledger (``offset_commits``), the broker snapshot
(``topic_partitions``) and the records they account for.

The ledger holds one row per consumer group, batch and assigned partition with
the half-open offset range ``[from_offset, until_offset)`` read in that batch.
Replayed writes repeat rows; a group resumes at its largest ``until_offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.aggregates import prefix_max
from skein.operators.common import checked_broadcast, materialize, previous_in_order
from skein.operators.offsets import (BATCH_CAP, capped_batches, distinct_positions,
                                     join_offset_ranges, summarise_ranges)
from skein.sources.tables import read_table

LEDGER_KEY = ("group_id", "topic", "partition")
# Batches per block when a group's ledger rows are scanned in batch order.
BATCH_BLOCK_BITS = 12
# Microseconds per block (2^32, about 72 minutes) when they are scanned in time order.
TIME_BLOCK_BITS = 32
# Consecutive idle batches, with records waiting, that make a partition stalled.
STALL_BATCHES = 5


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offset_commits")


def distinct_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with identical repeated rows (replayed writes) counted once."""
    return ledger(spark, root).dropDuplicates()


def broker_partitions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_partitions").select(
        "topic", "partition", "log_start_offset", "log_end_offset")


def delivered_positions(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_table(spark, root, "topic_records").select("topic", "partition", "offset", *cols)


def record_positions(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return distinct_positions(delivered_positions(spark, root, *cols))


def committed_offsets(ledger_df: DataFrame) -> DataFrame:
    """Largest committed ``until_offset`` per (group, topic, partition)."""
    return ledger_df.groupBy(*LEDGER_KEY).agg(F.max("until_offset").alias("committed"))


def group_partitions(spark: SparkSession, root: str, ledger_df: DataFrame) -> DataFrame:
    """Every partition of every topic a group has committed, with the group's
    committed offset (null where it has none) and the log bounds."""
    topics = ledger_df.select("group_id", "topic").distinct()
    grid = topics.join(broker_partitions(spark, root), "topic")
    return grid.join(committed_offsets(ledger_df), list(LEDGER_KEY), "left")


# ---------------------------------------------------------------- capped batches

def rate_capped_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every record with the ingest batch that reads it under the per-partition cap."""
    return capped_batches(record_positions(spark, root)).select(
        "topic", "partition", "offset", "batch_id")


def batch_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per capped ingest batch and topic, with the batch's total."""
    capped = capped_batches(record_positions(spark, root))
    per_topic = materialize(
        capped.groupBy("batch_id", "topic").agg(F.count(F.lit(1)).alias("n_records")))
    per_batch = per_topic.groupBy("batch_id").agg(F.sum("n_records").alias("batch_total"))
    return (per_topic.join(per_batch, "batch_id")
            .select("batch_id", "topic", "n_records",
                    F.col("batch_total").cast("bigint").alias("batch_total")))


def offset_ranges_per_batch(spark: SparkSession, root: str, group_id: str = "g0") -> DataFrame:
    """The ledger rows a capped ingest from the log start commits, idle partitions included."""
    tp = broker_partitions(spark, root)
    capped = capped_batches(record_positions(spark, root))
    per = materialize(capped.groupBy("topic", "partition", "batch_id").agg(
        (F.max("offset") + 1).alias("_until"), F.count(F.lit(1)).alias("_n")))
    return ledger_rows_for_batches(per, tp, group_id)


def ledger_rows_for_batches(per: DataFrame, tp: DataFrame, group_id: str,
                            first_batch: int = 0) -> DataFrame:
    """Ledger rows for batches ``first_batch..last`` of every partition in ``tp``.

    ``per`` holds (topic, partition, batch_id, _until, _n) for batches that read
    records.  A partition's range starts where its previous batch ended (its
    log start, or ``tp.start_offset`` when given, for the first batch); idle
    partitions get an empty range at that point.
    """
    start = "start_offset" if "start_offset" in tp.columns else "log_start_offset"
    last_batch = per.agg(F.max("batch_id")).scalar()
    grid = tp.select("topic", "partition", F.col(start).alias("_start"),
                     F.explode(F.when(last_batch.isNotNull(),
                                      F.sequence(F.lit(first_batch).cast("bigint"), last_batch))
                               .otherwise(F.array(F.lit(first_batch).cast("bigint"))))
                     .alias("batch_id"))
    prev = per.select("topic", "partition", (F.col("batch_id") + 1).alias("batch_id"),
                      F.col("_until").alias("_prev_until"))
    last = per.groupBy("topic", "partition").agg(F.max("_until").alias("_last_until"))
    rows = (grid.join(per, ["topic", "partition", "batch_id"], "left")
            .join(prev, ["topic", "partition", "batch_id"], "left")
            .join(last, ["topic", "partition"], "left"))
    from_offset = F.when(F.col("batch_id") == first_batch, F.col("_start")).otherwise(
        F.coalesce("_prev_until", "_last_until", "_start"))
    return (rows.withColumn("from_offset", from_offset)
            .select(F.lit(group_id).alias("group_id"), "batch_id", "topic", "partition",
                    "from_offset", F.coalesce("_until", "from_offset").alias("until_offset"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_records")))


# ---------------------------------------------------------------- ledger summaries

def ledger_batch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per group and batch: records read, partitions read and idle partitions."""
    return distinct_ledger(spark, root).groupBy("group_id", "batch_id").agg(
        F.sum("n_records").cast("bigint").alias("n_records"),
        F.count_distinct("topic", "partition").alias("partitions"),
        F.count_if(F.col("until_offset") == F.col("from_offset")).alias("idle"),
        F.max("committed_at").alias("committed_at"))


def ledger_compaction(spark: SparkSession, root: str) -> DataFrame:
    """One row per group, batch and partition: the latest write of replayed batches."""
    order = F.struct("committed_at", "until_offset", "from_offset")
    kept = F.max_by(F.struct("from_offset", "until_offset", "n_records", "committed_at"), order)
    return (ledger(spark, root).groupBy("group_id", "batch_id", "topic", "partition")
            .agg(kept.alias("_k"), F.count(F.lit(1)).alias("writes"))
            .select("group_id", "batch_id", "topic", "partition", "_k.from_offset",
                    "_k.until_offset", "_k.n_records", "_k.committed_at", "writes"))


def consumer_group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Consumer groups with their topics, partitions, batches, records and commit times."""
    return distinct_ledger(spark, root).groupBy("group_id").agg(
        F.sort_array(F.collect_set("topic")).alias("topics"),
        F.count_distinct("topic", "partition").alias("n_partitions"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.sum("n_records").cast("bigint").alias("records_read"),
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"))


def rate_cap_violations(spark: SparkSession, root: str, cap: int = BATCH_CAP) -> DataFrame:
    """Ledger rows where one batch read more than the per-partition cap."""
    return (distinct_ledger(spark, root).filter(F.col("n_records") > cap)
            .select("group_id", "batch_id", "topic", "partition", "from_offset", "until_offset",
                    "n_records", (F.col("n_records") - cap).alias("excess")))


def _with_prev_until(rows: DataFrame) -> DataFrame:
    block = F.shiftright(F.col("batch_id"), BATCH_BLOCK_BITS)
    return previous_in_order(rows, LEDGER_KEY, ["batch_id", "from_offset", "until_offset"],
                             block, "until_offset", "prev_until")


def offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger row labelled first, ok, gap or overlap against the previous range."""
    rows = _with_prev_until(distinct_ledger(spark, root))
    label = (F.when(F.col("prev_until").isNull(), "first")
             .when(F.col("from_offset") == F.col("prev_until"), "ok")
             .when(F.col("from_offset") > F.col("prev_until"), "gap")
             .otherwise("overlap"))
    return rows.select("group_id", "batch_id", "topic", "partition", "from_offset",
                       "until_offset", "n_records", "prev_until", label.alias("label"))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per group and partition of its topics: committed offset, log end and lag."""
    g = group_partitions(spark, root, ledger(spark, root))
    lag = F.when(F.col("committed").isNull(), F.col("log_end_offset") - F.col("log_start_offset")) \
        .otherwise(F.greatest(F.col("log_end_offset") - F.col("committed"), F.lit(0)))
    return g.select("group_id", "topic", "partition", "committed", "log_start_offset",
                    "log_end_offset", lag.cast("bigint").alias("lag"))


def lag_history(spark: SparkSession, root: str) -> DataFrame:
    """How far every committed batch was behind the log end, by the first snapshot of its
    partition taken at or after the commit (null where there is none)."""
    commits = ledger(spark, root).select(*LEDGER_KEY, "batch_id", "until_offset", "committed_at").distinct()
    ends = (read_table(spark, root, "partition_snapshots").filter(F.col("log_end_offset").isNotNull())
            .select("topic", F.col("partition").cast("int").alias("partition"), "snapshot_at",
                    "log_end_offset").distinct())
    # In reversed time, the next snapshot is a running maximum.
    before = (-F.unix_micros("snapshot_at")).alias("_t")
    events = commits.withColumn("_t", -F.unix_micros("committed_at")).unionByName(
        ends.select("topic", "partition", before, before.alias("_snapshot")), allowMissingColumns=True)
    seen = prefix_max(events, ["topic", "partition"], "_t", "_snapshot", "_next", inclusive=True,
                      block_bits=TIME_BLOCK_BITS)
    rows = (seen.filter(F.col("group_id").isNotNull())
            .withColumn("snapshot_at", F.timestamp_micros(-F.col("_next")))
            .join(ends, ["topic", "partition", "snapshot_at"], "left"))
    behind = F.col("log_end_offset") - F.col("until_offset")
    return rows.select("group_id", "batch_id", "topic", "partition", "until_offset", "committed_at",
                       "snapshot_at", "log_end_offset", F.when(behind < 0, 0).otherwise(behind).alias("lag"))


def start_positions(spark: SparkSession, root: str) -> DataFrame:
    """Per group, the partitions to read (``assign``) and where to start each
    (``starting_offsets``), as the JSON that a topic reader takes.

    A partition starts at the group's committed offset, or at the log start where there is
    none or the log no longer reaches it.
    """
    commits = ledger(spark, root)
    reachable = F.col("committed").between(F.col("log_start_offset"), F.col("log_end_offset"))
    start = F.when(reachable, F.col("committed")).otherwise(F.col("log_start_offset"))
    # Lists hold one entry per partition of a topic, however long the ledger is.
    per_topic = (group_partitions(spark, root, commits).groupBy("group_id", "topic")
                 .agg(F.array_sort(F.collect_list(F.struct("partition", start.alias("start")))).alias("parts")))
    per_group = per_topic.groupBy("group_id").agg(
        F.array_sort(F.collect_list(F.struct("topic", "parts"))).alias("topics"))
    assign = "to_json(map_from_arrays(topics.topic, transform(topics, t -> t.parts.partition)))"
    offsets = ("to_json(map_from_arrays(topics.topic, transform(topics, t -> map_from_arrays("
               "transform(t.parts, p -> string(p.partition)), t.parts.start))))")
    return (commits.select("group_id").distinct().join(per_group, "group_id", "left")
            .select("group_id", F.coalesce(F.expr(assign), F.lit("{}")).alias("assign"),
                    F.coalesce(F.expr(offsets), F.lit("{}")).alias("starting_offsets")))


def backlog_catch_up_batches(spark: SparkSession, root: str,
                             cap: int = BATCH_CAP) -> DataFrame:
    """Per group and partition: records not yet read and the capped batches they need."""
    g = (group_partitions(spark, root, ledger(spark, root))
         .select(*LEDGER_KEY, F.coalesce("committed", "log_start_offset").alias("committed")))
    waiting = summarise_ranges(delivered_positions(spark, root),
                               g.withColumn("_end", F.lit(2**63 - 1)), lo="committed", hi="_end")
    return waiting.select(*LEDGER_KEY, "committed", F.col("present").alias("backlog"),
                          F.ceil(F.col("present") / F.lit(cap)).cast("bigint").alias("batches_needed"))


def stalled_partitions(spark: SparkSession, root: str,
                       min_batches: int = STALL_BATCHES) -> DataFrame:
    """Runs of at least five consecutive idle batches while records remained unread."""
    rows = distinct_ledger(spark, root)
    per_batch = rows.groupBy(*LEDGER_KEY, "batch_id").agg(
        F.bool_and(F.col("until_offset") == F.col("from_offset")).alias("_idle"),
        F.min("until_offset").alias("stuck_at"), F.max("until_offset").alias("_hi"))
    idle = (per_batch.filter(F.col("_idle") & (F.col("stuck_at") == F.col("_hi")))
            .join(checked_broadcast(broker_partitions(spark, root)), ["topic", "partition"])
            .filter(F.col("log_end_offset") > F.col("stuck_at"))
            .select(*LEDGER_KEY, "batch_id", "stuck_at"))
    block = F.shiftright(F.col("batch_id"), BATCH_BLOCK_BITS)
    with_prev = previous_in_order(
        previous_in_order(idle, LEDGER_KEY, ["batch_id"], block, "batch_id", "_prev_batch"),
        LEDGER_KEY, ["batch_id"], block, "stuck_at", "_prev_at")
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev_batch").isNull()
                         | (F.col("_prev_batch") != F.col("batch_id") - 1)
                         | (F.col("_prev_at") != F.col("stuck_at")), F.col("batch_id")))
    runs = prefix_max(starts, list(LEDGER_KEY), "batch_id", "_start", "_run", inclusive=True,
                      block_bits=BATCH_BLOCK_BITS)
    return (runs.groupBy(*LEDGER_KEY, "_run")
            .agg(F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
                 F.any_value("stuck_at").alias("stuck_at"), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= min_batches)
            .select(*LEDGER_KEY, "first_batch", "last_batch", "stuck_at"))


def commit_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per ledger row, seconds from the newest record it read to its commit."""
    rows = distinct_ledger(spark, root).filter(F.col("n_records") > 0)
    read = summarise_ranges(delivered_positions(spark, root, "timestamp"), rows, latest="timestamp")
    return read.filter(F.col("present") > 0).withColumnRenamed("newest", "newest_record").select(
        "group_id", "batch_id", "topic", "partition", "from_offset", "newest_record",
        "committed_at",
        ((F.unix_micros("committed_at") - F.unix_micros("newest_record")) / F.lit(1e6))
        .alias("latency_s"))


def missed_records_from_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Records a group skipped where its committed ranges left a gap."""
    rows = _with_prev_until(distinct_ledger(spark, root))
    gaps = (rows.filter(F.col("from_offset") > F.col("prev_until"))
            .select(*LEDGER_KEY, F.col("batch_id").alias("gap_batch"),
                    F.col("prev_until").alias("_lo"), F.col("from_offset").alias("_hi")))
    hits = join_offset_ranges(record_positions(spark, root), gaps, lo="_lo", hi="_hi")
    return (hits.groupBy("group_id", "topic", "partition", "offset")
            .agg(F.min("gap_batch").alias("gap_batch")))


# ---------------------------------------------------------------- resume and replay

def resume_from_committed(spark: SparkSession, root: str,
                          group_id: str = "ingest-replay") -> DataFrame:
    """Records a group reads next on restart: from its committed offsets, else the log start."""
    own = ledger(spark, root).filter(F.col("group_id") == group_id)
    starts = (group_partitions(spark, root, own)
              .select("topic", "partition",
                      F.coalesce("committed", "log_start_offset").alias("start_offset")))
    return (record_positions(spark, root).join(checked_broadcast(starts), ["topic", "partition"])
            .filter(F.col("offset") >= F.col("start_offset"))
            .select(F.lit(group_id).alias("group_id"), "topic", "partition", "offset",
                    "start_offset"))


def replay_from_offsets(spark: SparkSession, root: str, group_id: str = "ingest-main",
                        batch_id: int = 10) -> DataFrame:
    """Re-read the partitions of one committed batch, each from that batch's start offset."""
    starts = (ledger(spark, root)
              .filter((F.col("group_id") == group_id) & (F.col("batch_id") == batch_id))
              .groupBy("topic", "partition").agg(F.min("from_offset").alias("start_offset")))
    return (record_positions(spark, root, "value")
            .join(checked_broadcast(starts), ["topic", "partition"])
            .filter(F.col("offset") >= F.col("start_offset"))
            .select("topic", "partition", "offset", "value", "start_offset"))


def ledger_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows whose recorded ``n_records`` differs from the records present
    in their range, with both counts; a clean ledger gives no rows."""
    return (summarise_ranges(delivered_positions(spark, root), ledger(spark, root))
            .filter(F.col("present") != F.col("n_records"))
            .select("group_id", "batch_id", "topic", "partition", "from_offset", "until_offset",
                    "n_records", "present",
                    (F.col("n_records") - F.col("present")).alias("difference")))
