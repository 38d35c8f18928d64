"""Queries over lifecycle events logged by streaming queries (``progress_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.timebuckets import epoch_floor
from skein.operators.progress import invalid_payloads, latest_per_batch, parsed, progress_rows
from skein.session import new_job_dir
from skein.sources.tables import read_table

# Relative accuracy parameter of the percentile sketch (1 / 10,000 of the rank).
PERCENTILE_ACCURACY = 10_000


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "progress_events")


def typed_progress(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per query run and batch; of two events for one key the later one."""
    latest = latest_per_batch(progress_rows(events(spark, root)),
                              ["query_name", "run_id", "batch_id"])
    return latest.select("query_name", "run_id", "batch_id", "batch_ts", "num_input_rows",
                         "input_rps", "processed_rps", "trigger_ms", "add_batch_ms")


def progress_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the typed progress table, and the events whose payload does not
    parse (with their event_id) in a quarantine table."""
    job = new_job_dir(spark, "progress-table")
    progress_quarantine(spark, root).write.parquet(f"{job}/quarantine")
    typed_progress(spark, root).write.parquet(f"{job}/progress")
    return spark.read.parquet(f"{job}/progress")


def progress_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Events whose payload does not parse, kept with their event_id."""
    return invalid_payloads(events(spark, root))


def _batches_once(spark: SparkSession, root: str) -> DataFrame:
    rows = progress_rows(events(spark, root)).filter(F.col("batch_id").isNotNull())
    runs = rows.groupBy("query_name", "batch_id").agg(
        F.count_distinct("run_id").alias("runs"))
    latest = latest_per_batch(rows.select("query_name", "batch_id", "event_id", "logged_at",
                                          "batch_ts", "num_input_rows"),
                              ["query_name", "batch_id"])
    return latest.join(runs, ["query_name", "batch_id"])


def batch_input_rows(spark: SparkSession, root: str) -> DataFrame:
    """Input records per batch of each query; a batch run again after a failure counts once."""
    return _batches_once(spark, root).select("query_name", "batch_id", "num_input_rows", "runs")


def query_throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Batches and input rows per query and minute of batch time."""
    b = _batches_once(spark, root)
    return (b.groupBy("query_name", epoch_floor("batch_ts", 60).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.coalesce(F.sum("num_input_rows"), F.lit(0)).cast("bigint").alias("input_rows"),
                 F.count_if(F.col("num_input_rows").isNull()).alias("rows_missing")))


def query_run_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per run of each query: start, end, batches, idle events and failure."""
    e = parsed(events(spark, root))
    t = F.col("event_type")
    batch = F.try_variant_get("_v", "$.batchId", "bigint")
    failed = F.try_variant_get("_v", "$.exception", "string").isNotNull()
    return e.groupBy("query_name", "run_id").agg(
        F.min(F.when(t == "started", F.col("logged_at"))).alias("started_at"),
        F.max(F.when(t == "terminated", F.col("logged_at"))).alias("ended_at"),
        F.count_if(t == "progress").alias("n_progress"),
        F.count_if(t == "idle").alias("n_idle"),
        F.min(F.when(t == "progress", batch)).alias("first_batch"),
        F.max(F.when(t == "progress", batch)).alias("last_batch"),
        F.coalesce(F.max(F.when(t == "terminated", failed)), F.lit(False)).alias("failed"))


def batch_duration_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th and 99th percentile of batch trigger time per query and hour."""
    rows = progress_rows(events(spark, root)).filter(F.col("trigger_ms").isNotNull())
    q = F.percentile_approx("trigger_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (rows.groupBy("query_name", epoch_floor("batch_ts", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_batches"), q.alias("_q"))
            .select("query_name", "hour_start", "n_batches",
                    F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    F.col("_q")[2].alias("p99_ms")))
