"""Streaming progress events: raw JSON payloads turned into typed columns.

Payloads are parsed once into a VARIANT (``try_parse_json``); a truncated or
otherwise invalid payload parses to null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def parsed(events: DataFrame) -> DataFrame:
    """Events (one per event_id; copies are identical) with the payload parsed
    as a variant ``_v`` (null if invalid)."""
    cols = ["event_id", "query_name", "run_id", "event_type", "logged_at", "payload"]
    return (events.select(*cols).distinct()
            .withColumn("_v", F.try_parse_json("payload")))


def progress_fields(v: Column | None = None) -> list[Column]:
    """Typed fields of a progress payload."""
    v = F.col("_v") if v is None else v
    return [
        _get(v, "$.batchId", "bigint").alias("batch_id"),
        _get(v, "$.timestamp", "timestamp").alias("batch_ts"),
        _get(v, "$.numInputRows", "bigint").alias("num_input_rows"),
        _get(v, "$.inputRowsPerSecond", "double").alias("input_rps"),
        _get(v, "$.processedRowsPerSecond", "double").alias("processed_rps"),
        _get(v, "$.durationMs.triggerExecution", "bigint").alias("trigger_ms"),
        _get(v, "$.durationMs.addBatch", "bigint").alias("add_batch_ms"),
    ]


def progress_rows(events: DataFrame) -> DataFrame:
    """Valid progress events with typed fields and their ``logged_at``."""
    p = parsed(events).filter((F.col("event_type") == "progress") & F.col("_v").isNotNull())
    return p.select("event_id", "query_name", "run_id", "logged_at", *progress_fields())


def latest_per_batch(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the fields of the event logged last."""
    fields = [c for c in rows.columns if c not in keys and c != "logged_at"]
    won = F.max_by(F.struct(*fields), F.struct("logged_at", "event_id"))
    return rows.groupBy(*keys).agg(won.alias("_w"), F.max("logged_at").alias("logged_at")) \
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in fields], "logged_at")


def invalid_payloads(events: DataFrame) -> DataFrame:
    """Events whose payload is not valid JSON, for the quarantine table."""
    return parsed(events).filter(F.col("_v").isNull()).drop("_v")
