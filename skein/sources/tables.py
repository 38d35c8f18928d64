"""Archived tables, one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein import schemas

# Declared schema of each table this package knows, used for streams and checks.
TABLE_SCHEMAS = {
    "topic_records": schemas.RECORD,
    "topic_partitions": schemas.TOPIC_PARTITION,
    "offset_commits": schemas.LEDGER,
    "text_lines": schemas.TEXT_LINE,
    "watch_words": schemas.WATCH_WORD,
    "outbox_messages": schemas.OUTBOX_MESSAGE,
    "progress_events": schemas.PROGRESS_EVENT,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; filters and projections on the result
    are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_path(root, name))
