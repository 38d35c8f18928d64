"""A topic consumer that runs until it is asked to stop.

Every interval it ingests what has arrived, under the per-partition cap and with an offset ledger
(see ``ingest``).  It subscribes anew each time, so partitions created meanwhile are taken in.  A
start in the folder of an earlier run goes on where that run ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skein.operators.offsets import BATCH_CAP
from skein.streaming import ingest
from skein.streaming.runner import serve


def run_consumer(spark: SparkSession, subscribe: Callable[[], DataFrame], job_dir: str, *, group_id: str,
                 starts: DataFrame | None = None, cap: int = BATCH_CAP, interval_seconds: float = 10) -> int:
    """Consume the record stream that ``subscribe`` returns until ``runner.request_stop`` is
    called for ``job_dir``; returns the number of this run, from 1.

    What had arrived when the stop was requested is finished first.  ``starts`` may name start
    offsets of partitions (see ``ingest.run_ingest``); all others begin at their earliest record.
    """
    if starts is None:
        starts = spark.createDataFrame([], "topic string, partition int, start_offset long")

    def drain(run: int) -> None:
        ingest.run_ingest(spark, subscribe(), job_dir, starts, group_id=group_id, cap=cap, run=run)

    return serve(spark, job_dir, drain, interval_seconds)


def read_consumed(spark: SparkSession, job_dir: str) -> DataFrame:
    """Every stored record once, with its ``batch_id`` and the ``run`` that stored it."""
    epochs = ingest.read_progress(spark, job_dir).select("epoch", "run")
    runs = ingest.read_ledger(spark, job_dir).select("batch_id", "epoch").distinct().join(epochs, "epoch")
    return ingest.read_ingested(spark, job_dir).join(runs.drop("epoch"), "batch_id")
