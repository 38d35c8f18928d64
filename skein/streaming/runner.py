"""Starting ``foreachBatch`` queries, and services that run until they are asked to stop."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skein.streaming.once import folder_names, path_exists

DRAIN = {"availableNow": True}
# How often a waiting service looks for a request to stop.
POLL_SECONDS = 0.5

log = logging.getLogger("skein.streaming.runner")


def run_foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str, trigger: dict | None = None, wait: bool = True):
    """Start ``stream.writeStream.foreachBatch(fn)`` with a checkpoint and return the query.

    With the default drain trigger the call returns when all available input
    has been processed; a failure inside ``fn`` is raised to the caller, and a
    restart from the same checkpoint re-runs the failed batch.  Pass ``wait=False``
    with a continuous trigger to get the running query.  Its ``stop()`` breaks off the
    current micro-batch, which the next start runs again; see ``serve`` for a clean end.
    """
    query = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
             .foreachBatch(fn).trigger(**(trigger or DRAIN)).start())
    if wait:
        query.awaitTermination()
    return query


def _touch(spark: SparkSession, path: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def _last_run(spark: SparkSession, job_dir: str) -> int:
    return max((int(name.removeprefix("run=")) for name in folder_names(spark, f"{job_dir}/runs")
                if name.startswith("run=")), default=0)


def request_stop(spark: SparkSession, job_dir: str) -> None:
    """Ask the service that works in ``job_dir`` to finish what it has received and end.

    The request is a file in the job folder, so it may come from another program.  It holds for
    the current run only.
    """
    _touch(spark, f"{job_dir}/stops/run={_last_run(spark, job_dir)}")


def serve(spark: SparkSession, job_dir: str, drain: Callable[[int], None],
          interval_seconds: float = 10) -> int:
    """Call ``drain`` every ``interval_seconds`` until somebody asks the service to stop.

    ``drain`` takes the number of this run, processes all input that has arrived and returns.  A
    request to stop never breaks off a batch: one more call takes in what arrived before the
    request, then the service ends.  Returns the number of the run, from 1 for a new job folder.
    """
    run = _last_run(spark, job_dir) + 1
    _touch(spark, f"{job_dir}/runs/run={run}")
    stop = f"{job_dir}/stops/run={run}"
    log.info("run %d started in %s", run, job_dir)
    while True:
        stopping, due = path_exists(spark, stop), time.monotonic() + interval_seconds
        drain(run)
        if stopping:
            log.info("run %d ended on request", run)
            return run
        while time.monotonic() < due and not path_exists(spark, stop):
            time.sleep(min(POLL_SECONDS, max(0.0, due - time.monotonic())))
