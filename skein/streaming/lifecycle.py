"""Recording the lifecycle events of streaming queries as a table.

A listener receives start, progress, idle and termination events of every
query on the session and appends them as rows in the ``progress_events`` schema
(event_id, query_name, run_id, event_type, logged_at, payload JSON), so the
progress queries of this package read recorded events and archived ones alike.
Events are written every few seconds while the queries run: the driver holds
only the latest ones, and a job that is killed leaves its history behind.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import logging
import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from skein import schemas

_LOG = logging.getLogger(__name__)

# How long to wait for the next event of a query that has ended.
LAST_EVENT_SECONDS = 30


class LifecycleRecorder(StreamingQueryListener):
    """Appends lifecycle events to the table at ``path``; use as a context manager around
    query runs.  Queries still running at the end are recorded up to that point."""

    def __init__(self, spark: SparkSession, path: str, flush_seconds: float = 5):
        self.spark = spark
        self.path = path
        self.flush_seconds = flush_seconds
        self._rows: list[tuple] = []
        self._ids = itertools.count()
        self._lock = threading.Lock()
        self._names: dict[str, str] = {}
        self._terminated: set[str] = set()
        self._last_event = time.monotonic()
        self._closed = threading.Event()
        self._writer = threading.Thread(target=self._write_often, daemon=True)

    def _add(self, name: str, run_id: str, event_type: str, payload: dict) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        with self._lock:
            self._last_event = time.monotonic()
            self._rows.append((next(self._ids), name or "", run_id, event_type, now,
                               json.dumps(payload)))

    def onQueryStarted(self, event) -> None:
        self._names[str(event.runId)] = event.name
        self._add(event.name, str(event.runId), "started",
                  {"id": str(event.id), "runId": str(event.runId), "name": event.name,
                   "timestamp": event.timestamp})

    def onQueryProgress(self, event) -> None:
        p = event.progress
        self._add(p.name, str(p.runId), "progress", json.loads(p.json))

    def onQueryIdle(self, event) -> None:
        run = str(event.runId)
        self._add(self._names.get(run, ""), run, "idle",
                  {"id": str(event.id), "runId": run, "timestamp": event.timestamp})

    def onQueryTerminated(self, event) -> None:
        run = str(event.runId)
        self._add(self._names.get(run, ""), run, "terminated",
                  {"id": str(event.id), "runId": run, "exception": event.exception})
        self._terminated.add(run)

    def _flush(self) -> None:
        with self._lock:
            rows, self._rows = self._rows, []
        if not rows:
            return
        try:
            (self.spark.createDataFrame(rows, schemas.PROGRESS_EVENT).coalesce(1)
             .write.mode("append").parquet(self.path))
        except Exception:
            with self._lock:
                self._rows = rows + self._rows
            raise

    def _write_often(self) -> None:
        while not self._closed.wait(self.flush_seconds):
            try:
                self._flush()
            except Exception:
                _LOG.exception("could not write lifecycle events; trying again")

    def _unfinished(self) -> set[str]:
        """Runs that have ended but whose termination event is still to come."""
        running = {str(q.runId) for q in self.spark.streams.active}
        return set(self._names) - self._terminated - running

    def __enter__(self) -> LifecycleRecorder:
        self.spark.streams.addListener(self)
        self._writer.start()
        return self

    def __exit__(self, *exc) -> None:
        self._last_event = time.monotonic()
        while missing := self._unfinished():
            if time.monotonic() - self._last_event > LAST_EVENT_SECONDS:
                _LOG.warning("no termination event from runs %s", sorted(missing))
                break
            time.sleep(0.2)
        self.spark.streams.removeListener(self)
        self._closed.set()
        self._writer.join()
        self._flush()

    def events(self) -> DataFrame:
        """The events written so far."""
        return self.spark.read.schema(schemas.PROGRESS_EVENT).parquet(self.path)
