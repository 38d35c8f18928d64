"""Epoch-aligned time buckets.

Buckets are computed on microseconds since the epoch, so a one-hour bucket is
aligned to UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000


def micros(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(ts)


def epoch_floor(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-wide epoch-aligned span holding ``ts``."""
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(seconds * SECOND)))


def bucket_index(ts: Column | str, seconds: int) -> Column:
    """Index of the ``seconds``-wide epoch-aligned span holding ``ts``.

    Exact while timestamps stay below 2^53 microseconds (the year 2255).
    """
    return F.floor(micros(ts) / F.lit(seconds * SECOND)).cast("bigint")


def bucket_start(index: Column | str, seconds: int) -> Column:
    index = F.col(index) if isinstance(index, str) else index
    return F.timestamp_micros(index * F.lit(seconds * SECOND))
