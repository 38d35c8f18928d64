"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["topic_records", "topic_partitions", "offset_commits", "text_lines", "watch_words",
          "outbox_messages", "progress_events", "partition_snapshots"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v).hex())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if v is None:
        return ("n", "")
    return (type(v).__name__ if not isinstance(v, (bool, int)) or isinstance(v, bool)
            else "i", v)


def spark_rows(df) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(root: str, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in duck(root).execute(sql).fetchall())


def assert_same(df, root: str, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(root, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:5]
    extra = [r for r in got if r not in want_set][:5]
    assert not missing and not extra, f"missing {missing}\nextra {extra}"
