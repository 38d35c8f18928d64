"""Confirming that published messages arrive.

The messages that were published are joined with those read back from their topics, both as
streams.  A message that is not seen in time leaves the join alone, once, when the watermarks of
both streams have passed its deadline; the checkpoint remembers that across restarts.  Rows
without an id are heartbeats: they only say how far time has moved on a quiet stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.streaming.runner import DRAIN

# How long a message may take, and how long after its time a row may still arrive.
DEADLINE_SECONDS = 5
DELAY = "1 minute"


def run_delivery_watch(spark: SparkSession, published: DataFrame, seen: DataFrame, job_dir: str,
                       deadline_seconds: int = DEADLINE_SECONDS, delay: str = DELAY,
                       trigger: dict | None = None, wait: bool = True) -> list:
    """Match the stream ``published`` (msg_id, topic, created_at) with ``seen`` (msg_id, seen_at).

    Stores each message with its readings up to the deadline, or without any once the deadline has
    passed, and all readings.  Either stream may repeat rows, and rows may come in any order that
    keeps within ``delay`` of the latest time seen.  Returns the two streaming queries.
    """
    # Heartbeats keep a key: the optimizer moves conditions below the watermarks, and would drop
    # rows that can never match before they are noticed there.
    key = F.coalesce(F.col("msg_id").cast("string"), F.lit(""))
    sent = published.select("msg_id", "topic", "created_at", key.alias("key")).withWatermark("created_at", delay)
    back = seen.select("seen_at", key.alias("seen_key")).withWatermark("seen_at", delay)
    deadline = F.expr(f"created_at + INTERVAL {deadline_seconds} SECONDS")
    matched = sent.join(back, (F.col("key") == F.col("seen_key")) & (F.col("seen_at") >= F.col("created_at"))
                        & (F.col("seen_at") <= deadline), "left_outer").drop("key", "seen_key")
    readings = seen.select("msg_id", "seen_at").filter("msg_id IS NOT NULL")
    queries = [(rows.writeStream.queryName(f"delivery-{name}").format("parquet").outputMode("append")
                .option("checkpointLocation", f"{job_dir}/checkpoint/{name}").option("path", f"{job_dir}/{name}")
                .trigger(**(trigger or DRAIN)).start())
               for name, rows in (("readings", readings), ("matches", matched))]
    if wait:
        for query in queries:
            query.awaitTermination()
    return queries


def _matches(spark: SparkSession, job_dir: str) -> DataFrame:
    return spark.read.parquet(f"{job_dir}/matches").filter("msg_id IS NOT NULL")


def read_unconfirmed(spark: SparkSession, job_dir: str) -> DataFrame:
    """Messages that were not seen before their deadline, as reported by then."""
    return (_matches(spark, job_dir).filter("seen_at IS NULL")
            .select("msg_id", "topic", "created_at").distinct())


def read_deliveries(spark: SparkSession, job_dir: str) -> DataFrame:
    """Every message whose deadline has passed, or that was seen before: when it was first seen
    and whether it is confirmed, late, or lost so far."""
    matches = (_matches(spark, job_dir).groupBy("msg_id", "topic", "created_at")
               .agg(F.min("seen_at").alias("in_time")))
    first = spark.read.parquet(f"{job_dir}/readings").groupBy("msg_id").agg(F.min("seen_at").alias("seen_at"))
    status = (F.when(F.col("in_time").isNotNull(), "confirmed").when(F.col("seen_at").isNotNull(), "late")
              .otherwise("lost"))
    return matches.join(first, "msg_id", "left").select("msg_id", "topic", "created_at", "seen_at",
                                                        status.alias("status"))
