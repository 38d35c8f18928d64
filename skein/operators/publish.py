"""Publishing outbox messages as keyed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.codecs import int_to_be4, utf8_bytes
from skein.operators.common import checked_broadcast
from skein.operators.offsets import rank_within


def encode_messages(outbox: DataFrame) -> DataFrame:
    """msg_id, topic, key as 4 big-endian bytes, value as UTF-8 bytes."""
    return outbox.select("msg_id", "topic", int_to_be4("key").alias("key"),
                         utf8_bytes("body").alias("value"))


def key_partition(key: Column, fallback: Column, n_partitions: int) -> Column:
    """Partition of a keyed record: equal keys always share one; a record with
    no key is spread by ``fallback``."""
    return F.pmod(F.when(key.isNull(), F.hash(fallback)).otherwise(F.hash(key)),
                  F.lit(n_partitions)).cast("int")


# Width of the time blocks used to number a partition's new records in order.
PUBLISH_BLOCK_SECONDS = 1


def publish(outbox: DataFrame, n_partitions: int = 2, log_ends: DataFrame | None = None) -> DataFrame:
    """Assign each message a partition and the next offsets of that partition.

    Within (topic, partition), offsets follow (created_at, msg_id) and continue
    from ``log_ends`` (topic, partition, log_end_offset) when given, else from 0.
    Numbering is block-wise over one-second blocks of ``created_at``, so a busy
    partition is never ordered in a single task.
    """
    enc = outbox.select("msg_id", "topic", "created_at",
                        int_to_be4("key").alias("key"), utf8_bytes("body").alias("value"),
                        key_partition(F.col("key"), F.col("msg_id"), n_partitions).alias("partition"))
    block = F.floor(F.unix_micros("created_at") / F.lit(PUBLISH_BLOCK_SECONDS * 1_000_000)).cast("bigint")
    ranked = rank_within(enc, ["topic", "partition"], ["created_at", "msg_id"], block, "_rank")
    if log_ends is not None:
        ends = checked_broadcast(log_ends.select("topic", "partition", "log_end_offset"))
        ranked = (ranked.join(ends, ["topic", "partition"], "left")
                  .withColumn("_rank", F.col("_rank") + F.coalesce("log_end_offset", F.lit(0)))
                  .drop("log_end_offset"))
    return ranked.select("msg_id", "topic", "key", "value", "partition",
                         F.col("_rank").alias("offset"))


def append_to_log(published: DataFrame, log_path: str) -> None:
    """Append published records to a topic log stored as Parquet by topic."""
    (published.select("topic", "partition", "offset", "key", "value")
     .write.mode("append").partitionBy("topic").parquet(log_path))


def generate_messages(spark, count: int, topic: str, seed: int = 0,
                      n_slices: int | None = None) -> DataFrame:
    """``count`` messages for ``topic`` with int keys 0..count-1 and random UUID
    text bodies, in the outbox schema.

    The UUIDs come from a seeded generator that restarts per slice, so a slice
    recomputed after a lost executor yields the same messages.
    """
    ids = spark.range(count, numPartitions=n_slices) if n_slices else spark.range(count)
    return ids.select(F.col("id").alias("msg_id"), F.lit(topic).alias("topic"),
                      F.col("id").cast("int").alias("key"), F.uuid(seed).alias("body"),
                      F.current_timestamp().alias("created_at"))


# Keys generated per slice; each slice becomes one row that a task expands.
GENERATE_SLICE_KEYS = 100_000


def seeded_uuid(seed: int, topic: Column, key: Column) -> Column:
    """Version-4-shaped UUID text derived from the MD5 of ``seed|topic|key``.

    The same message always gets the same body, so a slice recomputed after a
    lost executor reproduces its rows exactly, in any order.
    """
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), topic, key.cast("string")))
    variant = F.substring(F.lit("89ab"),
                          ((F.instr(F.lit("0123456789abcdef"), F.substring(h, 17, 1)) - 1) % 4) + 1, 1)
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"),
                    F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"),
                    F.substring(h, 21, 12))


def generate_messages_per_topic(counts: DataFrame, seed: int = 0,
                                n_tasks: int | None = None) -> DataFrame:
    """Bulk messages in the outbox schema for every row of ``counts``
    (topic, count, created_at): keys ``0..count-1`` of each topic, seeded UUID
    bodies, the row's ``created_at``.

    ``msg_id`` numbers the messages of all topics one after another, topics in
    name order. Each topic is cut into slices of ``GENERATE_SLICE_KEYS`` keys and
    the slices are spread over ``n_tasks`` tasks (default: the session's
    parallelism), so a topic with most of the load is still generated by many
    tasks. Keys are ints: a topic count above 2^31 fails instead of wrapping.
    """
    spark = counts.sparkSession
    n_tasks = n_tasks or spark.sparkContext.defaultParallelism
    n = F.col("count").cast("bigint")
    slice_keys = F.lit(GENERATE_SLICE_KEYS).cast("bigint")
    topics = (counts.where(F.col("count") > 0)
              .withColumn("_first_id", F.coalesce(
                  F.sum(n).over(Window.orderBy("topic").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0).cast("bigint"))))
    slices = topics.select(
        "topic", "created_at", "_first_id", n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / slice_keys).cast("bigint")))
        .alias("_slice"))
    spread = slices.repartition(n_tasks, "topic", "_slice")
    first_key = F.col("_slice") * slice_keys
    last_key = F.least(F.col("_n"), first_key + slice_keys) - 1
    keyed = spread.select("topic", "created_at", "_first_id",
                          F.explode(F.sequence(first_key, last_key)).alias("_key"))
    return keyed.select((F.col("_first_id") + F.col("_key")).alias("msg_id"), "topic",
                        F.col("_key").cast("int").alias("key"),
                        seeded_uuid(seed, F.col("topic"), F.col("_key")).alias("body"),
                        "created_at")
