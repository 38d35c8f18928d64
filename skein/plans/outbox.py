"""Queries over the outbox of messages waiting to be published (``outbox_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.codecs import be4_to_int, int_to_be4, utf8_bytes, utf8_text
from skein.operators.common import one_per_key
from skein.operators.publish import (append_to_log, encode_messages,
                                    generate_messages_per_topic, publish)
from skein.session import new_job_dir
from skein.sources.tables import read_table

# Partitions of every topic the outbox publishes to.
PUBLISH_PARTITIONS = 2


def messages(spark: SparkSession, root: str) -> DataFrame:
    return one_per_key(read_table(spark, root, "outbox_messages"), ["msg_id"])


def outbox_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per message with the number of copies found."""
    return one_per_key(read_table(spark, root, "outbox_messages"), ["msg_id"], copies="copies")


def encode_outbox_records(spark: SparkSession, root: str) -> DataFrame:
    """Messages as record bytes: int key big-endian, body UTF-8."""
    return encode_messages(messages(spark, root))


def keyed_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish messages to two-partition topics whose logs start empty: append
    them to each topic's log and return the published records."""
    job = new_job_dir(spark, "publish")
    published = publish(messages(spark, root), PUBLISH_PARTITIONS)
    published.write.parquet(f"{job}/published")
    out = spark.read.parquet(f"{job}/published")
    append_to_log(out, f"{job}/log")
    return out


def record_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Each message encoded to record bytes and decoded back, with an equality check."""
    m = messages(spark, root)
    key_back = be4_to_int(int_to_be4("key"))
    body_back = utf8_text(utf8_bytes("body"))
    return (m.select("msg_id", "key", "body", key_back.alias("key_back"),
                     body_back.alias("body_back"))
            .select("msg_id", "key_back", "body_back",
                    (F.col("key_back").eqNullSafe(F.col("key"))
                     & F.col("body_back").eqNullSafe(F.col("body"))).alias("same")))


def load_test_messages(spark: SparkSession, root: str) -> DataFrame:
    """A load-test batch as large as the outbox backlog: for every topic, as many
    generated messages (keys 0..n-1, seeded UUID bodies, stamped with the topic's
    newest ``created_at``) as distinct message ids wait for it, with their record
    bytes, ready for ``publish``.

    Only ``topic``, ``msg_id`` and ``created_at`` are read; copies collapse in a
    partial aggregate over (topic, msg_id), so a hot topic is counted by many tasks.
    """
    per_message = (read_table(spark, root, "outbox_messages").groupBy("topic", "msg_id")
                   .agg(F.max("created_at").alias("created_at")))
    counts = (per_message.groupBy("topic")
              .agg(F.count(F.lit(1)).alias("count"), F.max("created_at").alias("created_at")))
    generated = generate_messages_per_topic(counts)
    return generated.select("msg_id", "topic", "key", "body", "created_at",
                            int_to_be4("key").alias("record_key"),
                            utf8_bytes("body").alias("record_value"))
