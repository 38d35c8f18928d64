"""Transforms over topic records in the record schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.codecs import be4_to_int, is_utf8, utf8_text


def decoded(records: DataFrame) -> DataFrame:
    """Readable columns: text key, int key (exactly four bytes), text value, value size."""
    return records.select(
        "topic", "partition", "offset",
        utf8_text("key").alias("key_text"),
        be4_to_int("key").alias("key_int"),
        utf8_text("value").alias("value_text"),
        F.octet_length("value").cast("int").alias("value_bytes"))


def newest_per_key(records: DataFrame) -> DataFrame:
    """The winning record of every (topic, key): greatest timestamp, then
    partition, then offset.  The rule does not depend on arrival order, and the
    aggregate is partial per task, so a hot key costs one row per task."""
    order = F.struct("timestamp", "partition", "offset")
    won = F.max_by(F.struct("value", "timestamp", "partition", "offset"), order)
    return (records.filter(F.col("key").isNotNull())
            .groupBy("topic", "key").agg(won.alias("_w"))
            .select("topic", "key", "_w.value", "_w.timestamp", "_w.partition", "_w.offset"))


# Topics whose keys must be present, be 4-byte ints, or be UTF-8 text.
KEYED_TOPICS = ("sensor-readings", "payments")
INT_KEY_TOPICS = ("payments",)
TEXT_KEY_TOPICS = ("sensor-readings", "chat-lines")


def quarantine_reason(topic: Column | None = None) -> Column:
    """First failed rule: key_missing, key_not_int, key_not_text, value_not_text; else ok."""
    topic = F.col("topic") if topic is None else topic
    key, value = F.col("key"), F.col("value")
    return (F.when(topic.isin(*KEYED_TOPICS) & key.isNull(), "key_missing")
            .when(topic.isin(*INT_KEY_TOPICS) & F.coalesce(F.octet_length(key) != 4, F.lit(True)),
                  "key_not_int")
            .when(topic.isin(*TEXT_KEY_TOPICS) & ~F.coalesce(is_utf8(key), F.lit(True)),
                  "key_not_text")
            .when(value.isNotNull() & ~is_utf8(value), "value_not_text")
            .otherwise("ok"))


def size_bucket(n: Column) -> Column:
    """Power-of-two bucket of a byte count: 0 for 0, else the bit length of n."""
    return F.when(n == 0, F.lit(0)).otherwise(F.length(F.bin(n))).cast("int")


def log_line(value: Column | None = None) -> Column:
    """The per-record log text: 'record: ' and the value as text ('null' for none)."""
    value = F.col("value") if value is None else value
    return F.concat(F.lit("record: "), F.coalesce(utf8_text(value), F.lit("null")))
