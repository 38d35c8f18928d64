"""Declared schemas of the tables and streams this package reads and writes.

Streams are always read with these schemas: inference is neither stable nor
cheap on a large archive.
"""

from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# A topic record as delivered by a broker, and as archived one row per delivery.
RECORD = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("timestampType", T.IntegerType(), False),
    T.StructField("headers", T.ArrayType(HEADER)),
])

# Broker snapshot: one row per topic partition.
TOPIC_PARTITION = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("leader", T.IntegerType()),
    T.StructField("replicas", T.ArrayType(T.IntegerType()), False),
    T.StructField("log_start_offset", T.LongType(), False),
    T.StructField("log_end_offset", T.LongType(), False),
    T.StructField("cleanup_policy", T.StringType(), False),
    T.StructField("snapshot_at", T.TimestampType(), False),
])

# The offset ledger: one row per consumer group, batch and assigned partition.
LEDGER = T.StructType([
    T.StructField("group_id", T.StringType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("from_offset", T.LongType(), False),
    T.StructField("until_offset", T.LongType(), False),
    T.StructField("n_records", T.LongType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
])

TEXT_LINE = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

WATCH_WORD = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("added_by", T.StringType()),
    T.StructField("added_at", T.TimestampType(), False),
])

OUTBOX_MESSAGE = T.StructType([
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("key", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_at", T.TimestampType(), False),
])

PROGRESS_EVENT = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("query_name", T.StringType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("logged_at", T.TimestampType(), False),
    T.StructField("payload", T.StringType(), False),
])
