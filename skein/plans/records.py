"""Queries over archived topic records (``topic_records``) and the broker snapshot.

A record is identified by (topic, partition, offset); about one in a hundred is
delivered twice, and copies are collapsed before anything is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.json_values import json_object, json_type
from skein.functions.text import tokens
from skein.functions.timebuckets import SECOND, epoch_floor
from skein.operators.aggregates import distinct_count, prefix_max
from skein.operators.common import checked_broadcast, materialize, spread
from skein.operators.offsets import OFFSET_BLOCK_BITS, POSITION_KEY, distinct_positions
from skein.operators.records import (decoded, log_line, newest_per_key, quarantine_reason,
                                     size_bucket)
from skein.operators.words import word_counts
from skein.session import new_job_dir
from skein.sources.tables import read_table

# A record this much older than an earlier offset of its partition is late.
LATE_AFTER_SECONDS = 60
# Share of a topic's records that makes a key hot.
HOT_KEY_SHARE = 0.01


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def positions(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """One row per position with only ``cols`` besides (topic, partition, offset)."""
    return distinct_positions(records(spark, root).select("topic", "partition", "offset", *cols))


def partitions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_partitions")


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its key as text and as an int, and its value as text."""
    return decoded(positions(spark, root, "key", "value"))


def dedupe_redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per position with the number of deliveries (``copies``)."""
    return distinct_positions(records(spark, root), copies="copies")


def hot_key_skew(spark: SparkSession, root: str) -> DataFrame:
    """Keys holding at least 1% of their topic's records, with their partition spread."""
    per_key = materialize(
        positions(spark, root, "key").groupBy("topic", "key", "partition").count()
        .groupBy("topic", "key").agg(F.sum("count").alias("n_records"),
                                     F.count("partition").alias("n_partitions")))
    per_topic = per_key.groupBy("topic").agg(F.sum("n_records").alias("_topic_n"))
    return (per_key.join(checked_broadcast(per_topic), "topic")
            .withColumn("share", F.col("n_records") / F.col("_topic_n"))
            .filter(F.col("share") >= HOT_KEY_SHARE)
            .select("topic", "key", "n_records", "share", "n_partitions"))


def key_partition_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Keys found in more than one partition of a topic."""
    pos = positions(spark, root, "key").filter(F.col("key").isNotNull())
    return (pos.groupBy("topic", "key")
            .agg(F.sort_array(F.collect_set("partition")).alias("partitions"),
                 F.count(F.lit(1)).alias("n_records"))
            .filter(F.size("partitions") >= 2))


def keyed_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Each topic as a keyed table: the newest value per key, tombstones deleting.

    Copies do not change a maximum, so no copy removal is needed here.
    """
    src = records(spark, root).select("topic", "partition", "offset", "key", "value", "timestamp")
    return newest_per_key(src).filter(F.col("value").isNotNull())


def tombstone_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: records, tombstones, distinct keys and keys currently deleted."""
    counts = (distinct_positions(records(spark, root)
                                 .select("topic", "partition", "offset",
                                         F.col("value").isNull().alias("_null")))
              .groupBy("topic").agg(F.count(F.lit(1)).alias("n_records"),
                                    F.count_if("_null").alias("tombstones")))
    # Only whether there is a value matters, so no value is read or sorted.
    src = records(spark, root).select("topic", "partition", "offset", "key", "timestamp",
                                      F.when(F.col("value").isNotNull(), True).alias("value"))
    keys = (newest_per_key(src).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.count_if(F.col("value").isNull()).alias("deleted_keys")))
    return (counts.join(keys, "topic", "left")
            .select("topic", "n_records", "tombstones",
                    F.coalesce("keys", F.lit(0)).alias("keys"),
                    F.coalesce("deleted_keys", F.lit(0)).alias("deleted_keys")))


def _json_number(name: str) -> Column:
    """The field ``name`` of the parsed value, if it is a number."""
    kind = F.schema_of_variant(F.try_variant_get("_json", f"$.{name}", "variant"))
    return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get("_json", f"$.{name}", "double"))


def sensor_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and hour: readings, lowest, highest and mean temperature, and the battery
    level of the last reading.  Values without a number ``temp`` are no readings."""
    src = (records(spark, root).filter(F.col("topic") == "sensor-readings")
           .withColumn("_json", F.try_parse_json(F.try_validate_utf8(F.col("value").cast("string")))))
    readings = distinct_positions(
        src.select("topic", "partition", "offset", "key", "timestamp", _json_number("temp").alias("temp"),
                   _json_number("bat").alias("bat")).filter(F.col("temp").isNotNull()))
    return (readings.groupBy("key", epoch_floor("timestamp", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("temp").alias("temp_min"),
                 F.max("temp").alias("temp_max"), F.avg("temp").alias("temp_avg"),
                 F.max_by("bat", F.struct("timestamp", "partition", "offset")).alias("last_bat")))


def late_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Records more than a minute older than the newest earlier offset of their partition."""
    pos = positions(spark, root, "timestamp").withColumn("_ts", F.unix_micros("timestamp"))
    marked = prefix_max(pos, ["topic", "partition"], "offset", "_ts", "_high",
                        block_bits=OFFSET_BLOCK_BITS)
    return (marked.filter(F.col("_high") - F.col("_ts") > F.lit(LATE_AFTER_SECONDS * SECOND))
            .select("topic", "partition", "offset", "timestamp",
                    F.timestamp_micros("_high").alias("high_mark"),
                    ((F.col("_high") - F.col("_ts")) / F.lit(SECOND)).alias("delay_s")))


def checked_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record (once) with all its columns and the first rule it fails, or 'ok'."""
    return distinct_positions(records(spark, root)).withColumn("reason", quarantine_reason())


def invalid_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Validate records in one pass: valid ones go to ``clean``, the others with
    their reason to ``quarantine``; returns the reason of every record."""
    job = new_job_dir(spark, "record-quarantine")
    (checked_records(spark, root)
     .withColumn("quarantined", F.col("reason") != "ok")
     .write.partitionBy("quarantined").parquet(f"{job}/checked"))
    return (spark.read.parquet(f"{job}/checked")
            .select("topic", "partition", "offset", "reason"))


def clean_records(spark: SparkSession, checked_dir: str) -> DataFrame:
    """The clean table written by ``invalid_record_quarantine``."""
    return spark.read.parquet(checked_dir).filter(~F.col("quarantined")).drop("quarantined", "reason")


def quarantined_records(spark: SparkSession, checked_dir: str) -> DataFrame:
    """The quarantine table written by ``invalid_record_quarantine``."""
    return spark.read.parquet(checked_dir).filter(F.col("quarantined")).drop("quarantined")


def distinct_keys_per_partition_approx(spark: SparkSession, root: str) -> DataFrame:
    """Records and estimated distinct keys per topic partition (exact below 100)."""
    pos = materialize(positions(spark, root, "key"))
    n = pos.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n_records"))
    keys = distinct_count(pos, ["topic", "partition"], "key", "approx_keys")
    return n.join(keys, ["topic", "partition"]).select("topic", "partition", "n_records",
                                                       "approx_keys")


def offset_holes(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of missing offsets inside each partition's retained log."""
    tp = partitions(spark, root).select("topic", "partition", "log_start_offset", "log_end_offset")
    bounds = checked_broadcast(tp)
    pos = materialize(distinct_positions(records(spark, root).select("topic", "partition", "offset"))
                      .join(bounds, ["topic", "partition"])
                      .filter((F.col("offset") >= F.col("log_start_offset"))
                              & (F.col("offset") < F.col("log_end_offset"))))
    with_prev = prefix_max(pos, ["topic", "partition"], "offset", "offset", "_prev",
                           block_bits=OFFSET_BLOCK_BITS)
    prev = F.coalesce(F.col("_prev"), F.col("log_start_offset") - 1)
    inner = (with_prev.filter(F.col("offset") - prev > 1)
             .select("topic", "partition", (prev + 1).alias("hole_from"),
                     F.col("offset").alias("hole_until")))
    last = pos.groupBy("topic", "partition").agg(F.max("offset").alias("_last"))
    tail = (tp.join(last, ["topic", "partition"], "left")
            .withColumn("hole_from", F.coalesce(F.col("_last") + 1, F.col("log_start_offset")))
            .filter(F.col("hole_from") < F.col("log_end_offset"))
            .select("topic", "partition", "hole_from", F.col("log_end_offset").alias("hole_until")))
    return (inner.unionByName(tail)
            .withColumn("size", F.col("hole_until") - F.col("hole_from")))


def partition_throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Records, value bytes and tombstones per topic partition and minute of record time."""
    pos = distinct_positions(records(spark, root).select(
        "topic", "partition", "offset", epoch_floor("timestamp", 60).alias("minute_start"),
        F.octet_length("value").alias("_n")))
    return pos.groupBy("topic", "partition", "minute_start").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count_if(F.col("_n").isNull()).alias("tombstones"))


def value_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Record value sizes per topic in power-of-two byte buckets."""
    pos = distinct_positions(records(spark, root).filter(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", F.octet_length("value").cast("bigint").alias("_n")))
    return (pos.withColumn("bucket", size_bucket(F.col("_n")))
            .groupBy("topic", "bucket")
            .agg(F.count(F.lit(1)).alias("n_records"), F.max("_n").alias("max_bytes"))
            .select("topic", "bucket",
                    F.when(F.col("bucket") == 0, F.lit(0).cast("bigint"))
                    .otherwise(F.expr("shiftleft(1L, bucket - 1)"))
                    .alias("low_bytes"),
                    "n_records", "max_bytes"))


def topic_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Each topic with the partitions holding records and those the broker lists."""
    held = (records(spark, root).select("topic", "partition").distinct()
            .groupBy("topic").agg(F.sort_array(F.collect_list("partition")).alias("_rec")))
    listed = (partitions(spark, root).select("topic", "partition").distinct()
              .groupBy("topic").agg(F.sort_array(F.collect_list("partition")).alias("_brk")))
    empty = F.array().cast("array<int>")
    both = held.join(listed, "topic", "full")
    rec, brk = F.coalesce("_rec", empty), F.coalesce("_brk", empty)
    return both.select("topic", rec.alias("record_partitions"), brk.alias("broker_partitions"),
                       F.array_except(brk, rec).alias("empty_partitions"))


# Topic holding chat text lines, and the span of its word counts.
CHAT_TOPIC = "chat-lines"
CHAT_SPAN_SECONDS = 600


def topic_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over the chat topic's values per 10-minute span of record time."""
    chat = (records(spark, root).filter(F.col("topic") == CHAT_TOPIC)
            .select("topic", "partition", "offset", "value", "timestamp"))
    pos = distinct_positions(chat).filter(F.col("value").isNotNull())
    toks = pos.select(epoch_floor("timestamp", CHAT_SPAN_SECONDS).alias("span_start"),
                      F.explode(tokens(F.make_valid_utf8(F.col("value").cast("string"))))
                      .alias("word"))
    return word_counts(toks, by=["span_start"])


def record_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every record as its log text line."""
    return positions(spark, root, "value").select("topic", "partition", "offset",
                                                  log_line().alias("line"))


def per_record_sink(spark: SparkSession, root: str) -> DataFrame:
    """Emit every record as a log line: text files in one folder per topic, in
    (partition, offset) order; returns the emitted lines with their positions."""
    job = new_job_dir(spark, "record-log")
    lines_df = record_log_lines(spark, root)
    write_record_log(lines_df, f"{job}/text")
    return lines_df


def write_record_log(lines_df: DataFrame, path: str) -> None:
    """Write log lines as text, one folder per topic, in (partition, offset) order.

    A range partitioning on (topic, partition, offset) gives each task a
    contiguous slice of the order, and part files are numbered in that order.
    """
    (lines_df.repartitionByRange("topic", "partition", "offset")
     .sortWithinPartitions("topic", "partition", "offset")
     .select("topic", "line")
     .write.mode("overwrite").partitionBy("topic").text(path))


def redelivery_by_partition_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition and hour of record time: deliveries, distinct records,
    records delivered more than once and the extra copies, to watch how often the
    at-least-once path redelivers."""
    per_position = (records(spark, root)
                    .select("topic", "partition", "offset",
                            epoch_floor("timestamp", 3600).alias("hour_start"))
                    .groupBy("topic", "partition", "offset", "hour_start")
                    .agg(F.count(F.lit(1)).alias("_copies")))
    return per_position.groupBy("topic", "partition", "hour_start").agg(
        F.sum("_copies").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_copies") > 1).alias("redelivered"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("extra_copies"))


def partition_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: how evenly its records spread over the broker's partitions
    (empty partitions count as zero), as smallest, largest and mean partition
    size, the largest partition's share and the largest-to-mean ratio."""
    held = (distinct_positions(records(spark, root).select("topic", "partition", "offset"))
            .groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("_n")))
    listed = partitions(spark, root).select("topic", "partition").distinct()
    sizes = (listed.join(held, ["topic", "partition"], "full")
             .withColumn("_n", F.coalesce("_n", F.lit(0))))
    return sizes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_partitions"),
        F.sum("_n").cast("bigint").alias("n_records"),
        F.min("_n").alias("min_records"), F.max("_n").alias("max_records"),
        F.avg("_n").alias("mean_records"),
        (F.max("_n") / F.sum("_n")).alias("max_share"),
        (F.max("_n") / F.avg("_n")).alias("max_to_mean"))


def topic_field_report(spark: SparkSession, root: str) -> DataFrame:
    """JSON fields that the values of each topic hold: their types, how many of the readable
    records have them, and when they were first and last used.

    A value counts if it is one JSON object that holds no name twice.  Only names and types are
    shuffled, not values.
    """
    log = records(spark, root)
    read = log.filter("value IS NOT NULL").select("topic", "partition", "offset", "timestamp", json_object("value").alias("v"))
    fields = (read.filter("v IS NOT NULL")
              .lateralJoin(spark.tvf.variant_explode_outer(F.col("v").outer()))
              .select("topic", "partition", "offset", "timestamp", "pos", F.col("key").alias("field"),
                      json_type(F.col("value")).alias("type")))
    fields = spread(fields, POSITION_KEY, log.count()).distinct()
    found = materialize(fields.groupBy("topic", "field").agg(
        F.sort_array(F.collect_set("type")).alias("types"), F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("firsts"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    # Every readable record has one first field, or none at all.
    readable = found.groupBy("topic").agg(F.sum("firsts").alias("readable"))
    return (found.filter("field IS NOT NULL").join(readable, "topic")
            .select("topic", "field", "types", "n_records", (F.col("n_records") / F.col("readable")).alias("share"),
                    "first_seen", "last_seen"))
