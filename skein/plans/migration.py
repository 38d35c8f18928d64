"""Moving topics to logs with another number of partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.common import checked_broadcast, materialize, spread
from skein.operators.offsets import POSITION_KEY, RANK_BLOCK_BITS, distinct_positions, rank_within
from skein.operators.publish import key_partition
from skein.plans.ledger import committed_offsets
from skein.session import new_job_dir
from skein.sources.tables import read_table

NEW_PARTITIONS = 4
# Bits for the number of an offset block when it is packed behind its partition's number.
_BLOCK_BITS = 53 - RANK_BLOCK_BITS


def new_positions(records: DataFrame, partitions: int = NEW_PARTITIONS) -> DataFrame:
    """(topic, partition, offset, new_partition, new_offset) of every distinct record.

    Equal keys of a topic share a new partition; records without a key are spread.  Records are
    numbered from 0 in the order of their old partitions and offsets, so two that stay together
    keep their order.
    """
    placed = distinct_positions(spread(records.select(
        *POSITION_KEY, key_partition(F.col("key"), F.col("offset"), partitions).alias("new_partition")),
        POSITION_KEY, records.count()))
    block = (F.shiftleft(F.col("partition").cast("long"), _BLOCK_BITS)
             + F.shiftright("offset", RANK_BLOCK_BITS))
    return rank_within(placed, ["topic", "new_partition"], ["partition", "offset"], block, "new_offset").select(
        *POSITION_KEY, "new_partition", "new_offset")


def new_starts(moved: DataFrame, commits: DataFrame, partitions: int = NEW_PARTITIONS) -> DataFrame:
    """Where each consumer group goes on in the new logs of the topics it has committed:
    (group_id, topic, new_partition, start_offset).

    That is the first record the group has not read, or the log's end.  Some records after it may
    have been read before, since partitions are merged; none is skipped.
    """
    done = materialize(committed_offsets(commits))
    groups = done.select("group_id", "topic").distinct()
    old = moved.select("topic", "partition").distinct()
    reached = (groups.join(old, "topic").join(done, ["group_id", "topic", "partition"], "left")
               .select("group_id", "topic", "partition", F.coalesce("committed", F.lit(0)).alias("committed")))
    unread = (moved.join(checked_broadcast(reached), ["topic", "partition"]).filter("offset >= committed")
              .groupBy("group_id", "topic", "new_partition").agg(F.min("new_offset").alias("first")))
    ends = moved.groupBy("topic", "new_partition").agg((F.max("new_offset") + 1).alias("end"))
    every = groups.withColumn("new_partition", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))))
    return (every.join(ends, ["topic", "new_partition"], "left")
            .join(unread, ["group_id", "topic", "new_partition"], "left")
            .select("group_id", "topic", "new_partition",
                    F.coalesce("first", "end", F.lit(0)).cast("long").alias("start_offset")))


def migrate(records: DataFrame, commits: DataFrame, target: str, partitions: int = NEW_PARTITIONS) -> None:
    """Write the new logs (records/), where each record went (positions/) and each group's start
    in the new logs (starts/) to the folder ``target``."""
    spark = records.sparkSession
    new_positions(records, partitions).write.parquet(f"{target}/positions")
    moved = spark.read.parquet(f"{target}/positions")
    rows = records.count()
    (spread(records, POSITION_KEY, rows).join(spread(moved, POSITION_KEY, rows), list(POSITION_KEY)).distinct().drop("partition", "offset")
     .withColumnsRenamed({"new_partition": "partition", "new_offset": "offset"}).select(*records.columns)
     .write.partitionBy("topic").parquet(f"{target}/records"))
    new_starts(moved, commits, partitions).write.parquet(f"{target}/starts")


def topic_repartition(spark: SparkSession, root: str) -> DataFrame:
    """Copy every topic to a new log with four partitions, carry the consumer groups' positions
    over, and return where each record went."""
    target = new_job_dir(spark, "repartition")
    migrate(read_table(spark, root, "topic_records"), read_table(spark, root, "offset_commits"), target)
    return spark.read.parquet(f"{target}/positions")
