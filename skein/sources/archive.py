"""An archive of topic records that is read by offset range.

Records lie in files sorted by topic, partition and offset, each once.  An index lists blocks of
as many records as a consumer reads from a partition in one batch, with the files that hold them.
A range is read from those files only, and the pages inside them are skipped by their offsets.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from skein.operators.offsets import BATCH_CAP, PARTITION_KEY, POSITION_KEY, capped_batches

# Most rows of a page, the smallest unit that a read can skip.
PAGE_ROWS = 2_000
# Ranges whose conditions one scan combines.
RANGES_PER_SCAN = 500


def write_archive(records: DataFrame, path: str, block_records: int = BATCH_CAP) -> None:
    """Archive ``records`` in ``path`` (records/ and index/), all columns unchanged.

    Copies at one position are identical; one is kept.  Records are dealt out by ranges of their
    position, so a partition with most of the records is spread over many tasks, and copies meet
    in one of them without another shuffle.
    """
    copy = Window.partitionBy(*POSITION_KEY).orderBy("offset")
    (records.repartitionByRange(*POSITION_KEY).sortWithinPartitions(*POSITION_KEY)
     .withColumn("_copy", F.row_number().over(copy)).filter("_copy = 1").drop("_copy")
     .write.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(f"{path}/records"))
    stored = records.sparkSession.read.parquet(f"{path}/records").select(
        *POSITION_KEY, "timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"),
        F.col("_metadata.file_name").alias("file"))
    (capped_batches(stored, block_records, "block").groupBy(*PARTITION_KEY, "block").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"), F.sum("bytes").alias("value_bytes"),
        F.sort_array(F.collect_set("file")).alias("files"))
     .write.parquet(f"{path}/index"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per block: its offsets [from_offset, until_offset), size, times and files."""
    return spark.read.parquet(f"{path}/index")


def _inside(row: Row) -> Column:
    return ((F.col("topic") == row.topic) & (F.col("partition") == row.partition)
            & (F.col("offset") >= row.from_offset) & (F.col("offset") < row.until_offset))


def _any_of(conditions: list[Column]) -> Column:
    """All conditions joined by "or", in a tree that stays flat."""
    while len(conditions) > 1:
        conditions = [reduce(or_, conditions[i:i + 8]) for i in range(0, len(conditions), 8)]
    return conditions[0]


def read_ranges(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """The archived records within ``ranges`` (topic, partition, from_offset, until_offset), which
    must not overlap; there may be a few per partition."""
    wanted = ranges.select(*PARTITION_KEY, F.col("from_offset").alias("lo"), F.col("until_offset").alias("hi"))
    touched = (read_index(spark, path).join(F.broadcast(wanted), list(PARTITION_KEY))
               .filter("from_offset < hi AND until_offset > lo"))
    found = (touched.select("topic", "partition", F.col("lo").alias("from_offset"), F.col("hi").alias("until_offset"),
                            F.explode("files").alias("file"))
             .groupBy("topic", "partition", "from_offset", "until_offset")
             .agg(F.collect_set("file").alias("files")).orderBy("topic", "partition", "from_offset").collect())
    if not found:
        return spark.read.parquet(f"{path}/records").limit(0)
    scans = []
    for start in range(0, len(found), RANGES_PER_SCAN):
        part = found[start:start + RANGES_PER_SCAN]
        files = sorted({f"{path}/records/{name}" for row in part for name in row.files})
        scans.append(spark.read.parquet(*files).filter(_any_of([_inside(row) for row in part])))
    return reduce(DataFrame.unionByName, scans)


def read_blocks(spark: SparkSession, path: str, block: int) -> DataFrame:
    """What one capped batch reads: block number ``block`` of every partition that has one."""
    return read_ranges(spark, path, read_index(spark, path).filter(F.col("block") == block))
