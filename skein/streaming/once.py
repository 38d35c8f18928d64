"""Counting every row once, in whatever order and however often it is delivered."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def folder_names(spark: SparkSession, path: str) -> set[str]:
    """Names of what lies directly in the folder ``path``; none if it is missing."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {status.getPath().getName() for status in files.listStatus(p)} if files.exists(p) else set()


@contextmanager
def unseen(rows: DataFrame, store: str, batch_id: int, keys: Sequence[str],
           bucket: Column) -> Iterator[DataFrame]:
    """The rows of a micro-batch whose ``keys`` no earlier micro-batch held, each once.

    Copies must be identical in the columns of ``rows``.  ``bucket`` is a whole number that they
    share, such as their hour of arrival: the keys are stored by it under ``store``, and only the
    buckets that the micro-batch touches are read back.  They are stored when the block ends
    without an error.  A micro-batch that runs again ignores what it stored itself, so it finds
    the same rows.  Rows with a null key are always new.
    """
    spark, keys = rows.sparkSession, list(keys)
    rows = rows.withColumn("bucket", F.coalesce(bucket.cast("long"), F.lit(-1).cast("long")))
    fresh = rows.distinct()
    stored = folder_names(spark, store)
    if stored:
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
        paths = [f"{store}/bucket={b}" for b in touched if f"bucket={b}" in stored]
        if paths:
            schema = rows.select(*keys, "bucket").withColumn("batch_id", F.lit(0).cast("long")).schema
            seen = (spark.read.schema(schema).option("basePath", store).parquet(*paths)
                    .filter(F.col("batch_id") < batch_id).select(*keys, "bucket"))
            fresh = fresh.join(seen, [*keys, "bucket"], "left_anti")
    fresh = fresh.persist()
    try:
        yield fresh.drop("bucket")
        (fresh.select(*keys, "bucket", F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(store))
    finally:
        fresh.unpersist()
