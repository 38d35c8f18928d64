"""Plain text files as a line stream with stable positions.

A line is known by its file and its number in it, so it stays the same line wherever the job is
stopped and started again.  Large files are read in blocks by many tasks; a small count of lines
per block gives every line its number without putting a file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.operators.common import checked_broadcast, materialize
from skein.streaming.runner import run_foreach_batch


def text_file_stream(spark: SparkSession, path: str, glob: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Lines of the UTF-8 files anywhere under ``path``: line, file and where in it the line's
    block starts.  Lines end at a line feed, a carriage return, or both together."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
                                    F.col("_metadata.file_block_start").alias("block"))


def numbered(lines: DataFrame) -> DataFrame:
    """``lines`` as read from text files, with ``line_no``, their 0-based number in the file."""
    rows = materialize(lines.withColumn("_row", F.monotonically_increasing_id()))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("file", "block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    return (rows.join(checked_broadcast(blocks), ["file", "block"])
            .select("file", (F.col("_before") + F.col("_row") - F.col("_first")).alias("line_no"), "line"))


def run_text_ingest(spark: SparkSession, lines: DataFrame, job_dir: str, run: int = 1,
                    trigger: dict | None = None, wait: bool = True):
    """Store every line of a text file stream once, empty ones too, with the number of the ``run``
    that read it.  A file counts as read once it has been taken in, so it must not grow
    afterwards.  Returns the streaming query."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        (numbered(batch).withColumn("run", F.lit(run))
         .write.mode("overwrite").parquet(f"{job_dir}/lines/batch_id={batch_id}"))

    return run_foreach_batch(lines, per_batch, f"{job_dir}/checkpoint", "text_ingest", trigger, wait)


def read_text_lines(spark: SparkSession, job_dir: str) -> DataFrame:
    """All stored lines: file, line_no, line and run."""
    return spark.read.parquet(f"{job_dir}/lines").select("file", "line_no", "line", "run")
