"""Working through a record archive in capped batches.

Unlike a micro-batch of a file stream, each batch reads only its own records: at most one block
of every partition.  A batch's offset ranges are committed after its output, and a job that was
stopped goes on with the batch after the last committed one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.sources.archive import read_blocks, read_index
from skein.streaming.once import folder_names, path_exists


def run_capped_batches(spark: SparkSession, archive: str, job_dir: str, process: Callable[[DataFrame, int], None],
                       most: int | None = None) -> int:
    """Call ``process(records, batch_id)`` for each batch of ``archive`` that ``job_dir`` has not
    committed, in order and at most ``most`` times; returns how many batches were processed.

    ``process`` should replace what it wrote for the same batch before, since a batch that fails
    before its commit is processed again.
    """
    index = read_index(spark, archive)
    last = index.agg(F.max("block")).first()[0]
    ledger = f"{job_dir}/ledger"
    done = [int(name.removeprefix("batch_id=")) for name in folder_names(spark, ledger)
            if name.startswith("batch_id=") and path_exists(spark, f"{ledger}/{name}/_SUCCESS")]
    first = max(done, default=-1) + 1
    stop = first if last is None else last + 1 if most is None else min(last + 1, first + most)
    for batch_id in range(first, stop):
        process(read_blocks(spark, archive, batch_id), batch_id)
        (index.filter(F.col("block") == batch_id)
         .select("topic", "partition", "from_offset", "until_offset", "n_records")
         .withColumn("committed_at", F.current_timestamp())
         .write.mode("overwrite").parquet(f"{ledger}/batch_id={batch_id}"))
    return max(0, stop - first)


def read_committed(spark: SparkSession, job_dir: str) -> DataFrame:
    """The offset ranges of every committed batch."""
    return spark.read.parquet(f"{job_dir}/ledger")
