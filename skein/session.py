"""Session construction and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: adaptive execution for runtime
# coalescing, broadcast conversion and skew splitting; UTC for display only
# (all time bucketing is done on epoch microseconds and ignores the zone);
# lineage-cut files in the shared folder removed once nothing refers to them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "skein", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, job outputs and lineage cuts live under it, so that
    every executor and a restarted driver see the same files.  The setting is
    read from the session; callers that run without it (unit tests) set it first.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach")
    return path.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Target bytes per task for file splits and for shuffle partitions.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024

# Widest initial shuffle.  Every map task writes one block per reducer, so
# past this the map-output tracking and fetch requests cost more than the
# smaller partitions save; the jobs here narrow records to a few columns and
# aggregate partially before shuffling, so shuffles are a fraction of the input.
MAX_SHUFFLE_PARTITIONS = 32_768


def sized_conf(input_bytes: int, total_cores: int,
               target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings that keep tasks near ``target_bytes`` for an input of ``input_bytes``.

    The initial shuffle width is the input size over the target, at least two
    waves of the cluster's cores and at most ``MAX_SHUFFLE_PARTITIONS`` (or two
    waves, if that is more); adaptive execution then coalesces small
    partitions to the advisory size and splits skewed ones above five times it.
    At 100 TB with 256 MB targets the input would ask for about 400,000
    partitions; the cap starts 32,768, which AQE coalesces further.
    """
    waves = 2 * total_cores
    width = max(waves, min(MAX_SHUFFLE_PARTITIONS, -(-input_bytes // target_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(5 * target_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, read from the file system's metadata."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def size_for_input(spark: SparkSession, root: str, total_cores: int | None = None) -> dict[str, str]:
    """Apply ``sized_conf`` for the tables under ``root`` to the running session
    (these settings take effect for queries planned afterwards) and return them."""
    cores = total_cores or spark.sparkContext.defaultParallelism
    conf = sized_conf(folder_bytes(spark, root), cores)
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf
