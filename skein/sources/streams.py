"""Stream readers.

At scale the line stream and the record stream are folders of Parquet files in
the declared schemas (or a Kafka subscription, see ``kafka_options``).  The
socket reader is a pass-through for interactive use only: it reads on the
driver and cannot replay after a failure.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from skein import schemas
from skein.sources.tables import table_path


def _file_stream(spark: SparkSession, path: str, schema, glob: str | None,
                 files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def _stored_table(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter that stream a stored table, be it one file or a folder of them."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(root, name), None
    return root, f"{name}.parquet"


def line_table_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The table ``text_lines`` under ``root`` as a stream of its files."""
    path, glob = _stored_table(spark, root, "text_lines")
    return line_stream(spark, path, glob=glob, files_per_batch=files_per_batch)


def record_table_stream(spark: SparkSession, root: str, topics: Iterable[str] | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The table ``topic_records`` under ``root`` as a stream of its files."""
    path, glob = _stored_table(spark, root, "topic_records")
    return record_stream(spark, path, topics=topics, glob=glob, files_per_batch=files_per_batch)


def line_stream(spark: SparkSession, path: str, *, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Text lines (``schemas.TEXT_LINE``) arriving as Parquet files under ``path``."""
    return _file_stream(spark, path, schemas.TEXT_LINE, glob, files_per_batch)


def record_stream(spark: SparkSession, path: str, *, topics: Iterable[str] | None = None,
                  glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Topic records (``schemas.RECORD``) arriving as Parquet files under ``path``,
    restricted to ``topics`` (the filter is pushed into the file scan)."""
    df = _file_stream(spark, path, schemas.RECORD, glob, files_per_batch)
    if topics is not None:
        df = df.filter(df.topic.isin(list(topics)))
    return df


def starting_offsets(starts: DataFrame) -> tuple[str, str]:
    """``assign`` and ``startingOffsets`` of a Kafka source, as JSON, from one row per partition
    to read (topic, partition, start_offset)."""
    offsets: dict[str, dict[str, int]] = {}
    for row in starts.select("topic", "partition", "start_offset").orderBy("topic", "partition").collect():
        offsets.setdefault(row.topic, {})[str(row.partition)] = row.start_offset
    return json.dumps({t: [int(p) for p in ps] for t, ps in offsets.items()}), json.dumps(offsets)


def kafka_options(bootstrap_servers: str, topics: Iterable[str] = (), *,
                  starts: DataFrame | None = None, starting: str = "earliest",
                  max_records_per_partition: int | None = None,
                  n_partitions: int | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` matching the consumer job.

    With ``starts`` (see ``starting_offsets``) exactly those partitions are read from their
    offsets; otherwise all partitions of ``topics``, new ones included.  Records that the
    broker dropped before they were read stop the query.  Kafka's ``maxOffsetsPerTrigger`` is
    a total over all partitions, so a per-partition cap is approximated by cap x partitions.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "failOnDataLoss": "true",
            "includeHeaders": "true"}
    if starts is None:
        opts |= {"subscribe": ",".join(topics), "startingOffsets": starting}
    else:
        opts["assign"], opts["startingOffsets"] = starting_offsets(starts)
    if max_records_per_partition and n_partitions:
        opts["maxOffsetsPerTrigger"] = str(max_records_per_partition * n_partitions)
    return opts


def kafka_record_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Records from Kafka in ``schemas.RECORD`` column order (needs the Kafka connector)."""
    df = spark.readStream.format("kafka").options(**options).load()
    return df.select("topic", "partition", "offset", "key", "value", "timestamp",
                     "timestampType", "headers")


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, one row per line (interactive use only)."""
    return (spark.readStream.format("socket").option("host", host)
            .option("port", str(port)).load().withColumnRenamed("value", "line"))
