"""Streaming jobs give the same rows as the table forms, also over several micro-batches."""

import os
import time

import pytest
from pyspark.sql import functions as F
from skein.plans import records, text
from skein.operators.publish import key_partition
from skein.sources.streams import (kafka_options, line_table_stream,
                                   record_table_stream)
from skein.sources.tables import read_table
from skein.streaming import upsert, word_jobs
from tests.oracle import spark_rows


def _split_lines(spark, root, folder, parts=3):
    """Stage the line table as several files, one per arrival slice, so the
    stream sees several micro-batches; repeated deliveries stay in their slice."""
    lines = read_table(spark, root, "text_lines")
    bounds = lines.agg(F.min("line_id"), F.max("line_id")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * step
        (lines.filter((F.col("line_id") >= lo) & (F.col("line_id") < lo + step))
         .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"slice={i}")))


def test_word_count_over_several_micro_batches(spark, small, scratch):
    src = os.path.join(scratch, "lines")
    _split_lines(spark, small, src)
    job = os.path.join(scratch, "job")
    stream = spark.readStream.schema(read_table(spark, small, "text_lines").schema) \
        .option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(src)
    word_jobs.run_flagged_word_count(spark, stream, job)
    batches = spark.read.parquet(os.path.join(job, "partials")).select("batch_id").distinct().count()
    assert batches == 3
    assert spark_rows(word_jobs.read_flagged_word_count(spark, job)) == \
        spark_rows(text.sql_flagged_word_count(spark, small))


def test_copies_in_a_later_drain_are_dropped(spark, small, scratch):
    """Two drains of one job, the second holding copies of lines the first
    already counted: the copies stay out."""
    lines = read_table(spark, small, "text_lines")
    src, job = os.path.join(scratch, "lines"), os.path.join(scratch, "job")
    cut = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    first = lines.filter(F.col("line_id") <= cut)
    latest = first.orderBy(F.desc("received_at"), F.desc("line_id")).limit(5)
    first.coalesce(1).write.parquet(os.path.join(src, "slice=0"))
    schema = lines.schema
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true") \
        .parquet(src)
    word_jobs.run_flagged_word_count(spark, stream(), job)
    (lines.filter(F.col("line_id") > cut).unionByName(latest)
     .coalesce(1).write.parquet(os.path.join(src, "slice=1")))
    word_jobs.run_flagged_word_count(spark, stream(), job)
    batches = spark.read.parquet(os.path.join(job, "partials")).select("batch_id").distinct()
    assert batches.count() == 2
    assert spark_rows(word_jobs.read_flagged_word_count(spark, job)) == \
        spark_rows(text.sql_flagged_word_count(spark, small))


def test_previews_and_running_total_are_stored(spark, medium, scratch):
    # sf0.01 is the smallest table set that holds blacklisted tokens
    src = os.path.join(scratch, "lines")
    _split_lines(spark, medium, src)
    job = os.path.join(scratch, "job")
    stream = spark.readStream.schema(read_table(spark, medium, "text_lines").schema) \
        .option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(src)
    word_jobs.run_flagged_word_count(spark, stream, job)
    preview = word_jobs.read_preview(spark, job)
    assert preview.groupBy("batch_id", "batch_start").count().agg(F.max("count")).first()[0] <= 20
    got = spark_rows(word_jobs.read_running_blacklist_total(spark, job))
    assert got == spark_rows(text.running_blacklist_total(spark, medium))


def test_custom_statement_runs_on_every_micro_batch(spark, small, scratch):
    src = os.path.join(scratch, "lines")
    _split_lines(spark, small, src)
    stream = spark.readStream.schema(read_table(spark, small, "text_lines").schema) \
        .option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(src)
    job = os.path.join(scratch, "job")
    word_jobs.run_batch_sql(spark, stream, job,
                            "SELECT count(*) AS tokens, count(DISTINCT line_id) AS lines FROM words")
    got = word_jobs.read_batch_sql(spark, job)
    assert got.agg(F.sum("tokens")).first()[0] == text.tokenize_lines(spark, small).count()


def test_recorded_events_feed_the_progress_queries(spark, small, scratch):
    from skein.plans import progress
    from skein.streaming.lifecycle import LifecycleRecorder
    with LifecycleRecorder(spark, os.path.join(scratch, "progress_events.parquet"), 0.5) as rec:
        word_jobs.run_interval_word_count(spark, line_table_stream(spark, small),
                                          os.path.join(scratch, "wc"))
        time.sleep(3)
        # What a job killed at this point would leave behind.
        assert {"started", "progress"} <= {r.event_type for r in rec.events().collect()}
    runs = progress.query_run_history(spark, scratch).collect()
    assert len(runs) == 1 and runs[0].started_at is not None and not runs[0].failed
    typed = progress.typed_progress(spark, scratch).collect()
    assert typed and all(r.num_input_rows is not None for r in typed)
    assert sum(r.num_input_rows for r in typed) == read_table(spark, small, "text_lines").count()


def test_compaction_keeps_counts(spark, small, scratch):
    src = os.path.join(scratch, "lines")
    _split_lines(spark, small, src)
    job = os.path.join(scratch, "job")
    schema = read_table(spark, small, "text_lines").schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1") \
            .option("recursiveFileLookup", "true").parquet(src)

    word_jobs.run_interval_word_count(spark, stream(), job, trigger={"availableNow": True})
    before = spark_rows(word_jobs.read_interval_word_count(spark, job))
    upto = word_jobs.compact_counts(spark, job, word_jobs.INTERVAL_KEYS)
    assert upto >= 2
    assert spark_rows(word_jobs.read_interval_word_count(spark, job)) == before
    total = sum(r[-1][1] for r in before)
    lines = read_table(spark, small, "text_lines")
    last = lines.agg(F.max("received_at")).first()[0]
    # a late redelivery of known lines adds nothing; new lines add their tokens
    lines.orderBy(F.desc("received_at")).limit(5).write.parquet(os.path.join(src, "slice=8"))
    word_jobs.run_interval_word_count(spark, stream(), job)
    assert word_jobs.read_interval_word_count(spark, job).agg(F.sum("total")).first()[0] == total
    fresh = spark.createDataFrame([(10 ** 12, "relay", last, last, "x y z")], schema)
    fresh.write.parquet(os.path.join(src, "slice=9"))
    word_jobs.run_interval_word_count(spark, stream(), job)
    assert word_jobs.read_interval_word_count(spark, job).agg(F.sum("total")).first()[0] == total + 3


@pytest.fixture(scope="module")
def in_files(spark, small, tmp_path_factory):
    """The stream tables as folders of three part files whose rows are in no order."""
    root = str(tmp_path_factory.mktemp("parts"))
    for name in ("text_lines", "topic_records"):
        rows = read_table(spark, small, name)
        rows.repartition(3, F.rand(5)).write.parquet(os.path.join(root, f"{name}.parquet"))
    for name in ("topic_partitions", "offset_commits"):
        read_table(spark, small, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_keyed_table_is_merged_between_unordered_micro_batches(spark, small, in_files, scratch):
    upsert.run_keyed_upsert(spark, record_table_stream(spark, in_files, files_per_batch=1), scratch,
                            merge_every=2)
    want = spark_rows(records.keyed_table_upsert(spark, small).select(*upsert.COLUMNS))
    assert os.listdir(os.path.join(scratch, "base")) == ["version=1"]
    assert spark_rows(upsert.read_keyed_table(spark, scratch)) == want
    # A version whose write has not finished is not read.
    os.makedirs(os.path.join(scratch, "base", "version=2"))
    assert spark_rows(upsert.read_keyed_table(spark, scratch)) == want
    assert upsert.compact(spark, scratch) == 2
    assert spark_rows(upsert.read_keyed_table(spark, scratch)) == want


def test_continuous_job_runs_until_stopped(spark, small, scratch):
    query = word_jobs.run_interval_word_count(spark, line_table_stream(spark, small), scratch,
                                              trigger={"processingTime": "1 second"}, wait=False)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark_rows(word_jobs.read_interval_word_count(spark, scratch)) == \
        spark_rows(text.interval_word_count(spark, small))


def test_kafka_options_from_start_offsets(spark):
    starts = spark.createDataFrame([("a", 0, 5), ("a", 1, 7), ("b", 0, 0)],
                                   "topic string, partition int, start_offset long")
    options = kafka_options("host:9092", starts=starts)
    assert options["assign"] == '{"a": [0, 1], "b": [0]}'
    assert options["startingOffsets"] == '{"a": {"0": 5, "1": 7}, "b": {"0": 0}}'
    assert options["failOnDataLoss"] == "true" and "subscribe" not in options


def test_messages_without_key_are_spread(spark):
    rows = spark.range(200).select(F.expr("pmod(id, 1)").alias("zero"), "id")
    parts = rows.select(key_partition(F.lit(None).cast("binary"), F.col("id"), 4).alias("p"))
    assert parts.distinct().count() == 4
