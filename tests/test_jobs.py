"""The record archive, and the jobs that watch deliveries, lists, text files and relays."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skein.plans import text
from skein.sources.archive import read_blocks, read_index, read_ranges, write_archive
from skein.sources.streams import line_stream, line_table_stream
from skein.sources.tables import read_table
from skein.streaming import capped, delivery, relay_summaries, text_files, word_jobs
from tests.oracle import spark_rows


def at(seconds):
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=seconds)


# ---------------------------------------------------------------- archive and capped batches

@pytest.fixture(scope="module")
def archived(spark, small, tmp_path_factory):
    """An archive in blocks of 100 records, written as several files."""
    path = str(tmp_path_factory.mktemp("archive") / "a")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_archive(read_table(spark, small, "topic_records"), path, 100)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return path


def test_archive_holds_every_record_once_unchanged(spark, small, archived):
    records = read_table(spark, small, "topic_records")
    assert spark_rows(spark.read.parquet(f"{archived}/records")) == spark_rows(records.distinct())
    index = read_index(spark, archived)
    assert index.select(F.explode("files")).distinct().count() > 1
    everything = read_ranges(spark, archived, index.groupBy("topic", "partition").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")))
    assert everything.count() == records.distinct().count()


def test_a_batch_reads_its_own_files_and_offsets_only(spark, archived):
    index = read_index(spark, archived).filter("block = 0")
    batch = read_blocks(spark, archived, 0)
    assert batch.count() == index.agg(F.sum("n_records")).first()[0]
    assert batch.groupBy("topic", "partition").count().filter("count > 100").isEmpty()
    one = index.filter("topic = 'payments' AND partition = 0")
    got = read_ranges(spark, archived, one)
    assert len(got.inputFiles()) == len(one.first().files) < len(spark.read.parquet(f"{archived}/records").inputFiles())
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = read_ranges(spark, archived, one)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(offset" in plan and "LessThan(offset" in plan
    assert read_ranges(spark, archived, one.filter("false")).count() == 0


def test_capped_batches_go_on_after_a_stop_and_a_crash(spark, archived, scratch):
    seen = defaultdict(int)

    def process(records, batch_id):
        if batch_id == 2 and not seen[2]:
            seen[2] = -1
            raise RuntimeError("crash before the commit")
        seen[batch_id] = records.count()

    assert capped.run_capped_batches(spark, archived, scratch, process, most=2) == 2
    with pytest.raises(RuntimeError):
        capped.run_capped_batches(spark, archived, scratch, process)
    capped.run_capped_batches(spark, archived, scratch, process)
    assert capped.run_capped_batches(spark, archived, scratch, process) == 0
    index = read_index(spark, archived)
    assert dict(seen) == {r.block: r["sum(n_records)"] for r in index.groupBy("block").sum("n_records").collect()}
    assert capped.read_committed(spark, scratch).agg(F.sum("n_records")).first()[0] == sum(seen.values())


# ---------------------------------------------------------------- watch list and blacklist state

def test_words_are_judged_by_the_list_of_their_time(spark, scratch):
    """Made-up lines: the word is listed at second 100, between the two runs of the job."""
    source, listed = os.path.join(scratch, "lines"), []
    schema = "line_id long, source string, received_at timestamp, sent_at timestamp, line string"

    def arrive(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        entries = spark.createDataFrame([*listed, (None, at(0))], "word string, added_at timestamp")
        word_jobs.run_watched_word_count(spark, line_stream(spark, source), scratch, lambda: entries)

    arrive((1, "r", at(10), at(9), "bad good"))
    listed += [("bad", at(100)), ("bad", at(150))]
    arrive((2, "r", at(121), at(99), "bad"), (3, "r", at(122), at(100), "bad"), (4, "r", at(123), None, "bad bad"),
           (1, "r", at(10), at(9), "bad good"))
    got = {(r.batch_start, r.word, r.blackListed): r.total for r in word_jobs.read_flagged_word_count(spark, scratch).collect()}
    assert got == {(at(10), "bad", False): 1, (at(10), "good", False): 1, (at(120), "bad", False): 1,
                   (at(120), "bad", True): 3}


def test_blacklist_totals_go_on_from_their_state(spark, medium, scratch):
    lines = read_table(spark, medium, "text_lines")
    source, job = os.path.join(scratch, "lines"), os.path.join(scratch, "job")
    noon = F.lit("2026-03-03").cast("timestamp")
    written = []
    for part in (lines.filter(F.col("received_at") < noon), lines.filter(F.col("received_at") >= noon),
                 lines.filter("line = ''").limit(1)):
        part.coalesce(1).write.mode("append").parquet(source)
        word_jobs.run_blacklist_totals(spark, line_stream(spark, source), job)
        written.append(spark.read.parquet(f"{job}/changes").count())
    words = text.blacklist_flag(spark, medium).filter("blackListed").groupBy("word").count()
    assert spark_rows(word_jobs.read_blacklist_totals(spark, job)) == spark_rows(words)
    assert written[0] < written[1] == written[2]


# ---------------------------------------------------------------- deliveries

def test_each_missing_message_is_reported_once(spark, scratch):
    """Made-up messages: 1 seen in time and again, 2 seen late, 3 never, 4 published twice."""
    def stream(name, schema):
        return spark.readStream.schema(schema).parquet(os.path.join(scratch, name))

    def run(sent, seen):
        spark.createDataFrame(sent, "msg_id long, topic string, created_at timestamp").write.mode("append") \
            .parquet(os.path.join(scratch, "sent"))
        spark.createDataFrame(seen, "msg_id long, seen_at timestamp").write.mode("append") \
            .parquet(os.path.join(scratch, "seen"))
        delivery.run_delivery_watch(spark, stream("sent", "msg_id long, topic string, created_at timestamp"),
                                    stream("seen", "msg_id long, seen_at timestamp"), scratch)
        return sorted(r.msg_id for r in delivery.read_unconfirmed(spark, scratch).collect())

    run([(1, "t", at(0)), (2, "t", at(0)), (4, "t", at(2)), (4, "t", at(2))], [(1, at(15)), (1, at(5)), (2, at(6))])
    assert run([(3, "t", at(1)), (None, "", at(200))], [(None, at(200)), (4, at(3))]) == [2, 3]
    assert run([(None, "", at(400))], [(None, at(400))]) == [2, 3]
    matches = spark.read.parquet(os.path.join(scratch, "matches")).filter("msg_id IN (2, 3)")
    assert matches.count() == 2
    got = {r.msg_id: (r.seen_at, r.status) for r in delivery.read_deliveries(spark, scratch).collect()}
    assert got == {1: (at(5), "confirmed"), 2: (at(6), "late"), 3: (None, "lost"), 4: (at(3), "confirmed")}


# ---------------------------------------------------------------- text files

def test_lines_keep_their_numbers_across_blocks_and_runs(spark, scratch):
    folder, job = os.path.join(scratch, "in"), os.path.join(scratch, "job")
    os.makedirs(os.path.join(folder, "deep"))
    texts = {"a.txt": "x\r\n\n\n  y \rz", "deep/b.txt": "".join(f"{i}\n" + "\n" * (i % 3) for i in range(20_000)),
             "empty.txt": "", "é b.txt": "ü\n"}

    def put(name):
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write(texts[name])

    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        for run, names in enumerate((["a.txt", "deep/b.txt"], ["empty.txt", "é b.txt"], []), 1):
            for name in names:
                put(name)
            text_files.run_text_ingest(spark, text_files.text_file_stream(spark, folder), job, run)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = defaultdict(list)
    for r in text_files.read_text_lines(spark, job).orderBy("file", "line_no").collect():
        got[r.file.rsplit("/", 1)[1]].append((r.line_no, r.line, r.run))
    want = [re.split("\r\n|\n|\r", t.removesuffix("\n")) for t in texts.values()]
    assert [line for _, line, _ in got["a.txt"]] == want[0]
    assert got["b.txt"] == [(i, line, 1) for i, line in enumerate(want[1])]
    assert len(got) == 3 and [v for k, v in got.items() if k not in ("a.txt", "b.txt")] == [[(0, "ü", 2)]]


# ---------------------------------------------------------------- relay summaries


def test_summary_jobs_on_no_lines(spark, scratch):
    spark.createDataFrame([], "line_id long, source string, received_at timestamp, sent_at timestamp, line string") \
        .write.parquet(os.path.join(scratch, "text_lines.parquet"))
    relay_summaries.run_relay_summaries(spark, line_table_stream(spark, scratch), os.path.join(scratch, "job"))
    assert relay_summaries.read_relay_report(spark, os.path.join(scratch, "job")).collect() == []
