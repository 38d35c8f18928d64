"""Steps that hold a task's rows in memory get more tasks as their input grows."""

import os

from skein.operators import common
from skein.plans import migration, records
from skein.sources.streams import line_table_stream
from skein.sources.tables import read_table
from skein.streaming import word_jobs


def holding(df, folder):
    """Number of tasks that wrote the files of one topic, the one with the most."""
    files = df.sparkSession.read.parquet(folder).selectExpr("topic", "_metadata.file_path AS file").distinct()
    return files.groupBy("topic").count().agg({"count": "max"}).first()[0]


def test_new_logs_are_written_by_tasks_of_bounded_size(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 100)
    rows, target = read_table(spark, small, "topic_records"), os.path.join(scratch, "new")
    migration.migrate(rows, read_table(spark, small, "offset_commits"), target)
    assert rows.count() > 1500 and holding(rows, f"{target}/records") > 10


def test_fields_are_dealt_out_before_copies_are_sought(spark, small, monkeypatch):
    plans = []
    monkeypatch.setattr(records, "materialize", lambda df: plans.append(df) or df)
    records.topic_field_report(spark, small)
    before = plans[0]._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_NUM")[1]
    assert "Generate" in before and "Aggregate" not in before


def test_words_are_counted_by_tasks_of_bounded_size(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(common, "TASK_ROWS", 100)
    word_jobs.run_interval_word_count(spark, line_table_stream(spark, small), scratch, 30)
    assert all(len(spark.read.parquet(f"{scratch}/{stored}").inputFiles()) > 10 for stored in ("partials", "preview"))
