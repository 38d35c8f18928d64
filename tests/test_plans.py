"""Plan shape: built-in expressions only, partial aggregation, checked broadcasts,
top-k cut before the shuffle, filters and projections pushed into the scan."""

from skein.operators.common import checked_broadcast
from skein.plans import records, text
from skein.sources.tables import read_table
from skein.streaming.word_jobs import new_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_counts_stay_in_the_jvm_with_one_partial_aggregate(spark, small):
    plan = _plan(text.sql_flagged_word_count(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_count" in plan


def test_watch_list_is_broadcast(spark, small):
    assert "BroadcastHashJoin" in _plan(text.blacklist_join(spark, small))


def test_top_words_are_cut_before_the_shuffle(spark, small):
    plan = _plan(text.count_preview(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_topic_filter_and_columns_reach_the_scan(spark, small):
    plan = _plan(records.topic_word_count(spark, small))
    assert "EqualTo(topic,chat-lines)" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary,timestamp" in plan
    assert "headers" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_broadcast_is_bounded_by_rows_and_measured_bytes(spark):
    # Two rows of (text, bigint): 8 bytes of row header and two 8-byte slots
    # each, plus the UTF-8 text ("é" is two bytes): 24 + 2 and 24 + 1.
    side = spark.createDataFrame([("é", 1), ("a", None)], "w string, n bigint")
    assert checked_broadcast(side) is not side
    assert checked_broadcast(side, max_bytes=51) is not side
    assert checked_broadcast(side, max_bytes=50) is side
    assert checked_broadcast(side, max_rows=1) is side


def test_broadcast_check_handles_nulls_nested_values_and_empty_sides(spark):
    nested = spark.createDataFrame(
        [(None, None, None), (b"xyz", [1, 2], {"k": "v"})],
        "b binary, a array<int>, m map<string,string>")
    assert checked_broadcast(nested) is not nested
    long_text = spark.createDataFrame([("x" * 10_000,)], "w string")
    assert checked_broadcast(long_text, max_bytes=10_000) is long_text
    empty = spark.createDataFrame([], "w string")
    assert checked_broadcast(empty) is not empty


def test_copies_of_lines_are_dropped_without_a_sort(spark, small, scratch):
    with new_lines(read_table(spark, small, "text_lines"), scratch, 0) as fresh:
        assert "HashAggregate" in _plan(fresh) and "SortAggregate" not in _plan(fresh)
