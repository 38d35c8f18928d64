"""Queries without an SQL statement, checked against brute force in Python or their laws."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skein.plans import outbox, progress, records, sql_text
from skein.plans.records import write_record_log
from tests.oracle import duck


def _raw_records(root):
    t = pq.read_table(os.path.join(root, "topic_records.parquet")).to_pylist()
    return {(r["topic"], r["partition"], r["offset"]): r for r in t}


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _java_split(line):
    if line == "":
        return [""]
    s = line.rstrip(" ")
    return s.split(" ") if s else []


def test_decode_records_brute_force(spark, small):
    raw = _raw_records(small)
    got = records.decode_records(spark, small).collect()
    assert len(got) == len(raw)
    for r in got:
        src = raw[(r.topic, r.partition, r.offset)]
        key = src["key"]
        assert r.key_text == _text(key)
        want_int = int.from_bytes(key, "big", signed=True) if key is not None and len(key) == 4 else None
        assert r.key_int == want_int
        assert r.value_text == _text(src["value"])
        assert r.value_bytes == (None if src["value"] is None else len(src["value"]))


def test_record_log_text_is_in_partition_and_offset_order(spark, small, scratch):
    lines_df = records.record_log_lines(spark, small)
    write_record_log(lines_df, os.path.join(scratch, "log"))
    raw = _raw_records(small)
    for topic in {k[0] for k in raw}:
        files = sorted(glob.glob(os.path.join(scratch, "log", f"topic={topic}", "part-*")))
        text = "".join(open(f, encoding="utf-8", newline="").read() for f in files)
        keys = sorted(k for k in raw if k[0] == topic)
        want = ["record: " + (_text(raw[k]["value"]) if raw[k]["value"] is not None else "null")
                for k in keys]
        assert text == "".join(w + "\n" for w in want)


def test_topic_word_count_brute_force(spark, small):
    raw = _raw_records(small)
    want = {}
    for (topic, _, _), r in raw.items():
        if topic != "chat-lines" or r["value"] is None:
            continue
        ts = r["timestamp"]
        span = int(ts.timestamp()) // 600 * 600
        for w in _java_split(_text(r["value"])):
            want[(span, w)] = want.get((span, w), 0) + 1
    got = {(int(r.span_start.timestamp()), r.word): r.total
           for r in records.topic_word_count(spark, small).collect()}
    assert got == want


def test_keyed_publish_laws(spark, medium):
    pub = outbox.keyed_publish(spark, medium)
    msgs = outbox.messages(spark, medium)
    assert pub.count() == msgs.count()
    keyed = pub.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.count_distinct("partition").alias("n"))
    assert keyed.filter("n > 1").count() == 0
    joined = pub.join(msgs.select("msg_id", "created_at"), "msg_id")
    rows = sorted(joined.collect(), key=lambda r: (r.topic, r.partition, r.created_at, r.msg_id))
    expected = {}
    for r in rows:
        k = (r.topic, r.partition)
        assert r.offset == expected.get(k, 0)
        expected[k] = r.offset + 1
    assert set(r.partition for r in rows) <= {0, 1}


def test_round_trip_is_lossless(spark, medium):
    assert outbox.record_round_trip(spark, medium).filter(~F.col("same")).count() == 0


def test_percentiles_within_one_percent_of_rank(spark, medium):
    exact = {(r[0], r[1].replace(tzinfo=None)): r[2] for r in
             duck(medium).execute(sql_text("batch_duration_percentiles_exact")).fetchall()}
    got = progress.batch_duration_percentiles_approx(spark, medium).collect()
    assert len(got) == len(exact)
    for r in got:
        durations = exact[(r.query_name, r.hour_start.replace(tzinfo=None))]
        n = len(durations)
        assert r.n_batches == n
        slack = max(1, int(0.01 * n))
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert v in durations
            target = max(1, -(-int(p * n * 1000) // 1000))
            ranks = [i + 1 for i, d in enumerate(durations) if d == v]
            assert min(abs(k - target) for k in ranks) <= slack, (p, v, target)


def test_distinct_keys_within_bounds(spark, medium):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in
             duck(medium).execute(sql_text("distinct_keys_per_partition_exact")).fetchall()}
    for r in records.distinct_keys_per_partition_approx(spark, medium).collect():
        n, keys = exact[(r.topic, r.partition)]
        assert r.n_records == n
        if keys < 100:
            assert r.approx_keys == keys
        else:
            assert abs(r.approx_keys - keys) <= 0.05 * keys
