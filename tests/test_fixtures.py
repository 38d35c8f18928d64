"""Hand-built inputs with odd rows: tokeniser edge cases, key codecs, three
batches of lines and a ledger with faults."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skein import schemas
from skein.functions.codecs import be4_to_int, int_to_be4, utf8_text
from skein.operators.words import explode_tokens, flag_by_table, flag_words
from skein.plans import ledger, text

TOKEN_CASES = [
    ("", [""]),
    (" ", []),
    ("   ", []),
    (" a", ["", "a"]),
    ("a  a", ["a", "", "a"]),
    ("a a  ", ["a", "a"]),
    ("a\ta", ["a\ta"]),
    ("A a", ["A", "a"]),
    ("3 5 35 3,", ["3", "5", "35", "3,"]),
    ("a\u00a0b c", ["a\u00a0b", "c"]),
    (None, []),
]


def _lines(spark, rows):
    return spark.createDataFrame([(i, line) for i, line in enumerate(rows)],
                                 "line_id long, line string")


def test_tokeniser_matches_java_split(spark):
    df = _lines(spark, [c[0] for c in TOKEN_CASES])
    got = {}
    for r in explode_tokens(df).orderBy("line_id", "pos").collect():
        got.setdefault(r.line_id, []).append(r.word)
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got.get(i, []) == want, TOKEN_CASES[i]


def test_tokens_rejoin_to_the_trimmed_line(spark):
    df = _lines(spark, [c[0] for c in TOKEN_CASES if c[0] is not None])
    joined = (explode_tokens(df).groupBy("line_id")
              .agg(F.array_join(F.sort_array(F.collect_list(F.struct("pos", "word")))
                                .getField("word"), " ").alias("j")))
    back = {r.line_id: r.j for r in joined.collect()}
    for i, (line, toks) in enumerate(c for c in TOKEN_CASES if c[0] is not None):
        if toks:
            assert back[i] == line.rstrip(" ")


def test_flags_list_and_table_agree(spark):
    df = explode_tokens(_lines(spark, ["3 5 35 3,", "03 5 a", ""]))
    # The watch table repeats "3" and holds a null; it must act like the list ["3", "5"].
    watch = spark.createDataFrame([("3",), ("3",), ("5",), (None,)], "word string")
    by_list = flag_words(df).select("line_id", "pos", F.col("blackListed").alias("f"))
    by_table = flag_by_table(df, watch).select("line_id", "pos", F.col("listed").alias("f"))
    assert sorted(by_list.collect()) == sorted(by_table.collect())
    assert by_table.count() == df.count()
    flagged = sorted((r.line_id, r.pos) for r in by_list.filter("f").collect())
    assert flagged == [(0, 0), (0, 1), (1, 1)]


KEY_CASES = [(0, "00000000"), (42, "0000002A"), (200, "000000C8"), (-1, "FFFFFFFF"),
             (2147483647, "7FFFFFFF"), (-2147483648, "80000000"), (None, None)]


def test_int_keys_round_trip(spark):
    df = spark.createDataFrame([(k,) for k, _ in KEY_CASES], "k int")
    rows = df.select("k", F.hex(int_to_be4("k")).alias("h"),
                     be4_to_int(int_to_be4("k")).alias("back"),
                     utf8_text(int_to_be4("k")).alias("t")).collect()
    for r, (k, h) in zip(rows, KEY_CASES):
        assert r.h == h and r.back == k
    assert rows[1].t == "\x00\x00\x00*"
    assert rows[2].t == "\x00\x00\x00�"


def test_other_key_lengths_have_no_int(spark):
    df = spark.createDataFrame([(b"\x00\x2a",), (b"abcde",), (b"",)], "b binary")
    assert [r[0] for r in df.select(be4_to_int("b")).collect()] == [None, None, None]


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def _write(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))


def test_three_batches_reset_counts_and_keep_a_running_total(spark, scratch):
    batches = [["1 2 3", "3 5 a"], ["a  3 ", "", "   "], ["b"]]
    rows, lid = [], 0
    for b, lines in enumerate(batches):
        for line in lines:
            t = _ts(f"2026-03-02T00:00:{b * 10 + 1:02d}")
            rows.append((lid, "relay", t, t, line))
            lid += 1
    rows.append(rows[0])  # a repeated delivery of line 0
    _write(spark, scratch, "text_lines", rows, schemas.TEXT_LINE)
    counts = {}
    for r in text.sql_flagged_word_count(spark, scratch).collect():
        counts.setdefault(r.batch_start.second // 10, {})[r.word] = r.total
    assert counts == {0: {"1": 1, "2": 1, "3": 2, "5": 1, "a": 1},
                      1: {"": 2, "3": 1, "a": 1}, 2: {"b": 1}}
    totals = [(r.hits, r.running_total) for r in
              text.running_blacklist_total(spark, scratch).orderBy("batch_start").collect()]
    assert totals == [(3, 3), (1, 4), (0, 4)]


def test_ledger_with_faults(spark, scratch):
    t = _ts("2026-03-02T00:00:00")
    led = [("g0", b, "topicA", 0, f, u, n, t) for b, f, u, n in
           [(0, 0, 3, 3), (1, 3, 3, 0), (2, 3, 5, 2), (3, 6, 8, 2), (4, 7, 9, 2)]]
    led.append(led[2])  # a replayed write
    _write(spark, scratch, "offset_commits", led, schemas.LEDGER)
    _write(spark, scratch, "topic_partitions",
           [("topicA", 0, 1, [1], 0, 12, "delete", t)], schemas.TOPIC_PARTITION)
    recs = [("topicA", 0, o, None, b"v", t, 0, None) for o in range(12)]
    _write(spark, scratch, "topic_records", recs, schemas.RECORD)
    labels = [r.label for r in ledger.offset_audit(spark, scratch).orderBy("batch_id").collect()]
    assert labels == ["first", "ok", "ok", "gap", "overlap"]
    lag = ledger.consumer_lag(spark, scratch).first()
    assert (lag.committed, lag.lag) == (9, 3)
    resumed = ledger.resume_from_committed(spark, scratch, group_id="g0")
    assert sorted(r.offset for r in resumed.collect()) == [9, 10, 11]
    missed = ledger.missed_records_from_gaps(spark, scratch).collect()
    assert [(r.offset, r.gap_batch) for r in missed] == [(5, 3)]


@pytest.mark.parametrize("cap", [1, 3, 5])
def test_capped_batches_tile_each_partition(spark, scratch, cap):
    from skein.operators.offsets import capped_batches
    # offsets with holes, repeated deliveries removed upstream
    offs = [0, 1, 2, 5, 6, 9, 10, 11, 20]
    df = spark.createDataFrame([("t", 0, o) for o in offs], "topic string, partition int, offset long")
    got = {r.offset: r.batch_id for r in capped_batches(df, cap).collect()}
    assert got == {o: i // cap for i, o in enumerate(offs)}


def test_ledger_count_check_finds_wrong_counts(spark, scratch):
    t = _ts("2026-03-02T00:00:00")
    # batch 1 claims 4 records where only offsets 3 and 5 exist; batch 2 is right
    led = [("g0", 0, "topicA", 0, 0, 3, 3, t), ("g0", 1, "topicA", 0, 3, 6, 4, t),
           ("g0", 2, "topicA", 0, 6, 6, 0, t)]
    _write(spark, scratch, "offset_commits", led, schemas.LEDGER)
    recs = [("topicA", 0, o, None, b"v", t, 0, None) for o in (0, 1, 2, 3, 5, 3)]
    _write(spark, scratch, "topic_records", recs, schemas.RECORD)
    rows = ledger.ledger_count_check(spark, scratch).collect()
    assert [(r.batch_id, r.n_records, r.present, r.difference) for r in rows] == [(1, 4, 2, 2)]


def test_one_record_round_trip(spark):
    df = spark.createDataFrame([(42, "test-message")], "key int, body string")
    from skein.functions.codecs import utf8_bytes
    enc = df.select(int_to_be4("key").alias("k"), utf8_bytes("body").alias("v"))
    back = enc.select(be4_to_int("k").alias("key"), utf8_text("v").alias("body")).collect()
    assert [(r.key, r.body) for r in back] == [(42, "test-message")]
