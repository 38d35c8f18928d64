"""The watermark job drops lines sent before the watermark and closes windows it passes."""

import datetime as dt
import os

from skein import schemas
from skein.operators.publish import generate_messages
from skein.streaming import word_jobs

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _minute(m, s=0):
    return BASE + dt.timedelta(minutes=m, seconds=s)


def test_watermark_drops_late_lines_and_closes_windows(spark, scratch):
    src = os.path.join(scratch, "lines")
    arrivals = [
        [(1, "r", _minute(0), _minute(0), "a b"), (2, "r", _minute(0), _minute(30), "a"),
         (2, "r", _minute(0), _minute(30), "a")],          # line 2 delivered twice
        [(4, "r", _minute(31), _minute(25), "b")],
        [(3, "r", _minute(95), _minute(1), "late"), (5, "r", _minute(95), _minute(90), "c")],
    ]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schemas.TEXT_LINE).coalesce(1).write.parquet(
            os.path.join(src, f"arrival={i}"))
    stream = (spark.readStream.schema(schemas.TEXT_LINE).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(src))
    job = os.path.join(scratch, "job")
    word_jobs.run_event_time_word_count(spark, stream, job)
    got = {(r.window_start.astimezone(dt.timezone.utc), r.word): r.total
           for r in word_jobs.read_event_time_word_count(spark, job).collect()}
    assert got == {(_minute(0), "a"): 1, (_minute(0), "b"): 1, (_minute(30), "a"): 1,
                   (_minute(25), "b"): 1}


def test_generated_messages_are_reproducible(spark):
    msgs = generate_messages(spark, 1000, "topicA", seed=7, n_slices=4)
    first = sorted((r.msg_id, r.key, r.body) for r in msgs.collect())
    again = sorted((r.msg_id, r.key, r.body) for r in msgs.collect())
    assert first == again
    assert [k for _, k, _ in first] == list(range(1000))
    assert len({b for _, _, b in first}) == 1000
    assert all(len(b) == 36 and b.count("-") == 4 for _, _, b in first)


def test_messages_per_topic_cover_every_key_once(spark):
    import datetime as dt
    import re
    from pyspark.sql import functions as F
    from skein.operators.publish import GENERATE_SLICE_KEYS, generate_messages_per_topic
    at = dt.datetime(2026, 3, 1, 12, 0)
    hot = 2 * GENERATE_SLICE_KEYS + 7
    counts = spark.createDataFrame(
        [("hot", hot, at), ("cold", 3, at), ("empty", 0, at), (None, 2, at), ("one", 1, None)],
        "topic string, count bigint, created_at timestamp")
    msgs = generate_messages_per_topic(counts, seed=3, n_tasks=4)
    per_task = [n for n in msgs.withColumn("p", F.spark_partition_id()).groupBy("p").count()
                .select("count").toPandas()["count"]]
    assert len(per_task) > 1 and max(per_task) < hot
    rows = msgs.select("msg_id", "topic", "key", "body").toPandas()
    assert len(rows) == hot + 3 + 2 + 1
    assert sorted(rows["msg_id"]) == list(range(len(rows)))
    for topic, n in [("hot", hot), ("cold", 3), ("one", 1)]:
        assert sorted(rows[rows["topic"] == topic]["key"]) == list(range(n))
    assert sorted(rows[rows["topic"].isna()]["key"]) == [0, 1]
    uuid4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert rows["body"].map(lambda b: bool(uuid4.match(b))).all()
    assert rows["body"].nunique() == len(rows)
    again = generate_messages_per_topic(counts, seed=3, n_tasks=2).select("msg_id", "body").toPandas()
    assert dict(zip(again["msg_id"], again["body"])) == dict(zip(rows["msg_id"], rows["body"]))
