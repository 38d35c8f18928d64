"""The streaming word-count jobs.

Lines arrive with an arrival time ``received_at``.  Micro-batches do not line
up with the reporting intervals, so each micro-batch stores its partial counts
per (interval, word) in its own partition of a partials table; the stored
result is the sum of the partials.  Rewriting a partition is idempotent, so a
micro-batch re-run after a failure never counts twice, and the partials table
plus the checkpoint are all the state a restart needs.

A line delivered again counts once.  Copies share their arrival time, so the ids of counted
lines are stored by arrival hour, and a micro-batch only looks at the hours it holds.  Lines
may arrive in any order and at any delay.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import WORD_LIST_3_5, in_word_list, tokens
from skein.functions.timebuckets import bucket_index, epoch_floor
from skein.operators.common import checked_broadcast, prefix_sum, spread
from skein.operators.words import explode_tokens, top_words
from skein.streaming.once import folder_names, path_exists, unseen
from skein.streaming.runner import DRAIN, run_foreach_batch

log = logging.getLogger("skein.streaming.words")


def new_lines(batch: DataFrame, job_dir: str, batch_id: int, *more: str) -> AbstractContextManager[DataFrame]:
    """The lines of a micro-batch that no earlier one counted, each once: line_id, received_at,
    line and the columns ``more``.  See ``once.unseen``."""
    return unseen(batch.select("line_id", "received_at", "line", *more), f"{job_dir}/seen", batch_id,
                  ["line_id"], F.floor(F.unix_seconds("received_at") / 3600))


def _write_partial(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))


def _preview(df: DataFrame, by: str, n: int, label: str, path: str, batch_id: int) -> None:
    """Store the first ``n`` counts of every interval of a micro-batch (most
    frequent first, ties by word) in a preview table, and log them at INFO."""
    top = top_words(spread(df, [by], df.count()), [by], n)
    _write_partial(top, path, batch_id)
    if log.isEnabledFor(logging.INFO):
        rows = df.sparkSession.read.parquet(f"{path}/batch_id={batch_id}").orderBy(by, "rank")
        for r in rows.collect():
            log.info("%s batch %d %s", label, batch_id, r.asDict())


def run_interval_word_count(spark: SparkSession, lines: DataFrame, job_dir: str,
                            interval_seconds: int = 30, preview_rows: int = 10,
                            trigger: dict | None = None, wait: bool = True):
    """Count each word per ``interval_seconds`` arrival interval into
    ``job_dir/partials`` and log up to ``preview_rows`` counts per interval.
    Returns the streaming query, still running if ``wait`` is off."""
    partials, preview = f"{job_dir}/partials", f"{job_dir}/preview"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        with new_lines(batch, job_dir, batch_id) as fresh:
            src = fresh.select(epoch_floor("received_at", interval_seconds).alias("interval_start"),
                               "line")
            words = explode_tokens(src, keep=("interval_start",), with_pos=False)
            _write_partial(spread(words, ["interval_start", "word"], words.count())
                           .groupBy("interval_start", "word").agg(F.count(F.lit(1)).alias("total")),
                           partials, batch_id)
            counts = batch.sparkSession.read.parquet(f"{partials}/batch_id={batch_id}")
            _preview(counts, "interval_start", preview_rows, "word-count", preview, batch_id)

    return run_foreach_batch(lines, per_batch, f"{job_dir}/checkpoint", "interval_word_count",
                             trigger, wait)


def _summed(spark: SparkSession, job_dir: str, keys: list[str]) -> DataFrame:
    """Partial counts summed per ``keys``: the latest complete version of the compacted totals
    plus the partials of later micro-batches."""
    partials = spark.read.parquet(f"{job_dir}/partials")
    parts = partials.select(*keys, "total")
    done = [int(name.removeprefix("upto=")) for name in folder_names(spark, f"{job_dir}/totals")
            if path_exists(spark, f"{job_dir}/totals/{name}/_SUCCESS")]
    if done:
        upto = max(done)
        parts = (spark.read.parquet(f"{job_dir}/totals/upto={upto}").select(*keys, "total")
                 .unionByName(partials.filter(F.col("batch_id") > upto).select(*keys, "total")))
    return parts.groupBy(*keys).agg(F.sum("total").cast("bigint").alias("total"))


def compact_counts(spark: SparkSession, job_dir: str, keys: list[str]) -> int:
    """Fold the partial counts of a word-count job into a new totals version, so
    that reads stay proportional to the result instead of the stream's history.
    Returns the last micro-batch folded in."""
    upto = spark.read.parquet(f"{job_dir}/partials").agg(F.max("batch_id")).first()[0]
    (_summed(spark, job_dir, keys).write.mode("overwrite")
     .parquet(f"{job_dir}/totals/upto={upto}"))
    return upto


INTERVAL_KEYS = ["interval_start", "word"]
FLAGGED_KEYS = ["batch_start", "word", "blackListed"]


def read_interval_word_count(spark: SparkSession, job_dir: str) -> DataFrame:
    """The stored per-interval word counts of a word-count job."""
    return _summed(spark, job_dir, INTERVAL_KEYS)


# The statement the SQL word-count job runs on every micro-batch's ``words`` view.
FLAGGED_COUNT_SQL = (
    "SELECT batch_start, word, blackListed, count(*) AS total "
    "FROM words GROUP BY batch_start, word, blackListed")


def words_view(batch: DataFrame, batch_seconds: int, watch: tuple[str, ...]) -> DataFrame:
    """One row per token of a micro-batch: its batch span, line, position, word and flag."""
    src = batch.select(epoch_floor("received_at", batch_seconds).alias("batch_start"),
                       "line_id", "line")
    toks = explode_tokens(src, keep=("batch_start", "line_id"))
    return toks.withColumn("blackListed", in_word_list("word", watch))


def run_flagged_word_count(spark: SparkSession, lines: DataFrame, job_dir: str,
                           batch_seconds: int = 10, watch: tuple[str, ...] = WORD_LIST_3_5,
                           preview_rows: int = 20, trigger: dict | None = None, wait: bool = True):
    """The SQL word-count job: expose each micro-batch as the view ``words``, run
    ``FLAGGED_COUNT_SQL`` on it, store the counts, and store the blacklist hits of each
    ``batch_seconds`` span in ``job_dir/hits``.  Returns the streaming query."""
    partials, hits, preview = f"{job_dir}/partials", f"{job_dir}/hits", f"{job_dir}/preview"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with new_lines(batch, job_dir, batch_id) as fresh:
            words_view(fresh, batch_seconds, watch).createOrReplaceTempView("words")
            _write_partial(session.sql(FLAGGED_COUNT_SQL), partials, batch_id)
            counts = session.read.parquet(f"{partials}/batch_id={batch_id}")
            _write_partial(counts.groupBy("batch_start").agg(
                F.coalesce(F.sum(F.when(F.col("blackListed"), F.col("total"))), F.lit(0))
                .cast("bigint").alias("hits")), hits, batch_id)
            _preview(counts, "batch_start", preview_rows, "flagged", preview, batch_id)

    return run_foreach_batch(lines, per_batch, f"{job_dir}/checkpoint", "sql_flagged_word_count",
                             trigger, wait)


def read_preview(spark: SparkSession, job_dir: str) -> DataFrame:
    """The stored per-micro-batch previews of a word-count job."""
    return spark.read.parquet(f"{job_dir}/preview")


def read_running_blacklist_total(spark: SparkSession, job_dir: str,
                                 batch_seconds: int = 10) -> DataFrame:
    """Blacklist hits of every ``batch_seconds`` span of a SQL word-count job, and the running
    total after it."""
    hits = (spark.read.parquet(f"{job_dir}/hits").groupBy("batch_start")
            .agg(F.sum("hits").alias("hits"))
            .withColumn("_b", bucket_index("batch_start", batch_seconds)))
    return prefix_sum(hits, [], "_b", "hits", "running_total").select(
        "batch_start", "hits", "running_total")


def read_flagged_word_count(spark: SparkSession, job_dir: str) -> DataFrame:
    """The stored per-batch flagged word counts of a SQL word-count job."""
    return _summed(spark, job_dir, FLAGGED_KEYS)


def run_batch_sql(spark: SparkSession, lines: DataFrame, job_dir: str, statement: str,
                  batch_seconds: int = 10, watch: tuple[str, ...] = WORD_LIST_3_5,
                  trigger: dict | None = None, wait: bool = True):
    """Run a user statement over every micro-batch's ``words`` view
    (batch_start, line_id, pos, word, blackListed) and store each result in
    its own partition of ``job_dir/results``."""
    results = f"{job_dir}/results"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        with new_lines(batch, job_dir, batch_id) as fresh:
            words_view(fresh, batch_seconds, watch).createOrReplaceTempView("words")
            _write_partial(batch.sparkSession.sql(statement), results, batch_id)

    return run_foreach_batch(lines, per_batch, f"{job_dir}/checkpoint", "batch_sql", trigger, wait)


def read_batch_sql(spark: SparkSession, job_dir: str) -> DataFrame:
    """Every stored per-batch result of a batch-SQL job, with its ``batch_id``."""
    return spark.read.parquet(f"{job_dir}/results")


def run_watched_word_count(spark: SparkSession, lines: DataFrame, job_dir: str,
                           watch_words: Callable[[], DataFrame], batch_seconds: int = 10,
                           trigger: dict | None = None, wait: bool = True):
    """Count words per arrival batch, flagged by the watch list as it stood when a line was sent.

    ``watch_words`` returns the list (word, added_at) and is called for every micro-batch, so
    entries made while the job runs take effect without a restart.  A word is listed from its
    earliest ``added_at`` on.  A late line is judged by the list of its own time; a line without
    ``sent_at`` by that of its arrival.  An entry must be on the list before lines sent after it
    are counted, since stored counts are not judged again.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        listed = checked_broadcast(watch_words().filter("word IS NOT NULL").groupBy("word")
                                   .agg(F.min("added_at").alias("listed_at")))
        with new_lines(batch, job_dir, batch_id, "sent_at") as fresh:
            src = fresh.select(epoch_floor("received_at", batch_seconds).alias("batch_start"),
                               F.coalesce("sent_at", "received_at").alias("sent"), "line")
            words = explode_tokens(src, keep=("batch_start", "sent"), with_pos=False).join(listed, "word", "left")
            flag = F.coalesce(F.col("listed_at") <= F.col("sent"), F.lit(False))
            _write_partial(words.groupBy("batch_start", "word", flag.alias("blackListed"))
                           .agg(F.count(F.lit(1)).alias("total")), f"{job_dir}/partials", batch_id)

    return run_foreach_batch(lines, per_batch, f"{job_dir}/checkpoint", "watched_word_count", trigger, wait)


def run_blacklist_totals(spark: SparkSession, lines: DataFrame, job_dir: str,
                         watch: tuple[str, ...] = WORD_LIST_3_5, delay: str = "6 hours",
                         trigger: dict | None = None, wait: bool = True):
    """Running total of each blacklisted word, kept as state of the streaming query.

    Every micro-batch writes only the totals that it changed, and a restart goes on from the
    state in the checkpoint.  A line delivered again counts once if the copy arrives within
    ``delay``, in stream time; the state of older lines is dropped.
    """
    hits = (lines.select("line_id", "received_at", "line").withWatermark("received_at", delay)
            .dropDuplicatesWithinWatermark(["line_id"])
            .select(F.explode(tokens("line")).alias("word")).filter(in_word_list("word", watch)))

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        _write_partial(changed, f"{job_dir}/changes", batch_id)

    query = (hits.groupBy("word").agg(F.count(F.lit(1)).alias("total")).writeStream.outputMode("update")
             .queryName("blacklist_totals").option("checkpointLocation", f"{job_dir}/checkpoint")
             .foreachBatch(per_batch).trigger(**(trigger or DRAIN)).start())
    if wait:
        query.awaitTermination()
    return query


def read_blacklist_totals(spark: SparkSession, job_dir: str) -> DataFrame:
    """The newest total of every blacklisted word that has occurred."""
    return (spark.read.schema("word string, total long, batch_id long").parquet(f"{job_dir}/changes")
            .groupBy("word").agg(F.max_by("total", "batch_id").alias("total")))


def run_event_time_word_count(spark: SparkSession, lines: DataFrame, job_dir: str,
                              window_seconds: int = 60, delay: str = "10 minutes",
                              trigger: dict | None = None) -> None:
    """Word counts per window of client send time, with Spark's event-time watermark.

    The watermark trails the latest send time seen in earlier micro-batches by
    ``delay``.  A line whose window ended before the watermark in force when
    its micro-batch started is dropped, and a window's counts are written once
    (append mode) when the watermark passes the window's end.
    Repeated deliveries are dropped by ``line_id`` under the same watermark.
    """
    timed = (lines.filter(F.col("sent_at").isNotNull())
             .withWatermark("sent_at", delay)
             .dropDuplicatesWithinWatermark(["line_id"]))
    toks = timed.select(F.window("sent_at", f"{window_seconds} seconds").alias("w"),
                        F.explode(tokens("line")).alias("word"))
    counts = (toks.groupBy("w", "word").agg(F.count(F.lit(1)).alias("total"))
              .select(F.col("w.start").alias("window_start"), "word", "total"))
    query = (counts.writeStream.format("parquet").outputMode("append")
             .option("path", f"{job_dir}/windows")
             .option("checkpointLocation", f"{job_dir}/checkpoint")
             .trigger(**(trigger or DRAIN)).start())
    query.awaitTermination()


def read_event_time_word_count(spark: SparkSession, job_dir: str) -> DataFrame:
    """Counts of the windows an event-time job has closed so far."""
    return spark.read.parquet(f"{job_dir}/windows")
