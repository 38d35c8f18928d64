"""Queries over the text line stream (``text_lines``) and the watch list.

Lines carry an arrival time ``received_at`` that decides the processing batch:
the word-count job counts per 30-second interval, the SQL word-count job per
10-second batch.  Repeated deliveries of one ``line_id`` are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.text import WORD_LIST_3_5, in_word_list
from skein.functions.text import tokens as tokens_of
from skein.functions.timebuckets import SECOND, bucket_index, bucket_start, epoch_floor
from skein.operators.aggregates import distinct_count, prefix_max
from skein.operators.common import checked_broadcast, materialize, prefix_sum
from skein.operators.sessions import sessions
from skein.operators.words import (cut_cell, distinct_lines, explode_tokens, flag_by_table,
                                   flag_words, top_words, word_counts)
from skein.session import new_job_dir
from skein.sources.tables import read_table

# Interval of the word-count job and batch of the SQL word-count job, in seconds.
WORD_COUNT_INTERVAL = 30
SQL_BATCH_INTERVAL = 10
# Lines longer than this many characters are quarantined before counting.
MAX_LINE_CHARS = 10_000
# A client clock this far behind the arrival time marks a line late.
LATE_CLIENT_SECONDS = 60


def lines(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """One row per line_id with ``cols``; the projection is narrowed before copies
    are removed, so only the needed columns are read and shuffled."""
    return distinct_lines(read_table(spark, root, "text_lines"), *cols)


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every line with its 0-based position."""
    return explode_tokens(lines(spark, root, "line"))


def blacklist_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every token, marked when it is exactly '3' or '5'."""
    return flag_words(tokenize_lines(spark, root))


def blacklist_join(spark: SparkSession, root: str) -> DataFrame:
    """Every token, marked when it equals an entry of the ``watch_words`` table."""
    return flag_by_table(tokenize_lines(spark, root), read_table(spark, root, "watch_words"))


def _timed_tokens(spark: SparkSession, root: str, seconds: int, col: str) -> DataFrame:
    src = lines(spark, root, "received_at", "line").select(
        "line", epoch_floor("received_at", seconds).alias(col))
    return explode_tokens(src, keep=(col,), with_pos=False)


def sql_flagged_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Per 10-second batch: each word, its blacklist flag and its count in that batch."""
    toks = flag_words(_timed_tokens(spark, root, SQL_BATCH_INTERVAL, "batch_start"))
    return toks.groupBy("batch_start", "word", "blackListed").agg(
        F.count(F.lit(1)).alias("total"))


def interval_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Per 30-second arrival interval: each word and its count in that interval."""
    return word_counts(_timed_tokens(spark, root, WORD_COUNT_INTERVAL, "interval_start"),
                       by=["interval_start"])


def running_blacklist_total(spark: SparkSession, root: str) -> DataFrame:
    """Per 10-second batch with tokens: blacklisted occurrences and their running total."""
    toks = flag_words(_timed_tokens(spark, root, SQL_BATCH_INTERVAL, "batch_start"))
    per_batch = toks.groupBy("batch_start").agg(
        F.count_if("blackListed").alias("hits"))
    per_batch = per_batch.withColumn("_b", bucket_index("batch_start", SQL_BATCH_INTERVAL))
    return (prefix_sum(per_batch, [], "_b", "hits", "running_total")
            .select("batch_start", "hits", "running_total"))


def count_preview(spark: SparkSession, root: str) -> DataFrame:
    """Per 30-second interval, the ten most frequent words."""
    counts = interval_word_count(spark, root)
    return (top_words(counts, ["interval_start"], 10)
            .select("interval_start", F.col("rank").cast("int"), "word", "total"))


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """Per 10-second batch, the first twenty flagged counts as a 20-character table shows them."""
    counts = sql_flagged_word_count(spark, root)
    return (top_words(counts, ["batch_start"], 20)
            .select("batch_start", F.col("rank").cast("int"), cut_cell("word").alias("word_cell"),
                    "blackListed", "total"))


def top_words_overall(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most frequent words of the whole stream and their share of all tokens."""
    toks = explode_tokens(lines(spark, root, "line"), keep=(), with_pos=False)
    counts = materialize(word_counts(toks))
    n_tokens = counts.agg(F.sum("total")).scalar()
    top = counts.orderBy(F.desc("total"), F.asc("word")).limit(100)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("total"), F.asc("word"))).cast("int").alias("rank"),
        "word", "total", (F.col("total") / n_tokens).alias("share"))


def running_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per 10-second batch and word: the batch count and the count since the first batch."""
    counts = word_counts(_timed_tokens(spark, root, SQL_BATCH_INTERVAL, "batch_start"),
                         by=["batch_start"], out="batch_total")
    counts = counts.withColumn("_b", bucket_index("batch_start", SQL_BATCH_INTERVAL))
    return (prefix_sum(counts, ["word"], "_b", "batch_total", "running_total")
            .select("batch_start", "word", "batch_total", "running_total"))


def new_words_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct word with the 10-second batch of its first occurrence and its count there."""
    counts = word_counts(_timed_tokens(spark, root, SQL_BATCH_INTERVAL, "batch_start"),
                         by=["batch_start"])
    return counts.groupBy("word").agg(
        F.min("batch_start").alias("first_batch_start"),
        F.min_by("total", "batch_start").alias("first_count"))


def sliding_window_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over 30-second windows sliding every 10 seconds.

    Tokens are counted once per 10-second slice; each slice count is then added
    to the three windows that contain the slice, which moves three rows per
    (slice, word) instead of three per token.
    """
    slices = lines(spark, root, "received_at", "line").select(
        "line", bucket_index("received_at", 10).alias("_s"))
    counts = word_counts(explode_tokens(slices, keep=("_s",), with_pos=False), by=["_s"])
    spread = counts.withColumn("_w", F.explode(F.sequence(F.col("_s") - 2, F.col("_s"))))
    return (spread.groupBy("_w", "word").agg(F.sum("total").alias("total"))
            .select(bucket_start("_w", 10).alias("window_start"),
                    bucket_start(F.col("_w") + 3, 10).alias("window_end"),
                    "word", F.col("total").cast("bigint").alias("total")))


# Lateness allowed by the event-time watermark, and the event-time window width.
WATERMARK_DELAY_SECONDS = 600
EVENT_WINDOW_SECONDS = 60


def event_time_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per one-minute window of client send time with a 10-minute watermark.

    Batches are the 10-second arrival spans; a batch's watermark is the latest
    send time seen in earlier batches minus the delay, and lines sent before it
    are dropped, as a streaming watermark would drop them.
    """
    batch = bucket_index("received_at", SQL_BATCH_INTERVAL).alias("_b")
    src = (lines(spark, root, "received_at", "sent_at", "line").filter(F.col("sent_at").isNotNull())
           .select("line", "sent_at", batch))
    # Copies do not change a maximum, so the times are read without the text.
    per_batch = (read_table(spark, root, "text_lines").filter(F.col("sent_at").isNotNull())
                 .groupBy(batch).agg(F.max(F.unix_micros("sent_at")).alias("_max_sent")))
    marks = prefix_max(per_batch, [], "_b", "_max_sent", "_seen").select(
        "_b", (F.col("_seen") - F.lit(WATERMARK_DELAY_SECONDS * SECOND)).alias("_wm"))
    kept = (src.join(checked_broadcast(marks), "_b")
            .filter(F.col("_wm").isNull() | (F.unix_micros("sent_at") >= F.col("_wm"))))
    toks = explode_tokens(kept.select("line", epoch_floor("sent_at", EVENT_WINDOW_SECONDS)
                                      .alias("window_start")),
                          keep=("window_start",), with_pos=False)
    return word_counts(toks, by=["window_start"])


# A relay is idle, and its session closed, after this many seconds without a line.
SESSION_GAP_SECONDS = 300


def source_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions of each relay: runs of lines less than five minutes apart."""
    s = sessions(lines(spark, root, "source", "received_at"), "source", "received_at",
                 SESSION_GAP_SECONDS)
    return s.withColumnRenamed("n_rows", "n_lines")


def watchlist_hits_by_source_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per relay and hour of arrival: tokens, watch-list hits and distinct words hit."""
    src = lines(spark, root, "source", "received_at", "line").select(
        "source", epoch_floor("received_at", 3600).alias("hour_start"),
                                    "line")
    toks = src.select("source", "hour_start", F.explode_outer(tokens_of("line")).alias("word"))
    flagged = flag_by_table(toks, read_table(spark, root, "watch_words"))
    return flagged.groupBy("source", "hour_start").agg(
        F.count("word").alias("tokens"),
        F.count_if(F.col("listed")).alias("hits"),
        F.count_distinct(F.when(F.col("listed"), F.col("word"))).alias("hit_words"))


def distinct_words_per_interval_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct words per 30-second interval (exact below 100).  Copies of a line
    add no distinct word, so they need not be removed."""
    src = read_table(spark, root, "text_lines").select(
        "line", epoch_floor("received_at", WORD_COUNT_INTERVAL).alias("interval_start"))
    toks = explode_tokens(src, keep=("interval_start",), with_pos=False)
    return distinct_count(toks, ["interval_start"], "word", "approx_distinct")


# Share of an hour's tokens that makes a word a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def heavy_hitter_words_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of arrival, the words making up at least 1% of its tokens.

    Counts are exact (partial counts per word are merged before the shuffle),
    which is within any error bound; hour totals are a per-hour summary joined
    back by broadcast.
    """
    counts = materialize(word_counts(_timed_tokens(spark, root, 3600, "hour_start"),
                                     by=["hour_start"]))
    per_hour = counts.groupBy("hour_start").agg(F.sum("total").alias("_n"))
    return (counts.join(checked_broadcast(per_hour), "hour_start")
            .filter(F.col("total") >= F.col("_n") * F.lit(HEAVY_HITTER_SHARE))
            .select("hour_start", "word", F.col("total").alias("approx_total")))


# Occurrences in an hour, and growth of its share, that make a word trend.
TREND_LEAST = 5
TREND_GROWTH = 2


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of arrival, the words whose share of all words at least doubled against the
    hour before.  An hour that follows one without any word has none."""
    counts = materialize(word_counts(_timed_tokens(spark, root, 3600, "hour_start"), by=["hour_start"]))
    later = (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start")
    sizes = materialize(counts.groupBy("hour_start").agg(F.sum("total").alias("_n")))
    hours = sizes.join(sizes.select(later, F.col("_n").alias("_before")), "hour_start")
    before = counts.select(later, "word", F.col("total").alias("previous_total"))
    rows = (counts.filter(F.col("total") >= TREND_LEAST).join(checked_broadcast(hours), "hour_start")
            .join(before, ["hour_start", "word"], "left")
            .withColumn("previous_total", F.coalesce("previous_total", F.lit(0))))
    # Shares are compared as products of whole numbers, which do not round.
    n, m = (F.col(c).cast("decimal(18,0)") for c in ("_n", "_before"))
    return (rows.filter(F.col("total").cast("decimal(18,0)") * m
                        >= F.col("previous_total").cast("decimal(18,0)") * n * TREND_GROWTH)
            .select("hour_start", "word", "total", "previous_total", (F.col("total") / F.col("_n")).alias("share"),
                    (F.col("previous_total") / F.col("_before")).alias("previous_share")))


def _normal_word(word: str) -> Column:
    """Lower case, without anything but letters, marks and numbers at either end."""
    other = r"[^\p{L}\p{M}\p{N}]+"
    return F.lower(F.regexp_replace(word, rf"^{other}|{other}\z", ""))


def watch_list_misses(spark: SparkSession, root: str) -> DataFrame:
    """Words that miss the exact watch list only by letter case or punctuation around them."""
    listed = read_table(spark, root, "watch_words").select("word").dropna().distinct()
    by_form = (listed.withColumn("normal", _normal_word("word")).filter(F.col("normal") != "")
               .groupBy("normal").agg(F.array_sort(F.collect_list("word")).alias("listed_words")))
    counts = word_counts(explode_tokens(lines(spark, root, "line"), keep=(), with_pos=False))
    return (counts.withColumn("normal", _normal_word("word")).join(checked_broadcast(by_form), "normal")
            .join(checked_broadcast(listed), "word", "left_anti")
            .select("word", "normal", "listed_words", "total"))


def blacklist_companions(spark: SparkSession, root: str) -> DataFrame:
    """Words that share lines with blacklisted words, and how much more often than chance
    (``lift``).  A word counts once per line."""
    src = lines(spark, root, "line").select(F.array_distinct(tokens_of("line")).alias("words"))
    src = src.filter(F.size("words") > 0).withColumn(
        "hit", F.arrays_overlap("words", F.array(*(F.lit(w) for w in WORD_LIST_3_5))))
    hit_share = src.agg(F.count_if("hit") / F.count(F.lit(1))).scalar()
    return (src.select("hit", F.explode("words").alias("word")).filter(~in_word_list("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("hit").alias("hit_lines"))
            .filter(F.col("hit_lines") > 0)
            .withColumn("lift", F.col("hit_lines") / F.col("n_lines") / hit_share))


def labelled_lines(spark: SparkSession, root: str) -> DataFrame:
    """Label each line: null, empty, blank, oversized, late_client or ok."""
    df = lines(spark, root, "source", "received_at", "sent_at", "line")
    line = F.col("line")
    label = (F.when(line.isNull(), "null")
             .when(line == "", "empty")
             .when(F.rtrim(line) == "", "blank")
             .when(F.char_length(line) > MAX_LINE_CHARS, "oversized")
             .when(F.col("sent_at") < F.col("received_at") - F.expr(
                 f"INTERVAL {LATE_CLIENT_SECONDS} SECONDS"), "late_client")
             .otherwise("ok"))
    return df.select("line_id", "source", "received_at", "sent_at", "line",
                     F.char_length(line).cast("int").alias("n_chars"), label.alias("label"))


# Labels whose lines are kept out of counting.
QUARANTINED_LABELS = ("null", "oversized")


def line_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validate lines before counting, in one pass: store every line's label, and keep the
    text of null and oversized lines apart, under ``quarantined=true``."""
    job = new_job_dir(spark, "line-validation")
    held = F.col("label").isin(*QUARANTINED_LABELS)
    checked = (labelled_lines(spark, root).withColumn("line", F.when(held, F.col("line")))
               .withColumn("quarantined", held))
    checked.write.partitionBy("quarantined").parquet(f"{job}/checked")
    return (spark.read.schema(checked.schema).parquet(f"{job}/checked")
            .select("line_id", "source", "received_at", "n_chars", "label"))


def watch_list_audit(spark: SparkSession, root: str) -> DataFrame:
    """Problems in the hand-kept watch list: nulls, repeats, and entries that
    differ from another only by surrounding white space or letter case."""
    ww = read_table(spark, root, "watch_words").select("word")
    normal = F.lower(F.regexp_replace(F.col("word"), r"^\s+|\s+$", ""))
    entries = (ww.filter(F.col("word").isNotNull()).groupBy("word")
               .agg(F.count(F.lit(1)).alias("entries")).withColumn("normal", normal))
    variants = entries.groupBy("normal").agg(F.count(F.lit(1)).alias("variants"))
    issue = (F.when(F.col("entries") > 1, "repeated").when(F.col("variants") > 1, "variant")
             .when(F.col("normal") == "", "blank").otherwise("ok"))
    listed = (entries.join(variants, "normal")
              .select("word", "entries", "normal", "variants", issue.alias("issue")))
    nulls = (ww.filter(F.col("word").isNull()).groupBy().agg(F.count(F.lit(1)).alias("entries"))
             .filter(F.col("entries") > 0)
             .select(F.lit(None).cast("string").alias("word"), "entries",
                     F.lit(None).cast("string").alias("normal"), F.lit(0).cast("bigint").alias("variants"),
                     F.lit("null").alias("issue")))
    return listed.unionByName(nulls)

