"""Hourly summaries of line traffic that add up to any longer span.

Each micro-batch stores, per hour and relay, counts and two sketches: one of the different words
and one of the delays.  Counts are summed and sketches merged, so a day or a year is answered from
the summaries alone, and a late line only adds to its hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import tokens
from skein.functions.timebuckets import epoch_floor
from skein.streaming.runner import run_foreach_batch
from skein.streaming.word_jobs import new_lines

# Sketch sizes.  Distinct words are exact up to 2^14 and within 2.4 % beyond (three standard
# errors); the rank of a percentile is off by well under 1 %.
WORD_SKETCH_BITS = 14
DELAY_SKETCH_SIZE = 800


def summarise(lines: DataFrame) -> DataFrame:
    """One summary per hour of arrival and source of ``lines`` (source, received_at, sent_at, line)."""
    delay = F.unix_micros("received_at") - F.unix_micros("sent_at")
    words = lines.select(epoch_floor("received_at", 3600).alias("hour_start"), "source", delay.alias("delay"),
                         F.posexplode_outer(tokens("line")).alias("pos", "word"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    counted = F.concat(F.lit("="), "word")  # sketches skip empty text, which is a word here
    return words.groupBy("hour_start", "source").agg(
        F.count_if(first).alias("n_lines"), F.count("word").alias("n_words"),
        F.theta_sketch_agg(counted, WORD_SKETCH_BITS).alias("words"),
        F.kll_sketch_agg_bigint(F.when(first, F.col("delay")), DELAY_SKETCH_SIZE).alias("delays"))


def run_relay_summaries(spark: SparkSession, lines: DataFrame, job_dir: str, trigger: dict | None = None,
                        wait: bool = True):
    """Summarise a line stream per hour and relay, each line once; returns the streaming query."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        with new_lines(batch, job_dir, batch_id, "source", "sent_at") as fresh:
            summarise(fresh).write.mode("overwrite").parquet(f"{job_dir}/summaries/batch_id={batch_id}")

    return run_foreach_batch(lines, per_batch, f"{job_dir}/checkpoint", "relay_summaries", trigger, wait)


def read_relay_report(spark: SparkSession, job_dir: str) -> DataFrame:
    """Traffic of every relay per 'hour', per 'day' and over 'all' time, from the summaries.

    ``approx_words`` estimates the different words; the delays from sending to arrival are null
    where no line has a sending time.
    """
    summaries = spark.read.parquet(f"{job_dir}/summaries")
    start = summaries.agg(F.min("hour_start").alias("first_hour"))
    hour = F.col("hour_start")
    spans = F.array(*[F.struct(F.lit(name).alias("period"), begin.alias("period_start")) for name, begin in
                      (("hour", hour), ("day", epoch_floor("hour_start", 86_400)), ("all", F.col("first_hour")))])
    merged = (summaries.crossJoin(F.broadcast(start)).withColumn("span", F.explode(spans))
              .groupBy("span.period", "span.period_start", "source").agg(
                  F.sum("n_lines").alias("n_lines"), F.sum("n_words").alias("n_words"),
                  F.theta_union_agg("words", WORD_SKETCH_BITS).alias("words"),
                  F.kll_merge_agg_bigint("delays", DELAY_SKETCH_SIZE).alias("delays")))

    def delay(rank: float):
        held = F.coalesce(F.kll_sketch_get_n_bigint("delays"), F.lit(0)) > 0
        return F.when(held, F.kll_sketch_get_quantile_bigint(F.when(held, F.col("delays")), F.lit(rank)) / 1e6)

    return merged.select("period", "period_start", "source", "n_lines", "n_words",
                         F.coalesce(F.theta_sketch_estimate("words"), F.lit(0)).cast("long").alias("approx_words"),
                         delay(0.5).alias("median_delay_s"), delay(0.95).alias("p95_delay_s"))
