"""Gap-based sessions over a skewed key.

A new session starts when the gap to the previous row of the same key is at
least ``gap``.  Rows are cut into chunks of width ``gap``: the previous row of
the first row in a chunk can only be the last row of the chunk before, so the
gap test needs one small per-chunk summary instead of an ordered scan over the
whole key.  Session membership is carried across chunks through the same
summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.timebuckets import SECOND
from skein.operators.common import materialize


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end`` (last row
    plus the gap) and ``n_rows``."""
    gap = gap_seconds * SECOND
    x = df.select(F.col(key).alias("_k"), F.unix_micros(F.col(ts)).alias("_t"))
    x = materialize(x.withColumn("_c", F.floor(F.col("_t") / F.lit(gap)).cast("bigint")))

    # Latest time of every chunk, offered to the next chunk.
    last_of_chunk = (x.groupBy("_k", "_c").agg(F.max("_t").alias("_prev_chunk_max"))
                     .withColumn("_c", F.col("_c") + 1))
    # Latest strictly earlier time inside the chunk (equal times are no gap).
    earlier = (Window.partitionBy("_k", "_c").orderBy("_t")
               .rangeBetween(Window.unboundedPreceding, -1))
    x = x.withColumn("_prev", F.max("_t").over(earlier))
    x = materialize(x.join(last_of_chunk, ["_k", "_c"], "left")
                    .withColumn("_prev", F.coalesce("_prev", "_prev_chunk_max"))
                    .withColumn("_start", F.when(F.col("_prev").isNull()
                                                 | (F.col("_t") - F.col("_prev") >= F.lit(gap)),
                                                 F.col("_t")))
                    .drop("_prev_chunk_max", "_prev"))

    # Session of each row: the latest start at or before it, in this chunk or carried in.
    upto = Window.partitionBy("_k", "_c").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("_sess", F.max("_start").over(upto))
    chunk_last_start = x.groupBy("_k", "_c").agg(F.max("_start").alias("_last_start"))
    before = Window.partitionBy("_k").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_last_start.select("_k", "_c", F.max("_last_start").over(before).alias("_carry"))
    x = (x.join(carry, ["_k", "_c"])
         .withColumn("_sess", F.coalesce("_sess", "_carry")))
    return (x.groupBy("_k", "_sess")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("_t").alias("_last"))
            .select(F.col("_k").alias(key),
                    F.timestamp_micros("_sess").alias("session_start"),
                    F.timestamp_micros(F.col("_last") + F.lit(gap)).alias("session_end"),
                    "n_rows"))
