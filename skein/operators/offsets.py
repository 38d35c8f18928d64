"""Offset arithmetic on partitioned logs: ranks, capped batches, range joins.

A topic partition can hold a large share of all records, so nothing here
orders a whole partition in one task.  Offsets are unique per partition once
copies are removed, which makes fixed-width offset blocks a bounded unit of
work: at most 2^OFFSET_BLOCK_BITS records per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.common import checked_broadcast, materialize, one_per_key, spread

PARTITION_KEY = ("topic", "partition")
POSITION_KEY = ("topic", "partition", "offset")

# Records per batch and partition: 1,000 records/s over a 10-second batch.
BATCH_CAP = 10_000

# Width of the offset blocks used for running maxima and stored positions (about a million offsets).
OFFSET_BLOCK_BITS = 20

# Width of the offset blocks used for ranking (131,072 offsets), of which a task sorts a few.
RANK_BLOCK_BITS = 17

# Width of the offset blocks used to bucket range joins (1,024 offsets).
RANGE_BLOCK_BITS = 10


def distinct_positions(records: DataFrame, copies: str | None = None) -> DataFrame:
    """One row per (topic, partition, offset); copies at one position are identical."""
    return one_per_key(records, POSITION_KEY, copies=copies)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column,
                out: str) -> DataFrame:
    """0-based rank of each row in ``order`` within ``keys``.

    ``block`` must be non-decreasing along ``order``.  A rank is the count of
    rows in earlier blocks (a prefix sum over a small per-block summary) plus
    the row number inside the block, so a task only ever orders one block.
    """
    keys, order = list(keys), list(order)
    blk = "_rank_blk"
    x = materialize(df.withColumn(blk, block))
    counts = x.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select(*keys, blk, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    inner = Window.partitionBy(*keys, blk).orderBy(*order)
    ranked = spread(x, [*keys, blk], x.count()).withColumn("_r", F.row_number().over(inner))
    return (ranked.join(base, [*keys, blk])
            .withColumn(out, (F.col("_base") + F.col("_r") - 1).cast("bigint"))
            .drop(blk, "_base", "_r"))


def rank_by_offset(records: DataFrame, out: str = "rank", *,
                   keys: Sequence[str] = PARTITION_KEY,
                   block_bits: int = RANK_BLOCK_BITS) -> DataFrame:
    """0-based rank of each record by ``offset`` within its partition.

    ``records`` must hold one row per position; offsets are then unique, so an
    offset block of 2^block_bits holds at most that many rows.
    """
    return rank_within(records, keys, ["offset"], F.shiftright(F.col("offset"), block_bits), out)


def capped_batches(records: DataFrame, cap: int = BATCH_CAP, out: str = "batch_id",
                   keys: Sequence[str] = PARTITION_KEY,
                   block_bits: int = RANK_BLOCK_BITS) -> DataFrame:
    """Batch of each record when every batch reads at most ``cap`` records per
    partition, in offset order: ``rank div cap``.  Holes in the offsets (for
    example from compaction) do not use up the cap."""
    ranked = rank_by_offset(records, "_rank", keys=keys, block_bits=block_bits)
    return ranked.withColumn(out, F.floor(F.col("_rank") / F.lit(cap)).cast("bigint")).drop("_rank")


def join_offset_ranges(records: DataFrame, ranges: DataFrame, *, lo: str = "from_offset",
                       hi: str = "until_offset", block_bits: int = RANGE_BLOCK_BITS) -> DataFrame:
    """Records (topic, partition, offset, ...) inside half-open ranges
    (topic, partition, lo, hi, ...): one output row per (record, range) pair.

    Each range is spread over the offset blocks it touches, so the join is an
    equi-join on (topic, partition, block) followed by a bound check; a record
    only meets the few ranges touching its own block.  Ranges are first
    clipped to the offsets their partition actually holds, so a corrupt range
    (an ``until_offset`` near 2^63, say) spreads over no more blocks than the
    partition has, instead of over its nominal length.
    """
    blk = "_range_blk"
    span = records.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("_span_lo"), (F.max("offset") + 1).alias("_span_hi"))
    clipped = (ranges.join(span, list(PARTITION_KEY))
               .withColumn("_clip_lo", F.greatest(F.col(lo), F.col("_span_lo")))
               .withColumn("_clip_hi", F.least(F.col(hi), F.col("_span_hi")))
               .filter(F.col("_clip_hi") > F.col("_clip_lo")))
    spread = (clipped
              .withColumn(blk, F.explode(F.sequence(F.shiftright(F.col("_clip_lo"), block_bits),
                                                    F.shiftright(F.col("_clip_hi") - 1,
                                                                 block_bits))))
              .drop("_span_lo", "_span_hi", "_clip_lo", "_clip_hi"))
    keyed = records.withColumn(blk, F.shiftright(F.col("offset"), block_bits))
    joined = keyed.join(spread, [*PARTITION_KEY, blk])
    return joined.filter((F.col("offset") >= F.col(lo)) & (F.col("offset") < F.col(hi))).drop(blk)


def summarise_ranges(records: DataFrame, ranges: DataFrame, *, lo: str = "from_offset",
                     hi: str = "until_offset", latest: str = "offset",
                     block_bits: int = RANGE_BLOCK_BITS) -> DataFrame:
    """Each distinct range with the number of positions it holds (``present``) and the
    greatest value of ``latest`` among them (``newest``, null where there is none).

    Records are summarised once per offset block.  A range takes the summaries of the
    blocks it covers whole and looks at single records only in the blocks where it starts
    or ends, so many groups reading one partition do not multiply its records.  Copies of
    a position count once.
    """
    blk, cols = "_range_blk", ranges.columns
    keyed = records.select(*PARTITION_KEY, "offset", F.col(latest).alias("newest"),
                           F.shiftright("offset", block_bits).alias(blk))
    blocks = materialize(keyed.distinct().groupBy(*PARTITION_KEY, blk).agg(
        F.count(F.lit(1)).alias("present"), F.max("newest").alias("newest")))
    span = blocks.groupBy(*PARTITION_KEY).agg(F.min(blk).alias("_first"), F.max(blk).alias("_last"))
    ranges = ranges.distinct()
    touched = (ranges.filter(F.col(hi) > F.col(lo)).join(span, list(PARTITION_KEY))
               .withColumn("_first", F.greatest("_first", F.shiftright(lo, block_bits)))
               .withColumn("_last", F.least("_last", F.shiftright(F.col(hi) - 1, block_bits)))
               .filter(F.col("_first") <= F.col("_last"))
               .withColumn(blk, F.explode(F.sequence("_first", "_last"))))
    whole = ((F.shiftleft(blk, block_bits) >= F.col(lo))
             & (F.shiftleft(F.col(blk) + 1, block_bits) <= F.col(hi)))
    covered = touched.filter(whole).join(blocks, [*PARTITION_KEY, blk])
    edges = checked_broadcast(touched.filter(~whole).select(*cols, blk))
    single = (keyed.join(edges, [*PARTITION_KEY, blk])
              .filter((F.col("offset") >= F.col(lo)) & (F.col("offset") < F.col(hi)))
              .select(*cols, "offset", "newest").distinct())
    parts = (covered.select(*cols, "present", "newest")
             .unionByName(single.select(*cols, F.lit(1).cast("bigint").alias("present"), "newest"))
             .unionByName(ranges.select("*", F.lit(0).cast("bigint").alias("present"),
                                        F.lit(None).alias("newest"))))
    return parts.groupBy(*cols).agg(F.sum("present").alias("present"), F.max("newest").alias("newest"))
