"""Building blocks shared by the operators.

Three scale rules are encoded here once:

* Copies are collapsed with an aggregate, whose partial (map-side) step merges
  the copies a task sees before anything is shuffled, so even one position
  repeated a billion times costs one row per task.
* A side is broadcast only after its row count and payload bytes were checked
  against bounds; above them the join falls back to a shuffle join that
  adaptive execution can split when a key is skewed.
* Ordered scans over a skewed group (a hot topic partition, a busy relay) are
  cut into bounded blocks: the scan runs inside each block and a small per-block
  summary carries the state from block to block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, MapType, StringType, StructType,
                               VariantType)

# Largest side, in rows and in payload bytes, that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Per-row bookkeeping of Spark's binary row format: a null bitset word plus one
# 8-byte slot per field.
_ROW_OVERHEAD_BYTES = 8
_FIELD_SLOT_BYTES = 8

# Rows of a task that sorts all of its rows or keeps them to find copies, and the fewest that
# are worth a task of their own.
TASK_ROWS = 250_000
_LEAST_TASK_ROWS = 20_000


def one_per_key(df: DataFrame, keys: Sequence[str], copies: str | None = None) -> DataFrame:
    """One row per ``keys`` for tables whose rows sharing ``keys`` are identical
    copies.  With ``copies`` set, adds the number of input rows per key.

    Grouping by every column of the (already narrowed) projection keeps the
    aggregate hash-based -- a ``first()`` over text or bytes would force a sort
    -- and its partial step merges copies before the shuffle.
    """
    if copies:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the projection")
    return df.distinct()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    For an input that feeds several branches of one plan (a scan and a
    per-block summary of the same rows): the rows are written once to the
    shared checkpoint folder, every branch reads them back, and a lost executor
    re-reads them instead of recomputing the shuffles that made them.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        from skein.session import shared_dir
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def spread(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys`` to tasks of about ``TASK_ROWS``.

    For steps that hold a task's rows in memory, such as ``distinct`` or a window.  Spark sizes
    tasks by compressed bytes, and offsets compress so well that many millions would share one.
    An aggregate by at least ``keys`` after it needs no other shuffle and holds nothing before it.
    """
    few = min(df.sparkSession.sparkContext.defaultParallelism, rows // _LEAST_TASK_ROWS)
    return df.repartition(max(1, few, -(-rows // TASK_ROWS)), *keys)


def _row_bytes(df: DataFrame) -> Column:
    """Bytes one row of ``df`` occupies in Spark's binary row format: fixed
    slots plus the actual length of every text, binary and nested value."""
    fixed = _ROW_OVERHEAD_BYTES
    variable = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        t = field.dataType
        fixed += _FIELD_SLOT_BYTES
        if isinstance(t, (StringType, BinaryType)):
            variable.append(F.coalesce(F.octet_length(col), F.lit(0)))
        elif isinstance(t, (ArrayType, MapType, StructType, VariantType)):
            variable.append(F.coalesce(F.octet_length(F.to_json(col)), F.lit(0)))
    total = F.lit(fixed).cast("bigint")
    for v in variable:
        total = total + v
    return total


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows and at most
    ``max_bytes`` bytes of row data, else ``df``.

    Only for sides that are small by nature (word lists, per-partition offsets,
    per-block summaries).  Rows and bytes are measured, not estimated, in one
    cheap aggregate job on that side, so a list of few but very long entries is
    not broadcast either.
    """
    n, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(df)), F.lit(0))).first()
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df


def prefix_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
               *, inclusive: bool = True, block_bits: int = 12) -> DataFrame:
    """Running sum of ``value`` per ``keys`` in ascending ``order`` (a bigint).

    Rows are cut into blocks of 2^block_bits consecutive ``order`` values: a
    window sums inside each block, and the totals of earlier blocks come from a
    per-block summary, so no task ever holds a whole key.
    """
    keys = list(keys)
    blk = "_psum_blk"
    x = materialize(df.withColumn(blk, F.shiftright(F.col(order), block_bits)))
    inner = Window.partitionBy(*keys, blk).orderBy(order)
    inner = inner.rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    x = x.withColumn(out, F.coalesce(F.sum(value).over(inner), F.lit(0)).cast("bigint"))
    totals = x.groupBy(*keys, blk).agg(F.sum(value).alias("_blk_total"))
    before = (Window.partitionBy(*keys).orderBy(blk) if keys else Window.orderBy(blk))
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, blk,
                          F.coalesce(F.sum("_blk_total").over(before), F.lit(0)).alias("_carry"))
    return (x.join(carry, [*keys, blk])
            .withColumn(out, (F.col(out) + F.col("_carry")).cast("bigint"))
            .drop(blk, "_carry"))


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column,
                      value: str, out: str) -> DataFrame:
    """``value`` of the previous row per ``keys`` in ``order`` (null for the first).

    ``block`` must be non-decreasing along ``order`` (for example the batch id
    shifted right).  Inside a block a plain ``lag`` applies; the first row of a
    block takes the last value of the previous non-empty block from a per-block
    summary, so no task orders more than one block.
    """
    keys, order = list(keys), list(order)
    x = df.withColumn("_prev_blk", block)
    inner = Window.partitionBy(*keys, "_prev_blk").orderBy(*order)
    x = (x.withColumn(out, F.lag(value).over(inner))
         .withColumn("_prev_rn", F.row_number().over(inner)))
    last = x.groupBy(*keys, "_prev_blk").agg(
        F.max_by(value, F.struct(*order)).alias("_blk_last"))
    before = Window.partitionBy(*keys).orderBy("_prev_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = last.select(*keys, "_prev_blk", F.last("_blk_last").over(before).alias("_carry"))
    return (x.join(carry, [*keys, "_prev_blk"])
            .withColumn(out, F.when(F.col("_prev_rn") == 1, F.col("_carry")).otherwise(F.col(out)))
            .drop("_prev_blk", "_prev_rn", "_carry"))
