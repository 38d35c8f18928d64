"""Aggregates with accuracy guarantees: distinct counts and time-ordered carries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.common import checked_broadcast, materialize


def distinct_count(df: DataFrame, by: Sequence[str], value: str, out: str, *,
                   rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Distinct non-null ``value`` per ``by`` group: a HyperLogLog estimate
    (relative standard error ``rsd``), replaced by the exact count for groups
    whose estimate is small, so that every count under ``exact_below`` is exact.

    The exact pass only reads the rows of small groups (a semi-join against
    the checked-small list of such groups), and its distinct values are
    partially aggregated before the shuffle.
    """
    by = list(by)
    approx = materialize(
        df.groupBy(*by).agg(F.approx_count_distinct(value, rsd).alias("_approx")))
    small = approx.filter(F.col("_approx") < F.lit(2 * exact_below)).select(*by)
    exact = (df.filter(F.col(value).isNotNull())
             .join(checked_broadcast(small), by, "left_semi")
             .select(*by, value).distinct()
             .groupBy(*by).agg(F.count(F.lit(1)).alias("_exact")))
    return (approx.join(exact, by, "left")
            .select(*by, F.coalesce("_exact", "_approx").cast("bigint").alias(out)))


def prefix_max(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, *,
               inclusive: bool = False, block_bits: int = 12) -> DataFrame:
    """Running maximum of ``value`` per ``keys`` in ascending ``order`` (bigint),
    over earlier rows only unless ``inclusive``; computed block-wise like
    ``common.prefix_sum``."""
    keys = list(keys)
    blk = "_pmax_blk"
    x = materialize(df.withColumn(blk, F.shiftright(F.col(order), block_bits)))
    inner = Window.partitionBy(*keys, blk).orderBy(order).rangeBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    x = x.withColumn(out, F.max(value).over(inner))
    totals = x.groupBy(*keys, blk).agg(F.max(value).alias("_blk_max"))
    before = (Window.partitionBy(*keys).orderBy(blk) if keys else Window.orderBy(blk))
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, blk, F.max("_blk_max").over(before).alias("_carry"))
    return (x.join(carry, [*keys, blk])
            .withColumn(out, F.greatest(F.col(out), F.col("_carry")))
            .drop(blk, "_carry"))
