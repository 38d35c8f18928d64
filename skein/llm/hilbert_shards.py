"""Shards whose files can be skipped on several metadata columns at once.

Each column is quantised into cells of about equal weight, in the order of its values.  The
cells' coordinates give a position on a Hilbert curve, rows are sorted by it, and runs of the
curve become shards.  Neighbours on the curve are neighbours in every column, so each shard
covers a small range of each one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType

from skein.operators.common import checked_broadcast, materialize

# Cells per column: 2^BITS.
BITS = 6


def _numbers(df: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as a number in the order of its values.  Texts give the six bytes after
    the prefix that all of them share; values equal up to there share a cell."""
    types = {f.name: f.dataType for f in df.schema}
    texts = [c for c in columns if not isinstance(types[c], NumericType)]
    ends = df.agg(*[f(F.col(c).cast("string")).alias(f"{c}_{i}") for c in texts
                    for i, f in enumerate((F.min, F.max))] or [F.lit(0)]).first()
    out = []
    for c in columns:
        if c not in texts:
            out.append(F.col(c).cast("double"))
            continue
        low, high = ((ends[f"{c}_{i}"] or "").encode() for i in (0, 1))
        shared = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        after = F.hex(F.substring(F.col(c).cast("string").cast(BinaryType()), shared + 1, 6))
        out.append(F.conv(F.rpad(after, 12, "0"), 16, 10).cast("double"))
    return out


def hilbert_index(cells: Column, dimensions: int, bits: int) -> Column:
    """Position on the Hilbert curve of an array of ``dimensions`` coordinates below 2^bits.

    Works on the coordinates' bits, top level first: undo the turn that the curve takes in
    each cell, Gray-decode across the columns, then weave the bits into one number.
    """
    long = lambda n: F.lit(n).cast("long")
    turns = F.array(*[F.struct(long(1 << level).alias("bit"), F.lit(i).alias("i"))
                      for level in range(bits - 1, 0, -1) for i in range(dimensions)])

    def turned(x: Column, step: Column) -> Column:
        own, low = F.get(x, step["i"]), step["bit"] - 1
        swap = x[0].bitwiseXOR(own).bitwiseAND(low)
        return F.transform(x, lambda v, j: F.when(
            own.bitwiseAND(step["bit"]) != 0, F.when(j == 0, v.bitwiseXOR(low)).otherwise(v)
        ).when((j == 0) | (j == step["i"]), v.bitwiseXOR(swap)).otherwise(v))

    def decoded(x: Column) -> Column:
        gray = [x[0]]
        for i in range(1, dimensions):
            gray.append(gray[-1].bitwiseXOR(x[i]))
        flip = long(0)
        for level in range(1, bits):
            bit = F.shiftright(gray[-1], level).bitwiseAND(1)
            flip = flip.bitwiseXOR(bit * ((1 << level) - 1))
        return F.struct(F.array(*gray).alias("gray"), flip.alias("flip"))

    def woven(x: Column) -> Column:
        total = long(0)
        for i in range(dimensions):
            for level in range(bits):
                bit = F.shiftright(x["gray"][i].bitwiseXOR(x["flip"]), level).bitwiseAND(1)
                total = total + F.shiftleft(bit, level * dimensions + dimensions - 1 - i)
        return total

    curve = F.aggregate(turns, cells, turned) if bits > 1 else cells
    return F.transform(F.transform(F.array(curve), decoded), woven)[0]


def add_shards(df: DataFrame, columns: list[str], shards: int, tie_columns: list[str],
               bits: int = BITS) -> DataFrame:
    """``df`` with ``curve`` (position on the Hilbert curve over ``columns``), ``shard`` (from 0)
    and ``slot`` (place in the shard, from 0 without gaps).

    Shards are consecutive runs of the curve whose row counts differ by one at most; with
    fewer rows than shards, some stay empty.  Rows in one cell of the curve are ordered by
    ``tie_columns``, so equal rows lie side by side and a hot cell is cut like any other.
    Nulls count as smaller than all values.  Input columns named like the new ones are
    replaced.
    """
    clean = df.drop("curve", "shard", "slot")
    numbers = _numbers(clean, columns)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = clean.agg(*[F.percentile_approx(x, shares, 100 << bits).alias(f"c{i}")
                       for i, x in enumerate(numbers)]).first()
    cells = []
    for x, found in zip(numbers, cuts):
        above = [(x >= c).cast("long") for c in sorted(set(found or []))]
        cells.append(F.coalesce(sum(above, F.lit(0).cast("long")), F.lit(0).cast("long")))
    placed = clean.withColumn("curve", hilbert_index(F.array(*cells), len(columns), bits))

    # The id of a row holds its sorted partition above bit 33 and its place there below.
    order = ["curve", *tie_columns]
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(placed.repartitionByRange(width, *order).sortWithinPartitions(*order)
                         .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).orderBy("_part").collect()
    total, before = 0, []
    for row in counts:
        before.append((row["_part"], total))
        total += row["n"]
    starts = df.sparkSession.createDataFrame(before, "_part long, _before long")
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return (placed.withColumn("_part", part).join(checked_broadcast(starts), "_part")
            .withColumn("_rank", rank)
            .withColumn("shard", F.expr(f"CAST(_rank * {shards} div {max(total, 1)} AS int)"))
            .withColumn("slot", F.expr(f"_rank - (shard * {total}L + {shards - 1}) div {shards}"))
            .drop("_part", "_at", "_before", "_rank"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows that have a shard and slot as Parquet, a folder per shard, in slot order."""
    (df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
