"""Block-wise scans against brute force, with blocks small enough that every
carry from block to block is exercised (several partitions, holes, ties)."""

import datetime as dt
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skein.operators.aggregates import prefix_max
from skein.operators.common import prefix_sum, previous_in_order
from skein.operators.offsets import capped_batches, join_offset_ranges, summarise_ranges
from skein.operators.sessions import sessions

positions = st.lists(st.tuples(st.sampled_from([0, 1, 2]), st.integers(0, 300)),
                     min_size=1, max_size=120, unique=True)


@settings(max_examples=10, deadline=None)
@given(positions, st.integers(1, 9), st.integers(1, 4))
def test_capped_batches_across_blocks(spark, pos, cap, bits):
    df = spark.createDataFrame([("t", p, o) for p, o in pos], "topic string, partition int, offset long")
    got = {(r.partition, r.offset): r.batch_id
           for r in capped_batches(df, cap, block_bits=bits).collect()}
    want = {}
    for p, group in itertools.groupby(sorted(pos), key=lambda x: x[0]):
        for i, (_, o) in enumerate(group):
            want[(p, o)] = i // cap
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 200), st.integers(-50, 50)),
                min_size=1, max_size=100, unique_by=lambda x: (x[0], x[1])),
       st.integers(1, 4), st.booleans())
def test_prefix_max_and_sum_across_blocks(spark, rows, bits, inclusive):
    df = spark.createDataFrame(rows, "k string, o long, v long")
    mx = {(r.k, r.o): r.m for r in prefix_max(df, ["k"], "o", "v", "m", inclusive=inclusive,
                                              block_bits=bits).collect()}
    sm = {(r.k, r.o): r.s for r in prefix_sum(df, ["k"], "o", "v", "s", inclusive=inclusive,
                                              block_bits=bits).collect()}
    for k, o, _ in rows:
        seen = [v for k2, o2, v in rows if k2 == k and (o2 <= o if inclusive else o2 < o)]
        assert mx[(k, o)] == (max(seen) if seen else None)
        assert sm[(k, o)] == sum(seen)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["g", "h"]), st.integers(0, 100), st.integers(0, 999)),
                min_size=1, max_size=80, unique_by=lambda x: (x[0], x[1])),
       st.integers(1, 3))
def test_previous_in_order_across_blocks(spark, rows, bits):
    df = spark.createDataFrame(rows, "g string, b long, u long")
    got = {(r.g, r.b): r.prev for r in
           previous_in_order(df, ["g"], ["b"], F.shiftright("b", bits), "u", "prev").collect()}
    for g, b, _ in rows:
        earlier = sorted((b2, u2) for g2, b2, u2 in rows if g2 == g and b2 < b)
        assert got[(g, b)] == (earlier[-1][1] if earlier else None)


BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.integers(0, 3000)), min_size=1,
                max_size=80))
def test_sessions_equal_brute_force(spark, rows):
    df = spark.createDataFrame([(k, BASE + dt.timedelta(seconds=s)) for k, s in rows],
                               "source string, ts timestamp")
    def secs(ts):
        return int((ts.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds())

    got = sorted((r.source, secs(r.session_start), secs(r.session_end), r.n_rows)
                 for r in sessions(df, "source", "ts", 300).collect())
    want = []
    for k, group in itertools.groupby(sorted(rows), key=lambda x: x[0]):
        times = [s for _, s in group]
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last >= 300:
                want.append((k, start, last + 300, n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((k, start, last + 300, n))
    assert got == sorted(want)


ranges = st.lists(st.tuples(st.sampled_from([0, 1, 3]), st.integers(-50, 350), st.integers(0, 400)),
                  min_size=1, max_size=12)


@settings(max_examples=10, deadline=None)
@given(positions, ranges, st.integers(1, 4))
def test_range_join_equals_brute_force(spark, pos, rngs, bits):
    # Besides the drawn ranges, one spans almost all of bigint (as a corrupt
    # ledger row might) and one lies on a partition that holds no records.
    rngs = rngs + [(1, -2**62, 2**63 - 1), (3, 0, 2**62)]
    recs = spark.createDataFrame([("t", p, o) for p, o in pos],
                                 "topic string, partition int, offset long")
    rows = spark.createDataFrame([("t", p, lo, lo + n if n < 2**62 else n, i)
                                  for i, (p, lo, n) in enumerate(rngs)],
                                 "topic string, partition int, from_offset long, "
                                 "until_offset long, range_id int")
    got = sorted((r.range_id, r.partition, r.offset)
                 for r in join_offset_ranges(recs, rows, block_bits=bits).collect())
    want = sorted((i, p, o) for i, (rp, lo, n) in enumerate(rngs) for p, o in pos
                  if p == rp and lo <= o < (lo + n if n < 2**62 else n))
    assert got == want


@settings(max_examples=10, deadline=None)
@given(positions, ranges, st.integers(1, 4))
def test_range_summary_equals_brute_force(spark, pos, rngs, bits):
    """Ranges start and end inside blocks and at their bounds; one position in two is
    delivered twice, and one range is listed twice."""
    ends = [(p, lo, lo + n) for p, lo, n in rngs] + [(1, -2**62, 2**63 - 1), (0, 0, 1 << bits)]
    recs = spark.createDataFrame([("t", p, o, o * 7 % 50) for p, o in pos + pos[::2]],
                                 "topic string, partition int, offset long, at long")
    rows = spark.createDataFrame([("t", *r, i) for i, r in enumerate(ends)] + [("t", *ends[0], 0)],
                                 "topic string, partition int, from_offset long, "
                                 "until_offset long, range_id int")
    got = sorted((r.range_id, r.present, r.newest) for r in summarise_ranges(
        recs, rows, latest="at", block_bits=bits).collect())
    inside = [[o * 7 % 50 for q, o in pos if q == p and lo <= o < hi] for p, lo, hi in ends]
    assert got == [(i, len(x), max(x, default=None)) for i, x in enumerate(inside)]
