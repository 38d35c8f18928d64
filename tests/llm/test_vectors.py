"""Nearest vectors against brute force."""

import numpy as np
from pyspark.sql import functions as F

from skein.llm.vector_forest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, k):
    good = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if i is not None and v
            and None not in v and np.isfinite(v).all() and np.any(np.array(v))]
    out = {}
    for q, x in good:
        if q % 20 == 0:
            others = sorted((-float(x @ y), i) for i, y in good if i != q)
            out[q] = [(i, -s) for s, i in others[:k]]
    return out


def found(frame, k, **options):
    out = {}
    for r in nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=k, **options).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_recall_on_embeddings(spark, medium):
    frame = spark.read.parquet(f"{medium}/embeddings.parquet")
    want, got = brute_force([tuple(r)[:2] for r in frame.collect()], 20), found(frame, 20)
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want) and all(len(x) == 20 for x in got.values())


def test_copies_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [1.0, 2.0, 0.5]) for i in range(60)]
    rows += [(i, rng.normal(size=3).tolist()) for i in range(60, 130)]
    rows += [(200, None), (201, []), (202, [0.0, 0.0, 0.0]), (203, [float("nan"), 1.0, 1.0]),
             (204, [None, 1.0, 1.0]), (205, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0])]
    got, want = found(spark.createDataFrame(rows, SCHEMA), 5, visited=1.0), brute_force(rows, 5)
    assert {q: [i for i, _ in x] for q, x in got.items()} == {q: [i for i, _ in x] for q, x in want.items()}
    assert all(abs(a[1] - b[1]) < 1e-9 for q in want for a, b in zip(got[q], want[q]))


def test_few_or_no_vectors(spark):
    assert found(spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0])], SCHEMA), 20) == {0: [(1, 0.5)]}
    assert found(spark.createDataFrame([(0, [1.0, 0.0])], SCHEMA), 20) == {}
    assert found(spark.createDataFrame([], SCHEMA), 20) == {}
