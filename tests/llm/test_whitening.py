"""Whitened vectors against an eigendecomposition of the covariance."""

import numpy as np
import pytest

from skein.llm.whitening import whitened_rows

SCHEMA = "vec_id long, embedding array<float>, n string"


def check(spark, rows, components=4):
    good = [(i, v) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all()]
    x = np.floor(256 * np.array([v for _, v in good], np.float32).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    frame = spark.createDataFrame([(i, v, "a") for i, v in rows], SCHEMA)
    got = whitened_rows(frame, components=components).collect()
    varying = int((variances > 1e-9 * variances[0]).sum())
    assert len(got) == len(good) * varying
    for c in range(varying):
        mine = {r.vec_id: r for r in got if r.component == c + 1}
        want = (x - sums / n) @ vectors[:, c] / np.sqrt(variances[c])
        found = np.array([mine[i].whitened for i, _ in good])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-8
        for (i, _), row in zip(good, x):
            assert mine[i].deviation == sum(int(d)**2 for d in n * row - sums) and mine[i].n == n
            assert mine[i].explained == pytest.approx(variances[c] / np.cov(fit.T, bias=True).trace(), rel=1e-9)
            assert mine[i].identity_error < 1e-9


def test_embeddings(spark, small, odd):
    for root in (small, odd):
        rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").distinct().collect()
        ids = [r[0] for r in rows]
        check(spark, [tuple(r) for r in rows if ids.count(r[0]) == 1])


def test_dependent_constant_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(80):
        a, b = rng.normal(size=2) * (1.0, 0.1)
        a, b = np.floor(256 * a) / 256, np.floor(256 * b) / 256
        rows.append((i, [float(a), float(a + b), float(b), 7.0]))
    rows += [(100 + i, rows[0][1]) for i in range(50)]
    rows += [(200, None), (201, []), (202, [None, 1.0, 1.0, 1.0]), (203, [float("nan")] * 4), (204, [float("inf")] * 4)]
    check(spark, rows)


def test_nothing_varies(spark):
    for rows in ([], [(1, [1.0, 2.0], "a")], [(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "a")], [(1, None, "a")]):
        assert whitened_rows(spark.createDataFrame(rows, SCHEMA)).collect() == []
    rows = [(1, [1.0, 2.0], "a"), (2, [2.0, 2.0], "a"), (3, [1.0], "a"), (None, [1.0, 2.0], "a")]
    assert sorted(str(r.vec_id) for r in whitened_rows(spark.createDataFrame(rows, SCHEMA)).collect()) == ["1", "2", "None"]


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(1, [1e9, 0.0], "a"), (2, [0.0, 0.0], "a"), (3, [0.0, 1.0], "a")]
    got = {r.vec_id: r.deviation for r in whitened_rows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] is None
