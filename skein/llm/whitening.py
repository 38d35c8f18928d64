"""Whitening of vectors by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix A that no machine holds.  One pass sums its
Gram matrix, whose Cholesky factor R turns A into a better conditioned Q = A R^-1 through
triangular solves inside the tasks.  A small shift keeps the first factorisations possible for
almost dependent columns.  Passes repeat until the columns of Q are orthonormal; the product of
all factors then has the singular values and right singular vectors of A, to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.common import materialize

# Most passes, and the distance from orthonormal columns at which they end.
PASSES = 6
ORTHONORMAL = 1e-12
# Components whose variance is below this share of the largest one count as constant.
CONSTANT = 1e-20
_ROWS = 4096


@dataclass
class Whitening:
    """A fitted whitening: ``n`` vectors with per-dimension ``sums``, unit ``components`` as rows
    by falling ``variances``, each one's share of the total variance (``explained``), and how far
    the whitened vectors' covariance is from the identity."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def _rows(column: pa.Array, dims: int) -> Iterator[np.ndarray]:
    for start in range(0, len(column), _ROWS):
        part = column.slice(start, _ROWS)
        yield part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(part), dims)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n*x - sums: the distance from the mean, times n, in whole numbers.  They are Python's own
    where 64 bits might not hold their squares' sum."""
    widest = n * max(int(np.abs(x).max(initial=0)), 1) + max(abs(int(s)) for s in sums)
    if widest ** 2 * len(sums) < 2**63:
        return n * x - sums.astype(np.int64)
    return n * x.astype(object) - sums


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (deviations(x, n, sums) / n).astype(np.float64)


def _forward_solve(lower: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The q with ``lower`` @ q = ``b``, for a lower triangular matrix."""
    q = np.empty_like(b)
    for i in range(len(b)):
        q[i] = (b[i] - lower[i, :i] @ q[:i]) / lower[i, i]
    return q


def _gram(vectors: DataFrame, n: int, sums: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Gram matrix of the centred rows after a triangular solve with each of ``factors``."""
    dims = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            for x in _rows(batch.column(0), dims):
                q = _centred(x, n, sums).T
                for factor in factors:
                    q = _forward_solve(factor.T, q)
                total += q @ q.T
        yield pa.record_batch([pa.array(np.arange(dims * dims, dtype=np.int32)), pa.array(total.ravel())],
                              names=["at", "value"])

    cells = vectors.mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    out = np.zeros(dims * dims)
    found = cells.toArrow()
    out[found["at"].to_numpy()] = found["value"].to_numpy()
    return out.reshape(dims, dims)


def _factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper triangular R with R^T R = ``gram`` plus a shift, which is 0 unless ``shifted`` or needed."""
    dims = len(gram)
    least = 11 * (n * dims + dims * (dims + 1)) * 2.0**-53 * np.linalg.norm(gram, 2)
    shift = least if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(dims)).T
        except np.linalg.LinAlgError:
            shift = max(least, 10 * shift)


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening | None:
    """Whitening of ``vectors``, whose one column is an array<long> of one length; each row counts.

    Returns None without rows or where all vectors are equal.  What reaches the driver are sums
    and one matrix of the vectors' width squared.  Constant components are left out.
    """
    sized = vectors.toDF("x")
    sums = (sized.select(F.posexplode("x")).groupBy("pos")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
            .orderBy("pos").collect())
    if not sums:
        return None
    n, total = sums[0].n, np.array([int(r.total) for r in sums], object)
    gram = _gram(sized, n, total, [])
    trace = float(np.trace(gram))
    if trace == 0:
        return None
    factors: list[np.ndarray] = []
    while len(factors) < PASSES and np.abs(gram - np.eye(len(gram))).max() > ORTHONORMAL:
        factors.append(_factor(gram, n, shifted=not factors))
        gram = _gram(sized, n, total, factors)
    # Q may still lack directions in which no vector varies; its Gram matrix says which.
    values, basis = np.linalg.eigh(gram)
    whole = np.sqrt(np.maximum(values, 0))[:, None] * basis.T
    for factor in reversed(factors):
        whole = whole @ factor
    _, singular, directions = np.linalg.svd(whole)
    keep = singular**2 > CONSTANT * singular[0]**2
    variances, directions = singular[keep][:components]**2 / n, directions[:len(keep)][keep][:components]
    fitted = Whitening(n, total, directions, variances, variances * n / trace)
    fitted.identity_error = _identity_error(sized, fitted)
    return fitted


def whiten(x: np.ndarray, fitted: Whitening) -> np.ndarray:
    """Coordinates of the rows of ``x`` along the components, each with variance 1."""
    return _centred(x, fitted.n, fitted.sums) @ fitted.components.T / np.sqrt(fitted.variances)


def _identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    dims, k = len(fitted.sums), len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            for x in _rows(batch.column(0), dims):
                y = np.column_stack([whiten(x, fitted), np.ones(len(x))])
                total += y.T @ y
        yield pa.record_batch([pa.array(np.arange((k + 1)**2, dtype=np.int32)), pa.array(total.ravel())],
                              names=["at", "value"])

    cells = vectors.mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value")).orderBy("at")
    total = np.array([r[1] for r in cells.collect()]).reshape(k + 1, k + 1) / fitted.n
    covariance = total[:k, :k] - np.outer(total[k, :k], total[k, :k])
    return float(np.abs(covariance - np.eye(k)).max())


def usable(vector: Column) -> Column:
    """Whether ``vector`` is an array with entries, all of them finite numbers."""
    return (F.coalesce(F.size(vector) > 0, F.lit(False))
            & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))


def whitened_rows(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  components: int = 4, scale: int = 256) -> DataFrame:
    """One row per vector and component: id, ``component`` (from 1, by falling variance), ``n``,
    ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Entries c become the whole numbers floor(``scale`` * c).  The whitening is fitted on all
    different vectors, so copies carry no extra weight.  ``deviation`` is the sum over all
    dimensions of (n*x - sum)^2, null where 64 bits do not hold it.

    Vectors that are null or empty, or hold null or non-finite entries, take no part, and neither
    do those whose length is not the most frequent one.  Repeated rows and null ids stay.
    The result is empty where all vectors are equal, since nothing varies then.
    """
    entry = F.col("vector")
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    rows = rows.where(usable(entry)).select(
        "id", F.transform(entry, lambda c: F.floor(c * scale).cast("long")).alias("x"))
    schema = (f"{id_col} {df.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    length = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    fitted = None
    if length is not None:
        rows = rows.where(F.size("x") == length.dims)
        fitted = fit_whitening(materialize(rows.select("x").distinct()), components)
    if fitted is None:
        return df.sparkSession.createDataFrame([], schema)
    model = df.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = model.value
        k = len(f.variances)
        for batch in batches:
            at = 0
            for x in _rows(batch.column(1), len(f.sums)):
                squares = (deviations(x, f.n, f.sums)**2).sum(axis=1)
                exact = [int(s) if s < 2**63 else None for s in squares]
                each = np.repeat(np.arange(len(x)), k)
                yield pa.record_batch([
                    batch.column(0).take(pa.array(at + each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), f.n)), pa.array(exact, pa.int64()).take(pa.array(each)),
                    pa.array(whiten(x, f).ravel()), pa.array(np.tile(f.explained, len(x))),
                    pa.array(np.full(len(each), f.identity_error))],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])
                at += len(x)

    return rows.mapInArrow(run, schema)
