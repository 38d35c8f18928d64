"""Severity of abusive language by cumulative-link ordinal regression.

Grades are ordered: 0 is clean, higher is worse.  One weight per word serves all grades, and
only the thresholds between grades differ: P(grade > k) = sigmoid(score - threshold k).  The
expected severity is the sum of these probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.words import byte_slices, column, tidy
from skein.operators.common import materialize

# Labelled documents that a model is fitted on, and words that it may weigh.
MAX_LABELLED = 20_000
MAX_WORDS = 2_000
# A word needs this many documents of either kind before it may have a weight.
LEAST_DOCUMENTS = 4
# ... and must tell them apart this clearly; chance gives one word in 10,000 as much.
LEAST_SURPRISE = 15.1
_WORD = re.compile(r"\w+")


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: list[float]

    def severity(self, text: str | None) -> float:
        """Expected grade, from 0 to the number of thresholds."""
        found = Counter(w for w in _WORD.findall((text or "").lower()) if w in self.weights)
        score = sum(self.weights[w] * np.log1p(n) for w, n in found.items())
        return float(sum(1 / (1 + np.exp(min(t - score, 700.0))) for t in self.thresholds))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray,
                width: int, penalty: float = 2e-4, steps: int = 600, rate: float = 0.05
                ) -> tuple[np.ndarray, np.ndarray]:
    """Weights and increasing thresholds that fit ``grades`` from sparse features, given as
    (row, column, value) triples, by gradient steps on the penalised likelihood."""
    top = int(grades.max())
    above = np.array([(grades > k).mean() for k in range(top)]).clip(1e-6, 1 - 1e-6)
    start = np.log((1 - above) / above)
    # The first threshold, then the logarithms of the gaps, which keeps them in order.
    free = np.r_[np.zeros(width), start[:1], np.log(np.maximum(np.diff(start), 1e-3))]
    mean, spread = np.zeros_like(free), np.zeros_like(free)
    n = len(grades)
    for step in range(1, steps + 1):
        gaps = np.exp(free[width + 1:])
        bounds = np.r_[-np.inf, free[width] + np.r_[0.0, np.cumsum(gaps)], np.inf]
        score = np.bincount(rows, values * free[columns], n)
        low, high = _sigmoid(bounds[grades] - score), _sigmoid(bounds[grades + 1] - score)
        low[grades == 0], high[grades == top] = 0, 1
        chance = np.maximum(high - low, 1e-12)
        d_low, d_high = low * (1 - low) / chance / n, high * (1 - high) / chance / n
        d_bounds = (np.bincount(grades, d_low, top + 1)[1:] - np.bincount(grades, d_high, top + 1)[:-1])
        d_score = d_high - d_low
        tail = np.cumsum(d_bounds[::-1])[::-1]
        slope = np.r_[np.bincount(columns, values * d_score[rows], width) + penalty * free[:width],
                      tail[0], tail[1:] * gaps]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        free = free - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-9)
    return free[:width], free[width] + np.r_[0.0, np.cumsum(np.exp(free[width + 1:]))]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, words, counts = [], [], []
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = Counter(_WORD.findall((text or "").lower()))
            rows += [row] * len(found)
            words += found.keys()
            counts += found.values()
        yield pa.record_batch([pa.array(rows, pa.int64()), pa.array(words, pa.string()),
                               pa.array(counts, pa.int64())], names=["row", "word", "n"])


def _surprise(share: float) -> Column:
    """Twice the log-likelihood ratio of a word's ``t`` toxic and ``c`` clean documents against
    the overall ``share`` of toxic ones; negative for words of clean documents."""
    n = F.col("t") + F.col("c")
    ratio = 2 * sum(F.when(F.col(k) > 0, F.col(k) * F.log(F.col(k) / (n * p))).otherwise(0.0)
                    for k, p in (("t", share), ("c", 1 - share)))
    return F.when(F.col("t") > n * share, ratio).otherwise(-ratio)


def fit_severity(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 toxic_col: str = "toxic", grades: int = 3) -> SeverityModel:
    """A model from documents labelled clean (0) or toxic (1) in ``labels``.

    Toxic documents are graded 1 to ``grades`` by how many words they hold that tell toxic
    from clean ones.  Fits on at most about ``MAX_LABELLED`` labelled documents, chosen by a
    hash of their id.  Rows with a null id or label are left out.  Without labels of both
    kinds every text has severity 0.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(toxic_col).cast("int").alias("toxic")).dropna()
    share = min(1.0, MAX_LABELLED / max(known.count(), 1))
    known = known.where(F.expr(f"pmod(xxhash64(_id), 1000000) < {1e6 * share}")).groupBy("_id").agg(
        F.max("toxic").alias("toxic"))
    texts = (df.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
             .join(F.broadcast(known), "_id").select("_id", "_text", "toxic"))
    words = materialize(texts.select(F.col("_id").cast("long"), "_text").mapInArrow(
        tidy(_word_counts), "row long, word string, n long").join(
        F.broadcast(known.withColumnRenamed("_id", "row")), "row"))
    kinds = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    clean, toxic = kinds.get(0, 0), kinds.get(1, 0)
    if not clean or not toxic:
        return SeverityModel({}, [])
    told = (words.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
            .where(F.col("t") + F.col("c") >= LEAST_DOCUMENTS)
            .select("word", _surprise(toxic / (toxic + clean)).alias("z"))
            .where(F.abs("z") > LEAST_SURPRISE).orderBy(F.desc(F.abs("z")), "word").limit(MAX_WORDS))
    vocabulary = told.toArrow().to_pandas()
    if not len(vocabulary):
        return SeverityModel({}, [])
    index = {w: i for i, w in enumerate(vocabulary["word"])}
    # From an Arrow table, Spark makes the rows itself and starts no Python workers for them.
    numbered = df.sparkSession.createDataFrame(pa.table({"word": list(index), "i": pa.array(range(len(index)), pa.int32())}))
    cells = words.join(F.broadcast(numbered), "word").select("row", "i", "n").toArrow().to_pandas()
    order = texts.select(F.col("_id").cast("long").alias("row"), "toxic").distinct().toArrow().to_pandas()
    place = {r: i for i, r in enumerate(order["row"])}
    rows = cells["row"].map(place).to_numpy(np.int64)
    columns = cells["i"].to_numpy(np.int64)
    counts = cells["n"].to_numpy(float)
    hostile = vocabulary["z"].to_numpy() > 0
    amount = np.bincount(rows, counts * hostile[columns], len(order))
    toxic_rows = order["toxic"].to_numpy() == 1
    steps = np.quantile(amount[toxic_rows], np.arange(1, grades) / grades)
    graded = np.where(toxic_rows, 1 + np.searchsorted(steps, amount, "left"), 0)
    graded = np.unique(graded, return_inverse=True)[1]
    weights, thresholds = fit_ordinal(rows, columns, np.log1p(counts), graded, len(index))
    return SeverityModel(dict(zip(index, weights.tolist())), thresholds.tolist())


def _score(text_col: str, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(column(batch, text_col)):
                part = batch.slice(a, b - a)
                found = [model.value.severity(x) for x in column(part, text_col).to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(found, pa.float64())],
                                      names=[*part.schema.names, "severity"])
    return run


def add_severity(df: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``df`` with the expected ``severity`` of each whole text.  A null or empty text scores as
    one without any known word.  An input column ``severity`` is replaced."""
    clean = df.drop("severity")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in clean.schema)
    shared = df.sparkSession.sparkContext.broadcast(model)
    return clean.mapInArrow(tidy(_score(text_col, shared)), f"{fields}, severity double")
