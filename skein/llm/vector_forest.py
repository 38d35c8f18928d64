"""Nearest neighbours by inner product through a forest of random-projection trees.

Each tree splits space by hyperplanes between two random centres.  A query walks all trees
through one priority queue that always opens the nearest unopened side, whichever tree it is
in, until it has collected its leaves.  Candidates in those leaves are scored exactly.

The trees are fitted on a bounded sample and then hold every vector.  Equal vectors are one
entry with their smallest ids, which is all that a result can name, so copies cost nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.common import materialize

# Vectors that the trees are fitted on, and leaves per tree while a leaf is not too large.
SAMPLE = 20_000
LEAVES = 64
LEAF_ROWS = 20_000
# Queries that one group scores against a leaf; more are dealt over several groups.
GROUP_QUERIES = 20_000


class Tree:
    """Hyperplanes of one tree; ``children`` are node numbers, or -1 - leaf."""

    def __init__(self, sample: np.ndarray, leaves: int, rng: np.random.Generator):
        self.normals, self.offsets, self.children = [], [], []
        self.leaves = 0
        self.root = self._split(sample, max(1, -(-len(sample) // leaves)), rng)
        self.normals, self.offsets = np.array(self.normals), np.array(self.offsets)

    def _split(self, x: np.ndarray, limit: int, rng: np.random.Generator) -> int:
        if len(x) > limit:
            a, b = x[rng.choice(len(x), 2, replace=False)]
            for _ in range(6):
                near = x @ (a - b) > (a @ a - b @ b) / 2
                if near.all() or not near.any():
                    break
                a, b = x[near].mean(axis=0), x[~near].mean(axis=0)
            normal = (a - b) / max(np.linalg.norm(a - b), 1e-30)
            side = x @ normal
            offset = np.median(side)
            right = side > offset
            if right.any():
                node = len(self.normals)
                self.normals.append(normal)
                self.offsets.append(offset)
                self.children.append(None)
                self.children[node] = (self._split(x[~right], limit, rng), self._split(x[right], limit, rng))
                return node
        self.leaves += 1
        return -self.leaves

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row of ``x``."""
        out = np.zeros(len(x), np.int32)
        todo = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -1 - node
                continue
            right = x[rows] @ self.normals[node] > self.offsets[node]
            todo += [(self.children[node][0], rows[~right]), (self.children[node][1], rows[right])]
        return out


def nearest_leaves(trees: list[Tree], query: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The ``count`` (tree, leaf) pairs nearest to ``query`` over all trees."""
    sides = [tree.normals @ query - tree.offsets if len(tree.normals) else None for tree in trees]
    queue = [(-np.inf, t, tree.root) for t, tree in enumerate(trees)]
    found = []
    while queue and len(found) < count:
        distance, t, node = heapq.heappop(queue)
        if node < 0:
            found.append((t, -1 - node))
            continue
        side = float(sides[t][node])
        left, right = trees[t].children[node]
        heapq.heappush(queue, (max(distance, side), t, left))
        heapq.heappush(queue, (max(distance, -side), t, right))
    return found


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def _route(forest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0)) if batch.num_rows else None
            for t, tree in enumerate(forest.value["trees"] if batch.num_rows else ()):
                yield pa.record_batch(
                    [pa.array(np.full(len(x), t, np.int32)), pa.array(tree.leaf_of(x)), *batch.columns],
                    names=["tree", "leaf", *batch.schema.names])
    return run


def _visit(forest, visits: int, k: int):
    """The leaves that each query opens, and a score that its ``k`` nearest there reach: the
    k-th best among the sampled vectors in those leaves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, sample = forest.value["trees"], forest.value["sample"]
        homes = [tree.leaf_of(sample) for tree in trees]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                x = _matrix(part.column(0))
                score = x @ sample.T
                rows, where, least = [], [], []
                for i, query in enumerate(x):
                    leaves = nearest_leaves(trees, query, visits)
                    opened = np.zeros((len(trees), max(tree.leaves for tree in trees)), bool)
                    opened[tuple(np.array(leaves).T)] = True
                    seen = np.any([opened[t, home] for t, home in enumerate(homes)], axis=0)
                    seen &= sample[:, 0] != query[0]
                    reached = score[i, seen]
                    least.append(np.partition(reached, -k)[-k] - 1e-9 if len(reached) >= k else -np.inf)
                    rows += [i] * len(leaves)
                    where += leaves
                tree, leaf = np.array(where, np.int32).reshape(-1, 2).T
                yield pa.record_batch([pa.array(tree), pa.array(leaf), *part.take(pa.array(rows)).columns,
                                       pa.array(np.array(least)[rows])],
                                      names=["tree", "leaf", *part.schema.names, "least"])
    return run


def _score(k: int):
    def run(members: pa.Table, queries: pa.Table) -> pa.Table:
        query_ids, rows, scores = [], [], []
        if members.num_rows and queries.num_rows:
            x = _matrix(members["vector"].combine_chunks())
            q = _matrix(queries["vector"].combine_chunks())
            least = queries["least"].to_numpy()
            ids = queries["query"].to_numpy()
            for start in range(0, len(q), 256):
                score = q[start:start + 256] @ x.T
                i, j = np.nonzero(score >= least[start:start + 256, None])
                query_ids.append(ids[start + i])
                rows.append(j)
                scores.append(np.einsum("ij,ij->i", q[start + i], x[j]))
        empty = [np.zeros(0, np.int64)]
        at = np.concatenate(rows or empty)
        return pa.table({"query": np.concatenate(query_ids or empty).astype(np.int64),
                         "ids": members["ids"].combine_chunks().take(pa.array(at.astype(np.int64))),
                         "score": np.concatenate(scores or empty).astype(np.float64)})
    return run


def nearest_vectors(df: DataFrame, queries: Column, id_col: str = "vec_id",
                    vector_col: str = "embedding", k: int = 20, trees: int = 8,
                    visited: float = 0.25) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``queries`` holds, itself left out:
    (query_id, rank from 1, vec_id, score), ties to the smaller id.

    Nearness is the inner product in double precision.  ``visited`` is the share of all
    leaves that a query opens.  Vectors without structure need about a quarter for a recall
    of 0.9; real embeddings need far less.

    Rows with a null id, and vectors that are null, empty, zero or hold null or non-finite
    components take no part.  All vectors must have one length.  Rows that repeat an id with
    another vector count as separate rows.
    """
    value = F.col("vector")
    rows = df.select(F.col(id_col).cast("long").alias("id"), queries.alias("is_query"),
                     F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.exists(value, lambda c: c != 0)
                      & F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    order = Window.partitionBy("vector").orderBy("id")
    entries = materialize(rows.distinct().withColumn("rn", F.row_number().over(order)).where(f"rn <= {k + 1}")
                          .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = materialize(rows.where("is_query").select("id", "vector").distinct())
    n, n_asked = entries.count(), asked.count()
    share = min(1.0, SAMPLE / max(n, 1))
    picked = (entries.where(F.expr(f"pmod(xxhash64(vector), 1000000) < {1e6 * share}"))
              .select("vector").limit(2 * SAMPLE).toArrow()["vector"])
    if not len(picked):
        picked = entries.select("vector").limit(SAMPLE).toArrow()["vector"]
    sample = _matrix(picked.combine_chunks())
    leaves = max(LEAVES, -(-n // LEAF_ROWS))
    forest = df.sparkSession.sparkContext.broadcast({
        "trees": [Tree(sample, leaves, np.random.default_rng(t)) for t in range(trees if len(sample) else 0)],
        "sample": sample})

    deals = 1 + int(n_asked * visited) // GROUP_QUERIES
    heads = asked.groupBy("vector").agg(F.min("id").alias("query"))
    members = (entries.mapInArrow(_route(forest), "tree int, leaf int, vector array<double>, ids array<long>")
               .withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(deals - 1)))))
    visits = heads.mapInArrow(_visit(forest, max(1, round(visited * leaves * trees)), k),
                              "tree int, leaf int, vector array<double>, query long, least double"
                              ).withColumn("deal", F.expr(f"pmod(xxhash64(query), {deals})"))
    keys = ["tree", "leaf", "deal"]
    visits = visits.withColumn("deal", F.col("deal").cast("int"))
    found = (members.groupBy(*keys).cogroup(visits.groupBy(*keys))
             .applyInArrow(_score(k), "query long, ids array<long>, score double").distinct())
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = (found.select("query", "score", F.explode("ids").alias("vec_id"))
             .withColumn("place", F.row_number().over(best)).where(f"place <= {k + 1}"))
    expanded = (asked.join(heads, "vector").select(F.col("id").alias("query_id"), "query")
                .join(found, "query").where("vec_id != query_id"))
    final = Window.partitionBy("query_id").orderBy("place")
    return (expanded.withColumn("rank", F.row_number().over(final)).where(f"rank <= {k}")
            .select("query_id", "rank", "vec_id", "score"))
