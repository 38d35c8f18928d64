"""The best documents for every item of a query set, by lexical score.

Items and documents are vectors over the items' terms: how much a term weighs for an item, and
how much a document offers of it.  Both sides form trees whose nodes hold the largest coordinate
of anything below them.  The product of two nodes therefore bounds every score between their
members.  A search walks both trees together and leaves out all pairs of nodes whose bound is
below the weakest score that still counts for the items, so whole batches are skipped and
nothing is missed.

Documents pass through Python twice: once to count terms, of which only those that items use
are written down, and once to search.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.words import byte_slices, column, find_words
from skein.session import new_job_dir

# Items, and bytes of their texts, that one pass over the documents searches for.
BLOCK_ITEMS, BLOCK_BYTES = 500, 64 << 10
# Items and documents in a leaf, and cells of the largest matrix of documents and terms.
ITEM_LEAF, DOCUMENT_LEAF = 8, 32
MATRIX_CELLS = 1 << 22
# Documents that are scored beforehand to find out which scores count.
FIRST_DOCUMENTS = 20_000

# Letters, digits and everything beyond ASCII make up terms; A-Z are lower-cased.
_TERM_BYTE = np.full(256, 32, np.uint8)
for _low, _high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _TERM_BYTE[_low:_high] = np.arange(_low, _high)
_TERM_BYTE[0x41:0x5B] = np.arange(0x61, 0x7B)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of ``texts`` in order, and where each text's terms start."""
    texts = pc.fill_null(texts, "")
    _, offsets, values = texts.buffers()
    if values is not None:
        data = _TERM_BYTE[np.frombuffer(values, np.uint8)]
        texts = pa.Array.from_buffers(texts.type, len(texts), [None, offsets, pa.py_buffer(data)],
                                      offset=texts.offset)
    words = find_words(texts)
    return words.hashes, words.first


def _counted(owner: np.ndarray, term: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, term, occurrences), sorted by owner and term."""
    cells, counts = np.unique(owner * width + term, return_counts=True)
    return cells // width, cells % width, counts


@dataclass
class ItemTree:
    """Items in tree order with their terms' weights, and the nodes over them.

    ``weights`` has a row per item and a column per term of ``terms`` (sorted hashes).  Node i
    covers the items ``spans[i]`` and has the column maxima ``maxima[i]``; ``children[i]`` is
    None for a leaf.
    """
    terms: np.ndarray
    weights: np.ndarray
    maxima: np.ndarray
    spans: list[tuple[int, int]]
    children: list[tuple[int, int] | None]


def _halves(n: int, leaf: int) -> tuple[list[tuple[int, int]], list[tuple[int, int] | None]]:
    """Spans and children of a tree that halves ``n`` rows in order; node 0 is the root."""
    spans, children = [(0, n)], []
    for lo, hi in spans:
        if hi - lo > leaf:
            middle = (lo + hi) // 2
            children.append((len(spans), len(spans) + 1))
            spans += [(lo, middle), (middle, hi)]
        else:
            children.append(None)
    return spans, children


def _maxima(rows: np.ndarray, spans: list[tuple[int, int]],
            children: list[tuple[int, int] | None]) -> np.ndarray:
    out = np.zeros((len(spans), rows.shape[1]), rows.dtype)
    for i in range(len(spans) - 1, -1, -1):
        below = children[i]
        out[i] = np.maximum(out[below[0]], out[below[1]]) if below else rows[slice(*spans[i])].max(axis=0)
    return out


def _like_order(rows: np.ndarray) -> np.ndarray:
    """An order that puts rows with the same large coordinates side by side."""
    return np.lexsort((rows.sum(axis=1), rows.argmax(axis=1)))


def search_batch(tree: ItemTree, offers: np.ndarray, weakest: np.ndarray,
                 found: Callable[[int, np.ndarray, np.ndarray], float]) -> int:
    """Walk ``tree`` and a tree over the documents ``offers`` together.

    ``weakest`` holds the score that each item's next document must reach.  ``found`` takes an
    item, document rows and their scores, and returns the item's new weakest score.  Returns the
    number of (item, document) pairs scored.
    """
    order = _like_order(offers)
    offers = offers[order]
    spans, children = _halves(len(offers), DOCUMENT_LEAF)
    bound = _maxima(offers, spans, children) @ tree.maxima.T
    scored = 0
    queue = [(-bound[0, 0], 0, 0)]
    while queue:
        top, d, i = heapq.heappop(queue)
        items = slice(*tree.spans[i])
        if -top < weakest[items].min():
            continue
        below, under = children[d], tree.children[i]
        if below is None and under is None:
            docs = slice(*spans[d])
            used = np.flatnonzero(tree.maxima[i])
            score = tree.weights[items][:, used] @ offers[docs][:, used].T
            scored += score.size
            for row, item in enumerate(range(items.start, items.stop)):
                good = np.flatnonzero((score[row] >= weakest[item]) & (score[row] > 0))
                if len(good):
                    weakest[item] = found(item, order[docs.start + good], score[row][good])
        elif under is None or (below is not None and spans[d][1] - spans[d][0] > items.stop - items.start):
            for child in below:
                heapq.heappush(queue, (-bound[child, i], child, i))
        else:
            for child in under:
                heapq.heappush(queue, (-bound[d, child], d, child))
    return scored


def _count_terms(model):
    """Each document's number of terms and its counts of the items' terms.  A last row sums up the
    task: its documents with terms, all their terms, and how many documents hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = model.value
        width = len(terms)
        holders, documents, length = np.zeros(width, np.int64), 0, 0
        names = ["doc_id", "documents", "n", "terms", "counts"]
        for batch in batches:
            texts = column(batch, "text")
            for start, stop in byte_slices(texts):
                hashes, first = _terms(texts.slice(start, stop - start))
                n = np.diff(first)
                documents, length = documents + int((n > 0).sum()), length + int(n.sum())
                at = np.minimum(np.searchsorted(terms, hashes), width - 1)
                hit = np.flatnonzero(terms[at] == hashes)
                owner = np.searchsorted(first, hit, "right") - 1
                owner, term, counts = _counted(owner, at[hit], width)
                holders += np.bincount(term, minlength=width)
                ends = np.searchsorted(owner, np.arange(len(n) + 1)).astype(np.int32)
                yield pa.record_batch([
                    column(batch, "doc_id").slice(start, stop - start), pa.nulls(len(n), pa.int64()), pa.array(n),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(term.astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.astype(np.int32)))], names=names)
        some = np.flatnonzero(holders)
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.array([documents]), pa.array([length]),
                               pa.array([some.astype(np.int32)]), pa.array([holders[some].astype(np.int32)])],
                              names=names)
    return run


def _search(model, k: int):
    """The ``k`` best of a task's documents for each item, as far as they can count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, weakest, documents, length = model.value
        width, weakest = len(tree.terms), weakest.copy()
        best: list[list[tuple[int, int]]] = [[] for _ in weakest]
        rows = max(1, MATRIX_CELLS // width)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                n = column(part, "n").to_numpy()
                owner = np.repeat(np.arange(len(n)), pc.list_value_length(column(part, "terms")).to_numpy())
                tf = column(part, "counts").flatten().to_numpy().astype(np.int64)
                m = 25 + 75 * n * documents // length
                offers = np.zeros((len(n), width), tree.weights.dtype)
                offers[owner, column(part, "terms").flatten().to_numpy()] = (
                    1_000_000_000 * tf // (1000 * tf + 8 * m[owner]))
                ids = column(part, "doc_id").to_numpy()

                def found(item: int, at: np.ndarray, scores: np.ndarray) -> float:
                    for score, doc in zip(scores.tolist(), ids[at].tolist()):
                        entry = (int(score), -doc)
                        if len(best[item]) < k:
                            heapq.heappush(best[item], entry)
                        elif entry > best[item][0]:
                            heapq.heapreplace(best[item], entry)
                    least = best[item][0][0] if len(best[item]) == k else 0
                    return max(weakest[item], least)

                search_batch(tree, offers, weakest, found)
        rows = [(i, -doc, score) for i, entries in enumerate(best) for score, doc in entries if score >= weakest[i]]
        item, doc, score = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.record_batch([pa.array(item.astype(np.int32)), pa.array(doc), pa.array(score)],
                              names=["item", "doc_id", "score"])
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(documents: DataFrame, texts: list[str], k: int) -> DataFrame:
    """(item, rank, doc_id, score) for ``texts``, whose places in the list are the items."""
    spark = documents.sparkSession
    hashes, first = _terms(pa.array(texts, pa.large_string()))
    terms = np.unique(hashes)
    if not len(terms):
        return spark.createDataFrame([], "item int, rank int, doc_id long, score long")
    folder = new_job_dir(spark, "term-counts")
    (documents.mapInArrow(_count_terms(spark.sparkContext.broadcast(terms)),
                          "doc_id long, documents long, n long, terms array<int>, counts array<int>")
     .write.parquet(folder))
    counted = spark.read.parquet(folder)
    sums = counted.where("documents IS NOT NULL")
    n_documents, length = sums.agg(F.sum("documents"), F.sum("n")).first()
    holders = np.zeros(len(terms), np.int64)
    held = (sums.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
            .groupBy("t.terms").agg(F.sum("t.counts").alias("n")).toArrow())
    holders[held["terms"].to_numpy()] = held["n"].to_numpy()

    worth = np.floor(1000 * np.log((2 * (n_documents or 0) + 2) / (2 * holders + 1))).astype(np.int64)
    owner, term, times = _counted(np.repeat(np.arange(len(texts)), np.diff(first)),
                                  np.searchsorted(terms, hashes), len(terms))
    weights = np.zeros((len(texts), len(terms)), np.int64)
    weights[owner, term] = worth[term] * times
    # Scores are whole numbers below a million times the weights; doubles are faster where exact.
    if int(weights.sum(axis=1).max()) * 1_000_000 < 2**53:
        weights = weights.astype(np.float64)
    order = _like_order(weights)
    spans, children = _halves(len(texts), ITEM_LEAF)
    tree = ItemTree(terms, weights[order], _maxima(weights[order], spans, children), spans, children)

    def search(rows: DataFrame, weakest: np.ndarray) -> DataFrame:
        model = spark.sparkContext.broadcast((tree, weakest, n_documents, length))
        return _best(rows.mapInArrow(_search(model, k), "item int, doc_id long, score long"), k)

    scored = counted.where("documents IS NULL AND doc_id IS NOT NULL AND size(terms) > 0").select("doc_id", "n", "terms", "counts")
    weakest = np.zeros(len(texts), weights.dtype)
    share = FIRST_DOCUMENTS / max(n_documents, 1)
    if share < 1:
        first_documents = scored.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * share))
        for row in search(first_documents, weakest).where(F.col("rank") == k).collect():
            weakest[row.item] = row.score
    back = spark.createDataFrame([(i, int(o)) for i, o in enumerate(order)], "item int, place int")
    return (search(scored, weakest).join(F.broadcast(back), "item")
            .select(F.col("place").alias("item"), "rank", "doc_id", "score"))


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item id, ``rank`` (from
    1), document id and ``score``; ties go to the smaller document id.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.  Scores
    are whole numbers that grow with a term's rarity and its share of the document.  Items are
    searched for in blocks of bounded size, each in one pass over the documents.

    A null text has no terms.  Documents without an id count in the statistics but are never
    returned.  Rows that repeat a document count as documents of their own.  Of items that repeat
    an id, the greatest text is used; an item without terms has no rows.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    asked = items.select(F.col(f"`{item_col}`").alias("item_id"), F.col(f"`{item_text_col}`").alias("text"))
    asked = asked.groupBy("item_id").agg(F.max("text").alias("text")).where("text IS NOT NULL")
    out = f"{item_col} {items.schema[item_col].dataType.simpleString()}, rank int, {id_col} long, score long"
    blocks, block, size = [], [], 0

    def search() -> None:
        ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)],
                                    f"item int, {out.split(',')[0]}")
        found = _search_block(docs, [row.text for row in block], k)
        blocks.append(found.join(F.broadcast(ids), "item").select(item_col, "rank", "doc_id", "score")
                      .withColumnRenamed("doc_id", id_col))

    for row in asked.toLocalIterator():
        if len(block) == BLOCK_ITEMS or (block and size + len(row.text.encode()) > BLOCK_BYTES):
            search()
            block, size = [], 0
        block.append(row)
        size += len(row.text.encode())
    if block:
        search()
    return reduce(DataFrame.union, blocks) if blocks else spark.createDataFrame([], out)
