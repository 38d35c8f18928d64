"""Removal of word sequences that an earlier document already holds.

Every suffix of every document belongs to the group of its first ``min_words`` words.  Groups
are spread over the cluster by the hash of that prefix and sorted, which lays the leaves
below each node of that depth side by side.  A node with leaves from several documents is a
repeat: all of its occurrences but those of the smallest document go.  Deeper nodes add
nothing, because a longer repeat is a chain of such nodes; adjacent ones are joined into
maximal spans.

A prefix held by very many documents never gathers in one task: each map task keeps, per
prefix, only the occurrences of its smallest document for the shuffle, since the others are
repeats already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.words import byte_slices, column, find_words, gram_hashes, tidy
from skein.operators.common import checked_broadcast, materialize

# ``place`` holds the start and, above 32 bits, the number of windows (0 for a leaf).  What
# changes from row to row stands together, which halves the shuffle after compression.
_LEAF = "doc long, prefix long, place long"
# Bytes of text whose windows are compared before the shuffle, bytes of it that are cut into words
# at once, and most leaves sent to Spark at once.
_SLICE_BYTES = 16 << 20
_READ_BYTES = 1 << 20
_BATCH_ROWS = 1 << 16
# Windows are sorted in so many parts, by their hashes' first bits.
_PART_BITS = 3


def _runs(positions: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive positions within one document."""
    if not len(positions):
        return positions, positions
    new = np.r_[True, (np.diff(positions) != 1) | (np.diff(docs) != 0)]
    first = np.flatnonzero(new)
    return first, np.diff(np.r_[first, len(positions)])


def _leaf_batch(prefix, doc, start, n) -> pa.RecordBatch:
    place = start.astype(np.int64) | n.astype(np.int64) << 32
    return pa.record_batch([pa.array(doc.astype(np.int64)), pa.array(prefix.astype(np.int64)),
                            pa.array(place)], names=["doc", "prefix", "place"])


def _windows(texts: pa.Array, wanted: np.ndarray, min_words: int):
    """Hash, text number and start of every window of the ``wanted`` texts, and each text's number
    of words.  Texts are read a little at a time, and nothing else of them is kept."""
    # Every second byte can start a word; room that stays empty takes no memory.
    room = (pc.sum(pc.binary_length(texts)).as_py() or 0) + len(texts)
    keys, rows, starts = (np.empty(room // 2, kind) for kind in (np.uint64, np.int32, np.int32))
    counts, end = np.zeros(len(texts), np.int64), 0
    for a, b in byte_slices(texts, _READ_BYTES):
        w = find_words(texts.slice(a, b - a))
        counts[a:b] = np.diff(w.first)
        n = np.where(wanted[a:b], np.maximum(counts[a:b] - min_words + 1, 0), 0)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        new = slice(end, end := end + len(at))
        keys[new] = gram_hashes(w.hashes, min_words)[at + np.repeat(w.first[:-1], n)]
        rows[new] = np.repeat(np.arange(a, b), n)
        starts[new] = at
    return keys[:end], rows[:end], starts[:end], counts


def _repeated_here(key: np.ndarray, row: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each window, of the text ``row``, also starts in a smaller document among ``doc``."""
    repeat = np.zeros(len(key), bool)
    parts = (key >> np.uint64(64 - _PART_BITS)).astype(np.uint8)
    for part in range(1 << _PART_BITS):
        some = np.flatnonzero(parts == part)
        if not len(some):
            continue
        ordered = key[some]
        order = np.argsort(ordered, kind="stable")
        ordered = ordered[order]
        new = np.r_[True, ordered[1:] != ordered[:-1], True]
        # Most windows are the only ones of their kind and need no further look.
        shared = ~(new[:-1] & new[1:])
        order, node = some[order[shared]], np.flatnonzero(new[:-1][shared])
        if len(node):
            held_by = doc[row[order]]
            least = np.minimum.reduceat(held_by, node)
            repeat[order] = held_by > np.repeat(least, np.diff(np.r_[node, len(order)]))
    return repeat


def _leaves(texts: pa.Array, doc: np.ndarray, copy: np.ndarray, min_words: int) -> Iterator[pa.RecordBatch]:
    """Leaves to compare across tasks (n = 0), and spans of windows already known to repeat."""
    key, row, at, counts = _windows(texts, ~copy, min_words)
    again = np.flatnonzero(copy & (counts >= min_words))
    yield _leaf_batch(doc[again], doc[again], np.zeros(len(again)), counts[again] - min_words + 1)
    repeat = _repeated_here(key, row, doc)
    for i in range(0, len(key), _BATCH_ROWS):
        few = i + np.flatnonzero(~repeat[i:i + _BATCH_ROWS])
        yield _leaf_batch(key[few].view(np.int64), doc[row[few]], at[few], np.zeros(len(few)))
    at, window_doc = at[repeat], doc[row[repeat]]
    first, n = _runs(at, window_doc)
    span_doc, span_at = window_doc[first], at[first].astype(np.int64)
    yield _leaf_batch(span_doc * 0x9E3779B1 + span_at, span_doc, span_at, n)


def _suffixes(id_col: str, text_col: str, min_words: int):
    """The leaves of all texts, found in one slice of them after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column(batch, text_col)
            ids, copies = (column(batch, c).to_numpy(zero_copy_only=False) for c in (id_col, "copy"))
            for a, b in byte_slices(texts, _SLICE_BYTES):
                yield from _leaves(texts.slice(a, b - a), ids[a:b], copies[a:b].astype(bool), min_words)
    return run


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From leaves sorted by prefix and document, those that are not of a node's smallest
    document; spans known already pass through."""
    last_key, last_doc = None, None
    for batch in batches:
        doc, key, place = (c.to_numpy() for c in batch.columns)
        start, n = place.astype(np.int32), (place >> 32).astype(np.int32)
        leaf = n == 0
        known = ~leaf
        out_doc, out_start, out_n = [doc[known]], [start[known]], [n[known]]
        key, doc, start = key[leaf], doc[leaf], start[leaf]
        if len(key):
            node = np.flatnonzero(np.r_[True, np.diff(key) != 0])
            least = doc[node].copy()
            if key[0] == last_key:
                least[0] = last_doc
            repeat = doc > np.repeat(least, np.diff(np.r_[node, len(key)]))
            last_key, last_doc = key[-1], least[-1]
            out_doc.append(doc[repeat])
            out_start.append(start[repeat])
            out_n.append(np.ones(repeat.sum(), np.int32))
        yield pa.record_batch([pa.array(np.concatenate(x)) for x in (out_doc, out_start, out_n)],
                              names=["doc", "start", "n"])


def _merge(min_words: int):
    """Maximal spans of words from windows sorted by document and start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            doc, start, n = (c.to_numpy().astype(np.int64) for c in batch.columns)
            doc, start, end = np.hstack([held, [doc, start, start + n + min_words - 1]])
            if not len(doc):
                continue
            rank = np.cumsum(np.r_[0, np.diff(doc) != 0]) << 32
            reach = np.maximum.accumulate(rank + end)
            first = np.flatnonzero(np.r_[True, (rank + start)[1:] > reach[:-1]])
            last = np.r_[first[1:], len(doc)] - 1
            spans = np.stack([doc[first], start[first], reach[last] - rank[last]])
            held = spans[:, -1:]
            yield _span_batch(spans[:, :-1])
        yield _span_batch(held)
    return run


def _span_batch(spans: np.ndarray) -> pa.RecordBatch:
    doc, start, end = spans
    return pa.record_batch([pa.array(doc), pa.array(start.astype(np.int32)),
                            pa.array((end - start).astype(np.int32))],
                           names=["doc", "start", "n_words"])


def repeated_spans(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = 13) -> DataFrame:
    """Maximal spans of words covered by windows of ``min_words`` words that also start in a
    document with a smaller id: (doc, start, n_words), by word index.

    Rows with a null id or text have none.
    """
    docs = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"),
                                                      F.col(text_col).alias("text"))
    # A text that a smaller document holds whole repeats throughout and needs no leaves.
    digests = docs.select("doc", F.sha2("text", 256).alias("digest"))
    first = materialize(digests.groupBy("digest").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").drop("n"))
    copies = materialize(digests.join(checked_broadcast(first), "digest").where("doc > first")
                         .select("doc").distinct())
    docs = (docs.join(checked_broadcast(copies.withColumn("copy", F.lit(True))), "doc", "left")
            .withColumn("copy", F.coalesce("copy", F.lit(False))))
    leaves = docs.mapInArrow(tidy(_suffixes("doc", "text", min_words)), _LEAF)
    windows = (leaves.repartition("prefix").sortWithinPartitions("prefix", "doc")
               .mapInArrow(tidy(_repeats), "doc long, start int, n int"))
    return (windows.repartition("doc").sortWithinPartitions("doc", "start")
            .mapInArrow(tidy(_merge(min_words)), "doc long, start int, n_words int"))


def _cut(text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in byte_slices(column(batch, text_col)):
                part = batch.slice(a, b - a)
                kept_text, n_words, n_removed = [], [], []
                spans = column(part, "removed_spans").to_pylist()
                for text, gone in zip(column(part, text_col).to_pylist(), spans):
                    words = (text or "").encode().split()
                    kept, at = [], 0
                    for span in gone or ():
                        kept += words[at:span["start"]]
                        at = max(at, span["start"] + span["n_words"])
                    kept += words[at:]
                    kept_text.append(b" ".join(kept).decode())
                    n_words.append(len(words))
                    n_removed.append(len(words) - len(kept))
                yield pa.record_batch(
                    [*part.columns, pa.array(kept_text, pa.string()),
                     pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                    names=[*part.schema.names, "kept_text", "n_words", "n_removed"])
    return run


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = 13) -> DataFrame:
    """``df`` with the words left after removing repeated passages.

    A word goes if it lies in a window of ``min_words`` words that also starts in a document
    with a smaller id; windows are judged on the input.  Adds ``removed_spans`` (maximal, by
    word index), ``kept_text`` (the other words joined by one space), ``n_words`` and
    ``n_removed``; input columns of these names are replaced.

    A null text has no words.  A row with a null id keeps its words and takes none from
    others.  Ids should be unique: rows that share one count as copies of one document, take
    nothing from each other and are cut at the same words.
    """
    clean = df.drop("removed_spans", "kept_text", "n_words", "n_removed")
    spans = (materialize(repeated_spans(clean, id_col, text_col, min_words))
             .groupBy(F.col("doc").alias("_doc"))
             .agg(F.array_sort(F.collect_list(F.struct("start", "n_words")))
                  .alias("removed_spans")))
    joined = clean.join(checked_broadcast(spans), F.col(id_col) == F.col("_doc"), "left").drop("_doc")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema)
    return joined.mapInArrow(tidy(_cut(text_col)),
                             f"{fields}, kept_text string, n_words long, n_removed long")
