"""Exact Jaccard join of documents on sets of word n-grams.

1. Each document becomes the set of its distinct k-word shingles.  Documents with equal sets
   collapse into one.
2. Shingles have one global order, most common last.  Two sets as alike as the threshold
   asks for share at least ``SHARED`` shingles among the first few of either (its prefix).
3. Sets with the same prefix and size form one group, and only groups are joined, on the
   shingles of their prefixes.  Sizes, the number of shared shingles and their positions rule
   most group pairs out.
4. What is left is expanded into members and verified on the whole sets.

Large families of near copies do not expand into all pairs.  A first pass links each group
to the least group that shares most of its prefix; the second pass then only looks at pairs
that the first one left unconnected.  Both passes together find every component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.components import connected_components
from skein.llm.words import byte_slices, column, shingle_sets, tidy
from skein.operators.common import checked_broadcast, materialize

# Prefix shingles that two similar sets must share, or all that they need to share if those
# are fewer; longer prefixes make up for it.
SHARED = 3
# Shingles ranked by how common they are.  All others count as rare; the order decides how
# much is compared, never what is found.
RANKED = 1 << 17
_SLICE_BYTES = 4 << 20


def _common_shingles(k: int):
    """Shingles that occur in several documents of one slice of text, with their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for a, b in byte_slices(texts, _SLICE_BYTES):
                sets = shingle_sets(texts.slice(a, b - a), k)
                shingle, n = np.unique(np.concatenate(sets), return_counts=True)
                often = n > 1
                yield pa.record_batch([pa.array(shingle[often].view(np.int64)),
                                       pa.array(n[often])], names=["shingle", "n"])
    return run


def _rank_common(texts: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of the whole collection, sorted by value, and their ranks."""
    counts = (texts.mapInArrow(tidy(_common_shingles(k)), "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "shingle").limit(RANKED).toArrow())
    values = counts["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], (len(values) - np.arange(len(values)))[order]


def _prefixes(k: int, percent: int, common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, ranks = common.value
        for batch in batches:
            ids, texts = column(batch, "doc"), column(batch, "text")
            for a, b in byte_slices(texts):
                sizes, digests, signs, keys, prefixes = [], [], [], [], []
                for s in shingle_sets(texts.slice(a, b - a), k):
                    n = len(s)
                    sizes.append(n)
                    digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                    signs.append(np.bitwise_xor.reduce(np.uint64(1) << (s >> np.uint64(58))))
                    if 100 * n < percent * (n + 1):
                        prefixes.append(None)
                        keys.append(None)
                        continue
                    rank = np.zeros(n, np.int64)
                    if len(values):
                        at = np.minimum(np.searchsorted(values, s), len(values) - 1)
                        rank = np.where(values[at] == s, ranks[at], 0)
                    length = min(n, n + percent * n // -100 + SHARED)
                    prefix = s[np.lexsort((s, rank))[:length]]
                    prefixes.append(prefix.view(np.int64))
                    keys.append(hashlib.blake2b(prefix.tobytes(), digest_size=16).digest())
                yield pa.record_batch(
                    [ids.slice(a, b - a), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(np.array(signs, np.uint64).view(np.int64)),
                     pa.array(keys, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                    names=["doc", "n", "digest", "sign", "prefix_key", "prefix"])
    return run


def _verify(k: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = column(batch, "text_a"), column(batch, "text_b")
            for a, b in byte_slices(left):
                alike = []
                for x, y in zip(shingle_sets(left.slice(a, b - a), k),
                                shingle_sets(right.slice(a, b - a), k)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    alike.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
                yield batch.slice(a, b - a).select(["a", "b"]).filter(pa.array(alike, pa.bool_()))
    return run


def _needed(percent: int) -> Column:
    """Shingles that sets of ``na`` and ``nb`` must share."""
    return F.expr(f"({percent} * (na + nb) + {99 + percent}) div {100 + percent}")


def _near(percent: int) -> Column:
    """Whether one shared shingle, at ``ia`` and ``ib``, can count for a similar pair.

    The first shared shingles of a similar pair stand early in both sets.  A set's sign has a
    bit per range of shingles that flips with each one, so two signs differ in no more bits
    than their sets in shingles.
    """
    slack = F.col("na") + F.col("nb") - 2 * _needed(percent)
    return ((100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
            & (F.col("ia") < F.col("na") - _needed(percent) + SHARED)
            & (F.col("ib") < F.col("nb") - _needed(percent) + SHARED)
            & F.coalesce(F.bit_count(F.col("signa").bitwiseXOR(F.col("signb"))) <= slack, F.lit(True)))


def _verified(docs: DataFrame, pairs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    pairs = materialize(pairs)
    needed = pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct()
    texts = docs.join(checked_broadcast(needed), "doc", "left_semi")
    rows = (pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b"))
    return materialize(rows.select("a", "b", "text_a", "text_b")
                       .mapInArrow(tidy(_verify(k, percent)), "a long, b long").distinct())


def ngram_components(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of similar documents: (id, n_shingles, component_id, n_copies), a row per row.

    Texts are lower-cased (A-Z) and cut into ``words``-word shingles; a text with fewer words
    is one shingle.  Two documents link when 100 * intersection >= ``percent`` * union of
    their sets.  The component is the smallest id reachable by links.  ``n_copies`` is the
    number of rows with the same set.

    Documents without words or text have an empty set and link with nothing.  A row with a
    null id is returned with the component of its set's other rows, if any.  Rows that share
    an id count as one document with several texts.
    """
    docs = df.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    session = df.sparkSession
    ranks = session.sparkContext.broadcast(_rank_common(docs.select("text"), words))
    # Prefixes are written here once; from now on, a row's number stands for its prefix.
    sets = materialize(docs.mapInArrow(
        tidy(_prefixes(words, percent, ranks)),
        "doc long, n long, digest binary, sign long, prefix_key binary, prefix array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    classes = materialize(sets.where("n > 0").groupBy("n", "digest", "sign", "prefix_key").agg(
        F.min("doc").alias("doc"), F.min("row").alias("row"), F.count(F.lit(1)).alias("copies")))

    joinable = classes.where("doc IS NOT NULL AND prefix_key IS NOT NULL")
    groups = materialize(joinable.groupBy("n", "prefix_key").agg(
        F.min("doc").alias("g"), F.min("row").alias("row"),
        F.when(F.count("sign") == 1, F.min("sign")).alias("sign")))
    members = materialize(joinable.select("n", "prefix_key", "doc").join(
        groups.select("n", "prefix_key", "g"), ["n", "prefix_key"]).select("g", "doc"))
    shingles = (sets.select("row", "n", "prefix").join(checked_broadcast(groups.select("row", "g", "sign")), "row")
                .select("g", "n", "sign", F.posexplode("prefix").alias("i", "shingle")))
    common = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("c")).where("c > 1").drop("c")
    shingles = materialize(shingles.join(common, "shingle"))

    keyed = shingles.withColumn("bucket", F.floor(F.log("n") / -np.log(percent / 100)))
    least = (keyed.groupBy("shingle", "bucket").agg(F.min("g").alias("least"), F.count("g").alias("c"))
             .where("c > 1").drop("c"))
    hubs = (keyed.join(least, ["shingle", "bucket"]).where("g != least")
            .groupBy("g", "least").agg(F.count(F.lit(1)).alias("c")).where(f"c >= {SHARED}")
            .groupBy("g").agg(F.max_by("least", F.struct("c", -F.col("least"))).alias("hub")))
    first = (members.join(hubs, "g", "left")
             .select(F.coalesce("hub", "g").alias("a"), F.col("doc").alias("b")).where("a != b"))
    linked = _verified(docs, first, words, percent)

    labels = members.join(linked.groupBy(F.col("b").alias("doc")).agg(F.min("a").alias("hub")),
                          "doc", "left").select("g", "doc", F.coalesce("hub", "doc").alias("label"))
    labels = materialize(labels)
    spread = labels.groupBy("g").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    known = materialize(shingles.join(spread, "g"))
    x, y = (known.select("shingle", *(F.col(c).alias(c + s)
                                      for c in ("g", "n", "i", "sign", "low", "high"))) for s in "ab")
    apart = ~((F.col("lowa") == F.col("highb")) & (F.col("higha") == F.col("lowb")))
    pairs = (x.join(y, (x["shingle"] == y["shingle"]) & (F.col("ga") < F.col("gb")) & apart & _near(percent))
             .groupBy("ga", "gb").agg(F.count(F.lit(1)).alias("c"), F.min(_needed(percent)).alias("needed"))
             .where(f"c >= least({SHARED}, needed)").select("ga", "gb"))
    within = spread.where("low != high").select(F.col("g").alias("ga"), F.col("g").alias("gb"))
    left, right = (labels.select(*(F.col(c).alias(c + s) for c in ("g", "doc", "label")))
                   for s in "ab")
    rest = (pairs.union(within).join(left, "ga").join(right, "gb")
            .where("labela != labelb AND (ga != gb OR doca < docb)")
            .select(F.col("doca").alias("a"), F.col("docb").alias("b")))
    links = linked.union(_verified(docs, rest, words, percent))

    found = connected_components(links)
    named = classes.select("n", "digest", "doc", "copies").join(
        found.withColumnRenamed("id", "doc"), "doc", "left").select(
        "n", "digest", "copies", F.coalesce("component", "doc").alias("component"))
    return (sets.select("doc", "n", "digest").join(named, ["n", "digest"], "left")
            .select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id"),
                    F.coalesce("copies", F.lit(1)).alias("n_copies")))
