"""Document operators against brute force, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.llm import byte_bpe, chunks, mixing, queries, token_counts
from skein.llm.hilbert_shards import add_shards, hilbert_index, write_shards
from skein.llm.license_scan import scan_licenses
from skein.llm.license_texts import MIT
from skein.llm.mixing import mix_documents, rake
from skein.llm.ngram_join import ngram_components
from skein.llm.suffix_repeats import remove_repeats
from skein.llm.toxicity import SeverityModel, add_severity, fit_ordinal, fit_severity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(seed=3, families=12, copies=6):
    """Families of texts that differ by a few words, with shared passages and odd texts."""
    rng = random.Random(seed)
    words = [f"{rng.choice('ABcdefgéß')}{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [None, "", " ", " \n\t ", "one", "one", "One two", "one two", "a  b c \x00 d", "x " * 5000]
    for _ in range(families):
        base = rng.choices(words, k=rng.randrange(5, 120))
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(text))
        texts.append(" ".join(base[:20]) + "\n" + passage)
    rng.shuffle(texts)
    return [(3 * i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s1", "s2", None]),
             len(t) if t is not None else None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, k):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)}


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80), (2, 60)])
def test_similar_documents_match_brute_force(docs, rows, k, percent):
    sets = {r[0]: shingles(r[1], k) for r in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs, words=k, percent=percent).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}


def test_similar_documents_with_null_and_repeated_ids(spark, empty):
    text = " ".join(map(str, range(30)))
    frame = spark.createDataFrame([(None, text), (5, text), (5, text), (7, text + " x"), (None, "q r s")],
                                  "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in ngram_components(frame).collect())
    assert got == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 5)]
    assert ngram_components(empty).count() == 0


def test_short_similar_texts_that_share_two_shingles(spark):
    frame = spark.createDataFrame([(1, "kiwi fig plum"), (2, "kiwi fig plum pear"), (3, "fig pear kiwi")],
                                  "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_components(frame, words=2, percent=60).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def removed(rows, size):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][p:p + size]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for p in range(len(own) - size + 1):
            if first[tuple(own[p:p + size])] < i:
                gone |= set(range(p, p + size))
        out[i] = (len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone))
    return out


@pytest.mark.parametrize("size", [4, 13])
def test_repeated_passages_match_brute_force(docs, rows, size):
    got = remove_repeats(docs.withColumn("n_words", F.lit("clash")), min_words=size)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got.collect()} == removed(rows, size)


def test_repeated_passages_odd_tables(spark, empty):
    assert remove_repeats(empty).count() == 0
    text = " ".join(map(str, range(20)))
    frame = spark.createDataFrame([(None, text), (1, text), (2, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(frame).collect())
    assert got == [(0, 0), (1, 0), (2, 20), (2, 20)]


def test_chunks_join_to_the_text(rows):
    assert all("".join(chunks.chunks(r[1] or "")).replace("\0", "") == (r[1] or "").replace("\0", "") for r in rows)


ODD_TEXTS = ["", " ", "a  b", "x \n y<|endoftext|> z  ", "\t a", "a\0 b", "I'll  we're  ok", "é́ 漢字 😀 12 3", "\n\n \n", "b" * 3000]


def test_token_counts_match_the_library():
    from tokenizers import Tokenizer
    path = queries.tokenizer_path("byte_bpe_50k.json")
    with open(path, "rb") as f:
        counter = token_counts.Counter(f.read())
    want = Tokenizer.from_file(path).encode_batch(ODD_TEXTS, add_special_tokens=False)
    assert counter.count(ODD_TEXTS) == [len(x) for x in want]


def test_byte_level_tokens_match_the_library():
    import tiktoken
    ranks = byte_bpe.read_ranks(queries.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.Codec(byte_bpe.build_model(ranks))
    ids = codec.encode(ODD_TEXTS)
    assert ids == [np.array(library.encode_ordinary(t), "<u4").tobytes() for t in ODD_TEXTS]
    assert codec.decode(ids) == [t.encode() for t in ODD_TEXTS]
    with pytest.raises(ValueError):
        byte_bpe.build_model({b"a": 0, b"b": 2})


def test_token_columns(docs, rows, empty):
    ranks = queries.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    out = byte_bpe.decode_ids(byte_bpe.encode_texts(docs.withColumn("token_ids", F.lit(1)), ranks), ranks)
    assert {r.doc_id: bytes(r.decoded).decode() for r in out.collect()} == {r[0]: r[1] or "" for r in rows}
    assert byte_bpe.encode_texts(empty, ranks).count() == 0
    assert token_counts.count_tokens(empty, queries.tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_hilbert_index_steps_to_neighbours(spark):
    for dimensions, bits in ((2, 3), (3, 2), (1, 3)):
        side = 1 << bits
        cells = spark.range(side ** dimensions).select(F.array(*[
            F.expr(f"id div {side ** i} % {side}") for i in range(dimensions)]).alias("c"))
        path = [r.c for r in cells.orderBy(hilbert_index(F.col("c"), dimensions, bits)).collect()]
        assert {r.h for r in cells.select(hilbert_index(F.col("c"), dimensions, bits).alias("h")).collect()} \
            == set(range(side ** dimensions))
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(path, path[1:]))


def test_shards_are_equal_and_gapless(docs, rows, empty, scratch):
    placed = add_shards(docs.withColumn("slot", F.lit("clash")), ["source", "lang", "n_chars"], 7, ["doc_id"])
    by_shard = {}
    for r in placed.collect():
        by_shard.setdefault(r.shard, []).append(r.slot)
    sizes = [len(x) for x in by_shard.values()]
    assert len(by_shard) == 7 and sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in by_shard.values())
    write_shards(placed, os.path.join(scratch, "out"))
    assert sorted(os.listdir(os.path.join(scratch, "out")))[-1] == "shard=6"
    assert add_shards(empty, ["source", "n_chars"], 7, ["doc_id"]).count() == 0


def test_licenses(spark, empty):
    mit = MIT.replace("<year> <holder>", "2021 Jane Roe").upper().replace("\n", " \n ").replace(",", " ,")
    texts = [mit, "Some words.\nReleased under the MIT Licence!\nMore", None, "", "- -", "MIT License terms apply"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.license, r.notices, r.digest is None) for r in scan_licenses(frame).collect()}
    assert got == {0: ("MIT", [], False), 1: (None, ["MIT"], False), 2: (None, [], True), 3: (None, [], True),
                   4: (None, [], True), 5: (None, [], False)}
    assert scan_licenses(empty).count() == 0


def test_copyright_lines_do_not_count(spark):
    body = MIT.split("<holder>\n", 1)[1]
    lines = ["Copyright Jane Roe 2020", "Copyright Joyent, Inc. and other Node contributors",
             "Portions Copyright (c) 2019 X", "Copyright The Example Authors"]
    wrapped = body.replace("above copyright notice", "above\ncopyright notice").replace(
        "OR COPYRIGHT HOLDERS", "OR\nCOPYRIGHT HOLDERS")
    texts = [f"MIT License\n\n{line}\n{body}" for line in lines] + [wrapped]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.license for r in scan_licenses(frame).collect()] == ["MIT"] * 5


def test_raking_meets_all_shares():
    rng = np.random.default_rng(1)
    tokens = rng.random(24) * 100
    members = [np.arange(24) % 4, np.arange(24) // 4]
    targets = [np.array([.4, .3, .2, .1]), np.array([.1, .1, .1, .2, .2, .3])]
    weights = rake(tokens, members, targets)
    for value, target in zip(members, targets):
        share = np.bincount(value, weights * tokens)
        assert np.allclose(share / share.sum(), target, atol=1e-5)


def test_mixed_sample_evens_out_sources(spark, empty):
    frame = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 8, "big")
                                       .when(F.col("id") % 10 == 8, "small").alias("source"))
    drawn = mix_documents(frame, {"source": 0.0}, F.lit(10), 0.3)
    counts = [r["count"] for r in drawn.groupBy("source").count().collect()]
    assert len(counts) == 3 and min(counts) == 2_000 and max(counts) < 2_300
    assert drawn.exceptAll(mix_documents(frame, {"source": 0.0}, F.lit(10), 0.3)).count() == 0
    assert mix_documents(empty, {"source": 0.5}, F.lit(1), 0.5).count() == 0


def test_every_source_has_its_own_target(spark):
    frame = spark.range(9_000).select(F.col("id").alias("doc_id"), (F.col("id") % 300).alias("source"))
    drawn = mix_documents(frame, {"source": 0.7}, F.lit(10), 0.8).agg(
        F.min("mix_probability"), F.max("mix_probability"), F.countDistinct("source")).first()
    assert drawn[0] == pytest.approx(0.8) and drawn[1] == pytest.approx(0.8) and drawn[2] == 300
    named = mix_documents(frame, {"source": 1.0}, F.lit(10), 1.0, targets={"source": {"7": 0.5, "299": 0.5}})
    assert {r.source: r["count"] for r in named.groupBy("source").count().collect()} == {7: 30, 299: 30}


def test_raking_in_spark_equals_raking_on_the_driver(spark, monkeypatch):
    frame = spark.range(3_000).select(
        F.col("id").alias("doc_id"), F.floor(F.sqrt("id")).alias("source"),
        F.when(F.col("id") % 7 > 1, "en").when(F.col("id") % 7 == 1, "de").alias("lang"))
    found = []
    for local_cells in (mixing.LOCAL_CELLS, 0):
        monkeypatch.setattr(mixing, "LOCAL_CELLS", local_cells)
        drawn = mix_documents(frame, {"source": 0.5, "lang": 0.3}, F.col("doc_id") % 50, 0.6)
        found.append({r.doc_id: r.mix_probability for r in drawn.collect()})
    assert found[0].keys() == found[1].keys()
    assert all(found[1][i] == pytest.approx(p, rel=1e-4) for i, p in found[0].items())


def test_ordinal_fit_orders_thresholds():
    rng = np.random.default_rng(2)
    x = rng.normal(size=3_000)
    grades = np.digitize(2 * x + rng.logistic(size=3_000), [-1.0, 0.5, 2.0])
    weights, thresholds = fit_ordinal(np.arange(3_000), np.zeros(3_000, int), x, grades, 1)
    assert abs(weights[0] - 2) < 0.2 and np.allclose(thresholds, [-1.0, 0.5, 2.0], atol=0.25)


def test_severity_on_held_out_documents(spark, empty, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    scored = add_severity(documents, fit_severity(documents, labels.where(~held)))
    known = [(r.severity >= queries.TOXIC_FROM, r.toxic == 1) for r in
             scored.join(labels.where(held), "doc_id").select("severity", "toxic").collect()]
    assert sum(a == b for a, b in known) >= 0.97 * len(known)
    assert fit_severity(documents, labels.limit(0)) == SeverityModel({}, [])
    assert [r.severity for r in add_severity(documents.limit(1), SeverityModel({}, [])).collect()] == [0.0]
    assert add_severity(empty, SeverityModel({"a": 1.0}, [0.5])).count() == 0
