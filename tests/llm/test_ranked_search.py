"""Ranked documents against the SQL statement, and the share of pairs that the trees skip."""

from pathlib import Path

import numpy as np
import pytest

import skein.llm
from skein.llm import queries, ranked_search
from skein.llm.ranked_search import ItemTree, best_documents, search_batch
from tests.oracle import duck, spark_rows

SQL = (Path(skein.llm.__file__).parent / "ranked_documents.sql").read_text()
DOCUMENTS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank string"


def sql_rows(root):
    con = duck(root)
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return sorted(tuple(("i", v) for v in row) for row in con.execute(SQL).fetchall())


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert spark_rows(queries.ranked_documents(spark, root)) == sql_rows(root)


def test_blocks_and_first_documents_change_nothing(spark, small, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 7)
    monkeypatch.setattr(ranked_search, "FIRST_DOCUMENTS", 50)
    assert spark_rows(queries.ranked_documents(spark, small)) == sql_rows(small)


def test_ties_nulls_and_odd_texts(spark):
    """Made-up documents: copies, no terms, no id, one very long text."""
    docs = [(i, "red Apple pie", "a") for i in range(30, 5, -1)]
    docs += [(40, None, "a"), (41, "", "a"), (42, " .,; ", "a"), (None, "apple apple", "a"), (43, "x " * 200_000, "a")]
    items = [(1, "APPLE, apple!", "a"), (2, None, "a"), (3, "unknown", "a"), (4, "", "a"), (None, "pie", "a"), (1, None, "a")]
    got = best_documents(spark.createDataFrame(docs, DOCUMENTS), spark.createDataFrame(items, ITEMS)).collect()
    for item in (1, None):
        mine = sorted((r["rank"], r.doc_id) for r in got if r.item_id == item)
        assert mine == [(i + 1, 6 + i) for i in range(10)]
    assert len(got) == 20 and min(r.score for r in got) > 0


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], ITEMS)
    assert best_documents(docs, items).collect() == []
    assert best_documents(docs, spark.createDataFrame([(1, "a", "b")], ITEMS)).collect() == []
    assert best_documents(spark.createDataFrame([(1, "a", "b")], DOCUMENTS), items).collect() == []


def test_trees_skip_pairs_and_miss_none():
    rng = np.random.default_rng(2)
    weights = np.zeros((64, 400))
    offers = np.zeros((2000, 400))
    for rows in (weights, offers):
        for i, row in enumerate(rows):
            start = 40 * (i % 10)
            row[rng.integers(start, start + 40, 12)] = rng.integers(1, 1000, 12)
    order = ranked_search._like_order(weights)
    spans, children = ranked_search._halves(64, ranked_search.ITEM_LEAF)
    tree = ItemTree(np.arange(400), weights[order], ranked_search._maxima(weights[order], spans, children), spans, children)
    best = [[] for _ in weights]

    def found(item, at, scores):
        best[item] = sorted([*best[item], *zip(-scores, at)])[:10]
        return -best[item][9][0] if len(best[item]) == 10 else 0.0

    scored = search_batch(tree, offers, np.zeros(64), found)
    want = [sorted(zip(-(offers @ weights[i]), range(2000)))[:10] for i in order]
    assert [[e for e in b if e[0] < 0] for b in best] == [[e for e in b if e[0] < 0] for b in want]
    assert scored < 64 * 2000 / 4
