"""Ranked search against a plain loop over all documents and queries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from wakeline.llm import search
from wakeline.llm.search import EXACT, IMPACT, benchmark_search, best_of, query_tiles, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(documents, queries, k=20):
    """Rows (query_id, rank, doc_id, score) for lists of (doc_id, text) and (query_id, text)."""
    counted = [(i, Counter(terms(t))) for i, t in documents if i is not None]
    counted = [(i, c) for i, c in counted if c]
    total, words = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    joined = {}
    for name, text in set(queries):
        joined.setdefault(name, []).extend(terms(text))
    rows = []
    for name, asked in joined.items():
        scores = []
        for doc_id, counts in counted:
            m = 100 - 25 + (25 * sum(counts.values()) * total) // words
            score = 0
            for t in asked:
                if t in counts:
                    w = math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1)))
                    score += w * ((1000000000 * counts[t]) // (1000 * counts[t] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(name, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def compare(spark, documents, queries, **options):
    found = ranked_search(spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
                          spark.createDataFrame(queries, "query_id string, text string"), **options)
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(documents, queries, options.get("k", 20))


def test_made_up_texts_with_ties_and_odd_rows(spark, monkeypatch):
    pick = random.Random(3)
    words = ["tide", "Harbour", "ÉCOLE", "école", "x9", "漢字", "sail's", "İzmir", "a_b"]
    documents = [(i, " ".join(pick.choices(words, k=pick.randrange(12)))) for i in range(150)]
    documents += [(1000 + i, "tide tide harbour") for i in range(60)]
    documents += [(7, "tide"), (None, "tide"), (2000, None), (2001, "... --"), (2002, "tide " * 5000)]
    queries = [("a", "Tide, harbour! tide"), ("a", "Tide, harbour! tide"), ("a", "x9"), ("b", None), (None, "école 漢字"), ("c", "unseen"), ("d", "A_B SAIL")]
    compare(spark, documents, queries)
    # Small tiles and several passes give the same rows.
    monkeypatch.setattr(search, "TILE_CELLS", 40)
    monkeypatch.setattr(search, "TILE_TERMS", 2)
    monkeypatch.setattr(search, "TILE_QUERIES", 2)
    compare(spark, documents, queries, k=3, pass_terms=3)


def test_benchmark(spark, small_dir):
    documents = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, benchmark_search(spark, small_dir).collect()), key=str) == plain_search(documents, items)


def test_tiles_keep_sums_exact():
    most = (EXACT - 1) // IMPACT
    weights = {0: {0: 3 * most + 5, 1: 7}, 1: {1: most, 2: most}, 2: {3: 1}}
    summed = {}
    for queries, columns, matrix in query_tiles(weights):
        assert (matrix.sum(axis=1) * IMPACT < EXACT).all()
        for row, column in zip(*np.nonzero(matrix)):
            key = int(queries[row]), int(columns[column])
            summed[key] = summed.get(key, 0) + int(matrix[row, column])
    assert summed == {(q, t): w for q, entries in weights.items() for t, w in entries.items()}


def test_ties_at_the_edge_go_to_the_smaller_id():
    scores = np.array([[5, 5, 9, 5, 0], [0, 0, 0, 0, 1]])
    row, column = best_of(scores, np.array([40, 10, 50, 20, 30]), 3)
    assert list(zip(row, column)) == [(0, 2), (0, 1), (0, 3), (1, 4)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, rank int")
    one = spark.createDataFrame([("a", "tide")], "query_id string, text string")
    assert ranked_search(none, one).count() == 0
    assert ranked_search(one.selectExpr("1L as doc_id", "text"), one.limit(0)).count() == 0
