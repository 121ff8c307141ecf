import random
import re

import numpy as np

from wakeline.llm.components import connected_components
from wakeline.llm.similar import ShingleIndex, document_groups, one_of_each_group, similar_groups

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    w = WORDS.findall((text or "").translate(UPPER))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, (_, s) in enumerate(sets):
        near = {}
        for x in s:
            for j in holders.setdefault(x, []):
                near[j] = near.get(j, 0) + 1
            holders[x].append(i)
        for j, common in near.items():
            if 100 * common >= 75 * (len(s) + len(sets[j][1]) - common):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(sets):
        least[root(i)] = min(least.get(root(i), doc), doc)
    return sorted((doc, len(s), least[root(i)]) for i, (doc, s) in enumerate(sets))


def test_all_documents_match_brute_force(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        assert sorted(map(tuple, document_groups(spark, folder).collect())) == brute(rows)


def test_chains_passages_and_odd_rows(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(5000)]
    passage = " ".join(rng.choices(words, k=60))
    rows = [(900 - k, passage + " " + " ".join(rng.choices(words, k=rng.randint(5, 90)))) for k in range(150)]
    chain = rng.choices(words, k=120)
    for k in range(60):
        chain[rng.randrange(120)] = f"new{k}"
        rows.append((1000 + k, " ".join(chain).upper()))
    rows += [(1, None), (2, ""), (3, " \t"), (4, "a b"), (5, "A  b"), (6, "a b c"), (7, "x\u00a0y a b c"), (8, "a b c d e"), (9, "a b c d e a b c d e")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS class", "2 AS node")
    got = similar_groups(docs).collect()
    assert sorted(map(tuple, got)) == brute(rows)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in got}
    assert similar_groups(docs.limit(0)).count() == 0
    repeated = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    assert [r.component_id for r in similar_groups(repeated).collect()] == [3, 3, 3]


def test_search_returns_every_similar_set():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 400, size=(60, 80))
    sets = [np.unique(np.where(rng.random(80) < 0.08, rng.integers(0, 4000, 80), base[k % 7])).astype("uint64") for k in range(60)]
    index = ShingleIndex(sets)
    for s in sets:
        want = [k for k, o in enumerate(sets) if 100 * len(np.intersect1d(s, o)) >= 75 * len(np.union1d(s, o))]
        assert index.search(s).tolist() == want


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 40)] + [(1, 1), (5, 3), (3, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 40)} | {3: 3, 5: 3}


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    a, b = "a first text about tides and harbours", " ".join(f"word{k}" for k in range(60))
    rows = [(1, a), (2, a), (2, b), (3, b + " more"), (4, "quite another text of seven words"), (4, "quite another text of seven words"), (5, None), (5, None)]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (4, "quite another text of seven words"), (5, None), (5, None)], key=str)
