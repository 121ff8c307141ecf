import math
from collections import defaultdict

import pytest

from wakeline.llm import mixing
from wakeline.llm.mixing import document_mix, mixed_documents, plan_mix

SCHEMA = "doc_id long, text string, source string"


def targets_by_rounds(sizes: dict) -> dict:
    """Share by weight, cut what is above its limit, share the excess again, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in fixed]
        level = (total - sum(fixed.values())) / max(1e-9, sum(weight[s] for s in free))
        above = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not above:
            return fixed | {s: level * weight[s] for s in free}
        fixed |= {s: 3 * sizes[s] for s in above}


def check(rows):
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    want = targets_by_rounds(sizes)
    for s in sizes:
        assert math.isclose(target[s], want[s], rel_tol=1e-9, abs_tol=1e-6)
        assert abs(taken[s] - target[s]) <= 1
    return taken


def test_targets_are_met_on_all_documents(spark, medium_dir):
    rows = document_mix(spark, medium_dir).collect()
    assert check(rows)
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(document_mix(spark, medium_dir).collect(), key=lambda r: r.doc_id)


def test_small_sources_stop_at_three_epochs(spark):
    rows = [(i, "w " * (i % 7 + 1), "big") for i in range(60)] + [(100, "a b", "a"), (101, "c", "a"), (102, None, None), (103, "x y", None)]
    got = plan_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert check(got)["a"] == 9
    assert {r.doc_id: r.taken for r in got}[102] == 0


def test_better_documents_are_taken_more_often(spark):
    prose, junk = "plain words here now", "%%% ### $$$ &&&"
    rows = [(i, prose if i % 2 else junk, "b") for i in range(400)] + [(i, "word " * 4, "a") for i in range(1000, 1160)]
    got = plan_mix(spark.createDataFrame(rows, SCHEMA)).where("source = 'b'").collect()
    full = [sum(r.extra for r in got if r.doc_id % 2 == k) for k in (0, 1)]
    assert full[1] > 2 * full[0]


def test_copies_match_the_plan_and_odd_rows_survive(spark):
    rows = [(1, "a b c d", "s"), (1, "a b c d", "s"), (None, "a", "s"), (2, "", "t"), (3, "e f", "t")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS size")
    assert mixed_documents(docs).columns == docs.columns
    assert 4 <= mixed_documents(docs).count() <= 15
    assert plan_mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [None, "", " \t\n"])
def test_a_corpus_without_words(spark, text):
    docs = spark.createDataFrame([(1, text, "s")], SCHEMA)
    assert [r.taken for r in plan_mix(docs).collect()] == [0]


def test_the_way_to_the_plan_changes_nothing(spark, monkeypatch):
    """One source holds most rows; few sources are broadcast, and beyond the limit each source is split."""
    rows = [(i, "w " * (i % 9), "hot" if i % 10 else f"s{i % 70}") for i in range(700)] + [(900, "a b", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plans = []
    for limit, join in ((mixing.BROADCAST_BYTES, "BroadcastHashJoin"), (0, "__salt")):
        monkeypatch.setattr(mixing, "BROADCAST_BYTES", limit)
        plan = plan_mix(docs)
        assert join in plan._jdf.queryExecution().toString()
        plans.append(sorted(plan.collect(), key=lambda r: r.doc_id))
    assert check(plans[0]) and plans[0] == plans[1]
