"""Hard negatives against a plain comparison of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.llm import hard_negatives
from wakeline.llm.hard_negatives import Block, embedding_hard_negatives, mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>"


def plain_mining(rows, is_anchor, positives=5, negatives=10):
    """Expected rows for distinct (vec_id, label, vector) with whole components."""
    product = lambda a, b: sum(int(x) * int(y) for x, y in zip(a, b))
    out = []
    for anchor_id, label, vector in rows:
        if not is_anchor(anchor_id):
            continue
        scored = sorted((-product(vector, v), i, lab) for i, lab, v in rows if i != anchor_id and len(v) == len(vector))
        for top, positive_id, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 30 * -top <= 100 * -s[0] <= 90 * -top][:negatives]
            out += [(anchor_id, positive_id, rank, i, -top, -score) for rank, (score, i, _) in enumerate(fitting, 1)]
    return sorted(out)


def clustered(seed, count, size=16, spread=20):
    """Made-up whole-number vectors around a few centres, some very long or zero."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, size)) * 100
    points = np.floor(centres[random.integers(6, size=count)] + random.normal(size=(count, size)) * spread)
    points[::17] *= 8
    points[5] = 0
    return [(i, int(random.integers(4)), p.tolist()) for i, p in enumerate(points)]


@pytest.mark.parametrize("blocks", [(16384, 8192), (40, 7)])
def test_made_up_rows(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_REQUESTS", blocks[1])
    monkeypatch.setattr(hard_negatives, "FIRST_ROWS", 30)
    rows = clustered(1, 400)
    rows += [(1000 + i, i % 3, rows[7][2]) for i in range(60)]  # copies, so many ties
    odd = [(5000, None, [1.0] * 16), (5001, 1, None), (5002, 1, [None] + [1.0] * 15), (5003, 1, [float("nan")] * 16),
           (None, 1, [1.0] * 16), (5004, 1, [float("inf")] * 16), (5100, 1, [3.0, 4.0]), (5101, 1, [3.0, 4.0]), (5102, 2, [2.0, 2.0])]
    frame = spark.createDataFrame(rows + odd + rows[:20], SCHEMA)
    expected = plain_mining(rows + odd[-3:], lambda i: i % 20 == 0)
    assert expected and sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 20 == 0).collect())) == expected


def test_embeddings(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = set()
        for i, label, vector in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding").collect():
            if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
                rows.add((i, (label + 1) % 10 if i % 7 == 0 else label, tuple(math.floor(256 * x) for x in vector)))
        assert sorted(map(tuple, embedding_hard_negatives(spark, folder).collect())) == plain_mining(sorted(rows), lambda i: i % 100 == 0)


def test_pruning_keeps_every_row_that_reaches_the_score():
    import pandas as pd

    block = Block(pd.DataFrame(clustered(2, 3000), columns=["vec_id", "label", "vector"]).assign(
        vector=lambda f: f.vector.map(np.array)).query("vec_id % 17 != 0 and vec_id != 5").reset_index(drop=True))
    pruned = 0
    for anchor in block.points[:60]:
        scores = block.points @ anchor
        needed = np.sort(scores)[-10]
        near = block.candidates(anchor, needed)
        assert set(np.flatnonzero(scores >= needed)) <= set(np.arange(len(scores))[near])
        pruned += len(scores) - len(scores[near])
    assert pruned > 60 * len(block.points) / 3


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA + ", rank int")
    assert mine_hard_negatives(none, F.col("vec_id") % 100 == 0).count() == 0
