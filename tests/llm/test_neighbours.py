import math

import numpy as np
from pyspark.sql import functions as F

from wakeline.llm.neighbours import embedding_neighbours, nearest_vectors


def brute(rows, asks, k=10):
    fit = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    return {i: sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for j, w in fit if j != i and len(w) == len(v))[:k] for i, v in fit if asks(i)}


def test_recall_and_exact_scores(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        want, vectors = brute(rows, lambda i: i % 100 == 0), dict(rows)
        got = embedding_neighbours(spark, folder).collect()
        hits = sum((r.vec_id in {j for _, j in want[r.query_id]}) for r in got)
        assert hits >= 0.9 * sum(map(len, want.values()))
        for r in got:
            assert math.isclose(r.score, math.dist(vectors[r.query_id], vectors[r.vec_id]), rel_tol=1e-12)


def test_copies_ties_and_unfit_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(100, [0.0, 1.0]), (101, [1.0, 1.0]), (200, None), (201, [0.0, 0.0]), (202, [math.nan, 1.0]),
            (203, [None, 1.0]), (204, []), (205, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (3, [1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    got = {}
    for r in sorted(nearest_vectors(frame, F.lit(True)).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got[0] == [(i, 0.0) for i in range(1, 11)] and got[39] == [(i, 0.0) for i in range(10)]
    assert got[101] == [(i, 1.0) for i in range(10)] and set(got) == {*range(40), 100, 101}
    assert nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_long_vectors_find_all_their_neighbours(spark):
    random = np.random.default_rng(3)
    points = random.normal(size=(1500, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[:20] *= 8
    points[20:25] *= 1000
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(frame, F.col("vec_id") < 40).collect()
    want = brute(rows, lambda i: i < 40)
    assert len(got) == 400
    assert sum(r.vec_id in {j for _, j in want[r.query_id]} for r in got) >= 360


def test_recall_for_vectors_of_mixed_length_and_exact_ties(spark):
    """A tenth of the vectors is four times as long: their queries find ten rows early, but not the nearest ones."""
    random = np.random.default_rng(8)
    points = random.normal(size=(6000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[::10] *= 4
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    # A query with 40 equally near rows, far from all others.
    rows += [(10_000, [50.0] * 32)] + [(10_001 + i, [50.0 + (j == i % 32) * (1 if i < 32 else -1) for j in range(32)]) for i in range(40)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in sorted(nearest_vectors(frame, F.col("vec_id") % 100 == 0).collect()):
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = brute(rows, lambda i: i % 100 == 0)
    assert got.pop(10_000) == list(range(10_001, 10_011))
    assert sum(len({j for _, j in want[i]} & set(found)) for i, found in got.items()) >= 0.9 * 10 * len(got)


def test_close_vectors_read_a_small_share(spark):
    """The share of rows compared per query falls as vectors lie closer together."""
    import pandas as pd

    from wakeline.llm.neighbours import CELLS, _buckets

    random = np.random.default_rng(9)
    points = random.normal(size=(4000, 64))
    frame = pd.DataFrame({"first_id": range(4000), "vector": list(points / np.linalg.norm(points, axis=1, keepdims=True))})
    shares = []
    for width in CELLS[:2]:
        rows, asked = (pd.concat(_buckets(width, 5, probes)(iter([part]))) for part, probes in ((frame, 1), (frame[:50], 15)))
        seen = asked[["first_id", "bucket"]].merge(rows[["first_id", "bucket"]], on="bucket", suffixes=("", "_row")).drop_duplicates(["first_id", "first_id_row"])
        shares.append(len(seen) / 50 / 4000)
    assert shares[0] < 0.15 < shares[1]
