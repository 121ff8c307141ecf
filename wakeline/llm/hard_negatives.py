"""Hard negatives: rows of another label that score close below an anchor's positives.

Exact search for large inner products by pruning on length and coordinates.  Rows
lie in buckets of similar length.  A bucket is visited only if its longest row can
reach the score that an anchor still needs.  Within a bucket that score bounds the
angle between anchor and row, and so the values that a row can have in the anchor's
largest coordinates.  Sorted lists of each coordinate give the rows in those ranges;
the rows in all of them are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.corpus import read_corpus
from wakeline.session import checkpoint_root

# Buckets per doubling of the length, and rows and requests of a bucket that one task compares at a time.
STEPS, BLOCK_ROWS, BLOCK_REQUESTS = 4, 16384, 8192
# Coordinates of an anchor that prune, and rows that are scored first to learn which score is needed.
FOCUS, FIRST_ROWS = 5, 512
# Added to every range of angles, far above the rounding of float64.
SLACK = 1e-7


def feasible_ranges(anchor: np.ndarray, cosine: float, focus: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value in each focus coordinate of a unit vector within ``cosine`` of the unit vector ``anchor``."""
    reach = np.arccos(np.clip(cosine, -1, 1)) + SLACK
    angle = np.arccos(np.clip(anchor[focus], -1, 1))
    return np.cos(np.minimum(angle + reach, np.pi)) - SLACK, np.cos(np.maximum(angle - reach, 0)) + SLACK


class Block:
    """Rows of similar length with a sorted list of each coordinate, made when first needed."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows.vec_id.to_numpy(), rows.label.to_numpy()
        self.points = np.stack(rows.vector.to_numpy())
        self.lengths = np.sqrt((self.points**2).sum(axis=1))
        self.longest = self.lengths.max()
        self.units = self.points / np.maximum(self.lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """(values, rows) of a coordinate in ascending order."""
        if coordinate not in self.lists:
            order = np.argsort(self.units[:, coordinate], kind="stable")
            self.lists[coordinate] = self.units[order, coordinate], order
        return self.lists[coordinate]

    def candidates(self, anchor: np.ndarray, needed: float) -> np.ndarray | slice:
        """Rows that can score ``needed`` or more with the anchor, and maybe others."""
        length = np.sqrt((anchor**2).sum())
        if needed <= 0 or not length:
            return slice(None)
        if needed > length * self.longest * (1 + SLACK):
            return np.array([], dtype="int64")
        unit = anchor / length
        focus = np.argsort(-np.abs(unit), kind="stable")[:FOCUS]
        low, high = feasible_ranges(unit, needed / (length * self.longest), focus)
        spans = []
        for at, coordinate in enumerate(focus):
            values, order = self.sorted_list(int(coordinate))
            spans.append((np.searchsorted(values, low[at]), np.searchsorted(values, high[at], "right"), order))
        first, last, order = min(spans, key=lambda span: span[1] - span[0])
        if last - first == len(order):
            return slice(None)
        near = order[first:last]
        for at, coordinate in enumerate(focus):
            values = self.units[near, coordinate]
            near = near[(values >= low[at]) & (values <= high[at])]
        return near

    def scores(self, anchor: np.ndarray, near: np.ndarray | slice) -> np.ndarray:
        """Exact inner products; float64 where no sum can reach 2**53, else 64-bit integers."""
        if np.sqrt((anchor**2).sum()) * self.longest < 2.0**52:
            return (self.points[near] @ anchor).astype("int64")
        return self.points[near].astype("int64") @ anchor.astype("int64")


def _search(k: int, same_label: bool):
    """A function from one block of rows and of requests to the ``k`` best rows of each request."""

    def search(rows: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
        parts = [(np.zeros(0, "int64"),) * 4]
        if len(rows) and len(requests):
            block = Block(rows)
            for anchor_id, asked in requests.groupby("anchor_id", sort=False):
                anchor, label = asked.vector.iloc[0], asked.label.iloc[0]

                def best(near, asked=asked, anchor_id=anchor_id, anchor=anchor, label=label):
                    """For each request the positions and scores of its best rows among ``near``."""
                    scores, ids = block.scores(anchor, near), block.ids[near]
                    fit = ((block.labels[near] == label) == same_label) & (ids != anchor_id)
                    scores, ids = scores[fit], ids[fit]
                    for low, high in zip(asked.low, asked.high):
                        within = (scores >= low) & (scores <= high)
                        found, names = scores[within], ids[within]
                        if len(found) > k:
                            # Every row that reaches the k-th score stays, so ties are decided by id.
                            reach = found >= np.partition(found, len(found) - k)[len(found) - k]
                            found, names = found[reach], names[reach]
                        order = np.lexsort((names, -found))[:k]
                        yield names[order], found[order]

                needed = min(
                    max(low, found[-1]) if len(found) == k else low
                    for low, (_, found) in zip(asked.low, best(slice(0, FIRST_ROWS))))
                for request, (names, found) in zip(asked.positive_id, best(block.candidates(anchor, needed))):
                    parts.append((np.full(len(names), anchor_id), np.full(len(names), request), names, found))
        return pd.DataFrame(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), map(np.concatenate, zip(*parts)))))

    return search


def best_products(rows: DataFrame, requests: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` rows with the greatest inner product for each request, ties by ascending vec_id.

    ``rows`` has vec_id, label and vector, whole numbers as doubles.  ``requests``
    has anchor_id, positive_id (which tells requests of an anchor apart), label,
    vector, and low and high, the bounds of the scores it wants.  Rows have the
    anchor's label or another one, as ``same_label`` says, and are never the anchor.
    """
    length = lambda: F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    step = F.coalesce(F.floor(F.log2(length()) * STEPS), F.lit(-1 << 20)).cast("int")
    placed = rows.select("vec_id", "label", "vector", F.size("vector").alias("size"), step.alias("step"))
    # One row per vector size and length step; lengths of doubles have few thousand steps.
    buckets = placed.groupBy("size", "step").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"), F.max(length()).alias("longest"))
    visits = (
        requests.withColumn("size", F.size("vector")).withColumn("reach", length())
        .join(F.broadcast(buckets), "size").where(F.col("low") <= F.col("reach") * F.col("longest") * (1 + SLACK))
        .drop("reach", "longest").checkpoint()
    )
    shares = visits.groupBy("size", "step").agg(F.ceil(F.count("*") / BLOCK_REQUESTS).cast("int").alias("request_blocks"))
    sizes = F.broadcast(buckets.select("size", "step", "row_blocks").join(shares, ["size", "step"]))
    own = lambda name, blocks: F.pmod(F.xxhash64(name), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    keys = ["size", "step", "i", "j"]
    dealt_rows = placed.join(sizes, ["size", "step"]).withColumn("i", own("vec_id", "row_blocks")).withColumn("j", every("request_blocks"))
    dealt_requests = (
        visits.drop("row_blocks").join(sizes, ["size", "step"])
        .withColumn("j", own("anchor_id", "request_blocks")).withColumn("i", every("row_blocks")))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (
        dealt_rows.select(*keys, "vec_id", "label", "vector").groupBy(*keys)
        .cogroup(dealt_requests.select(*keys, "anchor_id", "positive_id", "label", "vector", "low", "high").groupBy(*keys))
        .applyInPandas(_search(k, same_label), "anchor_id long, positive_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    )


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels just below the positive.

    ``vectors`` has vec_id, label and vector, an array of whole numbers whose inner
    products fit a long.  An anchor's positives are the ``positives`` other rows of
    its label with the greatest inner product.  Negatives have another label and
    between ``percent`` of the positive's score, both ends included.  Higher scores
    come first, ties by ascending vec_id.  Returns anchor_id, positive_id, rank from
    1, negative_id, positive_score and negative_score.

    Rows with a null id, label, vector or component take no part; repeated rows
    count once; only vectors of one size are compared.  A positive below 0 has no
    negatives, as no score lies between its percentages.
    """
    checkpoint_root(vectors.sparkSession)
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector")]
    unfit = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = vectors.select(*columns, F.coalesce(is_anchor, F.lit(False)).alias("asks")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(~unfit, F.lit(False)))
    rows = fit.select("vec_id", "label", "vector").distinct()
    anchors = fit.where("asks").select(F.col("vec_id").alias("anchor_id"), "label", "vector").distinct()

    lowest, highest = F.lit(-2**63).cast("long"), F.lit(2**63 - 1).cast("long")
    first = anchors.select("anchor_id", F.lit(0).cast("long").alias("positive_id"), "label", "vector", lowest.alias("low"), highest.alias("high"))
    nearest = (
        best_products(rows, first, positives, True)
        .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    )
    least, most = percent
    bounded = (
        nearest.where("positive_score >= 0").join(anchors, "anchor_id")
        .withColumn("low", F.expr(f"({least} * positive_score + 99) div 100"))
        .withColumn("high", F.expr(f"({most} * positive_score) div 100"))
    )
    found = best_products(rows, bounded.drop("positive_score"), negatives, False)
    return found.join(nearest, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every embedding whose id is divisible by 100, on components in steps of 1/256.

    Labels are noisy by intent: a seventh of the rows carries the label after its own.
    """
    rows = read_corpus(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = F.filter("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.when(F.size(finite) == 0, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")))
    return mine_hard_negatives(rows.select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 100 == 0)
