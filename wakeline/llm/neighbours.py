"""Nearest neighbours of vectors by multiprobe hashing with p-stable projections.

Each table cuts a few Gaussian projections of a vector into cells; a bucket is one
combination of cells.  A query visits its own bucket and then the neighbouring
ones in the order in which they are likely to hold near vectors: by the squared
distances from the query to the cell borders it crosses.  Rows of the visited
buckets are ranked by their exact distance.

Hashing misses few rows that are near compared with the width of a cell.  So cells
start narrow, and only queries whose neighbours are not that near go on to wider
cells, and at last to all rows.  The denser the vectors lie, the fewer rows a query
reads, and vectors far longer than the others find their neighbours too.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.corpus import read_corpus
from wakeline.session import checkpoint_root

# Tables, projections per table, and buckets visited per table.
TABLES, PROJECTIONS, PROBES = 4, 3, 15
# Widths of cells that are tried in turn for vectors of length 1; None compares all rows.
CELLS = (0.4, 1.5, 6.0, 24.0, None)
# Neighbours within this part of a cell's width are found nine times in ten or more.
SAFE = 0.75
# Rows used to measure the usual length of a vector, and rows and queries of a bucket that one task compares at a time.
SCALE_ROWS, BLOCK_ROWS, BLOCK_QUERIES = 1000, 4096, 4096


def valid_vector(vector: str) -> Column:
    """Whether a vector is neither null, empty nor zero and holds only finite numbers."""
    unfit = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~unfit & F.exists(vector, lambda x: x != 0), F.lit(False))


def _buckets(width: float, seed: int, probes: int):
    """A function from batches of vectors to batches of their buckets, ``probes`` per table."""
    moves = np.array(list(itertools.product((0, -1, 1), repeat=PROJECTIONS)))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch.vector.map(len)):
                points = np.stack(rows.vector.to_numpy()).astype("float64")
                random = np.random.default_rng([seed, size])
                for table in range(TABLES):
                    axes = random.normal(size=(size, PROJECTIONS))
                    cells = points @ axes / width + random.uniform(size=PROJECTIONS)
                    home = np.floor(cells)
                    below = cells - home
                    # Squared distance to the border that each move crosses, summed over the projections.
                    cost = np.where(moves[None] < 0, below[:, None], np.where(moves[None] > 0, 1 - below[:, None], 0)) ** 2
                    order = np.argsort(cost.sum(axis=2), axis=1, kind="stable")[:, :probes]
                    visited = home[:, None].astype("int64") + moves[order]
                    names = ["/".join(map(str, (size, table, *cell))) for cell in visited.reshape(-1, PROJECTIONS)]
                    every = np.repeat(np.arange(len(rows)), order.shape[1])
                    yield pd.DataFrame({"first_id": rows.first_id.to_numpy()[every], "vector": rows.vector.to_numpy()[every], "bucket": names})

    return find


def _nearest(keep: int):
    """A function from the rows and queries of one block to the ``keep`` nearest rows of each query."""

    def rank(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        parts = [(np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0))]
        if len(rows) and len(queries):
            points = np.stack(rows.vector.to_numpy()).astype("float64")
            ids, norms = rows.first_id.to_numpy(), (points**2).sum(axis=1)
            for start in range(0, len(queries), 256):
                block = queries.iloc[start:start + 256]
                asked = np.stack(block.vector.to_numpy()).astype("float64")
                rough = norms[None] - 2 * asked @ points.T
                margin = 1e-9 * (norms.max() + (asked**2).sum(axis=1))
                for query, vector, about, slack in zip(block.first_id, asked, rough, margin):
                    # All rows up to the limit by the fast formula, however many tie, then exact differences in double precision.
                    limit = np.partition(about, keep - 1)[keep - 1] if len(about) > keep else np.inf
                    near = np.flatnonzero(about <= limit + slack)
                    exact = np.sqrt(((vector - points[near]) ** 2).sum(axis=1))
                    order = np.lexsort((ids[near], exact))[:keep]
                    parts.append((np.full(len(order), query), ids[near][order], exact[order]))
        return pd.DataFrame(dict(zip(("query_first", "first_id", "score"), map(np.concatenate, zip(*parts)))))

    return rank


def _compared(rows: DataFrame, queries: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest rows of each query in each bucket, every pair once.

    Buckets are compared in blocks, so a bucket may hold any share of the rows or queries.
    """
    def blocks(frame: DataFrame, name: str, size: int) -> DataFrame:
        return frame.groupBy("bucket").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    sizes = blocks(rows, "row_blocks", BLOCK_ROWS).join(blocks(queries, "query_blocks", BLOCK_QUERIES), "bucket")
    own = lambda blocks: F.pmod(F.xxhash64("first_id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    dealt_rows = rows.join(sizes, "bucket").withColumn("i", own("row_blocks")).withColumn("j", every("query_blocks"))
    dealt_queries = queries.join(sizes, "bucket").withColumn("j", own("query_blocks")).withColumn("i", every("row_blocks"))
    return (
        dealt_rows.select("bucket", "i", "j", "first_id", "vector").groupBy("bucket", "i", "j")
        .cogroup(dealt_queries.select("bucket", "i", "j", "first_id", "vector").groupBy("bucket", "i", "j"))
        .applyInPandas(_nearest(keep), "query_first long, first_id long, score double")
        .groupBy("query_first", "first_id").agg(F.min("score").alias("score"))
    )


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, probes: int = PROBES, seed: int = 5) -> DataFrame:
    """The ``k`` nearest rows found for each row that ``is_query`` selects, itself left out; fewer only if there are no more.

    ``vectors`` has vec_id and embedding; other columns only serve ``is_query``.
    Returns query_id, rank from 1, vec_id and score, the Euclidean distance; ties
    go to the smaller vec_id.  Unfit vectors and rows without an id take no part.
    Vectors are compared with those of the same size.  Equal vectors are hashed
    and compared once, under their smallest ids: of any group of copies only the
    ``k + 1`` smallest ids can be among the nearest.  An id that repeats with one
    vector counts once.
    """
    checkpoint_root(vectors.sparkSession)
    fit = vectors.where(F.col("vec_id").isNotNull() & valid_vector("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    sample = fit.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SCALE_ROWS).select(F.avg(length)).first()[0]
    scale = sample or 1.0

    order = Window.partitionBy("vector").orderBy("vec_id")
    groups = (
        fit.select("vec_id", "vector").distinct().withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("first_id", F.col("ids")[0])
    )
    asking = fit.where("asks").select("vec_id", "vector").distinct().join(groups.select("vector", "first_id"), "vector").checkpoint()
    schema = "first_id long, vector array<float>, bucket string"
    as_float = F.col("vector").cast("array<float>") if dict(fit.dtypes)["vector"] == "array<float>" else F.col("vector")
    schema = schema if dict(fit.dtypes)["vector"] == "array<float>" else schema.replace("float", "double")
    every_row = groups.select("first_id", as_float.alias("vector"))
    left = asking.select("first_id", as_float.alias("vector")).distinct()
    best = Window.partitionBy("query_first").orderBy("score", "first_id")

    def hashed(frame: DataFrame, width: float, probes: int) -> DataFrame:
        return frame.mapInPandas(_buckets(width, seed, probes), schema)

    def search(rows: DataFrame, queries: DataFrame) -> DataFrame:
        """The nearest rows of each query with all their ids, among the rows that share a bucket with it."""
        return (
            _compared(rows, queries, k + 1).withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
            .join(groups.select("first_id", "ids"), "first_id").select("query_first", "first_id", "score", "ids").checkpoint()
        )

    # New names for the columns, since rows and queries come from the same frame.
    by_size = lambda frame: frame.select(F.col("first_id").alias("first_id"), F.col("vector").alias("vector"), F.size("vector").cast("string").alias("bucket"))
    found = None
    for cell in CELLS:
        width = cell and cell * scale
        more = search(hashed(every_row, width, 1), hashed(left, width, probes)) if cell else search(by_size(every_row), by_size(left))
        found = more if found is None else found.union(more).dropDuplicates(["query_first", "first_id"])
        if cell:
            # A query finds itself too, so it needs more than k ids.
            near = more.where(F.col("score") <= SAFE * width).groupBy(F.col("query_first").alias("first_id")).agg(F.sum(F.size("ids")).alias("n"))
            left = left.join(near.where(F.col("n") > k).select("first_id"), "first_id", "left_anti").checkpoint()
            if left.isEmpty():
                break

    near = found.groupBy("query_first").agg(F.collect_list(F.struct("score", "ids")).alias("near"))
    final = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        asking.select(F.col("vec_id").alias("query_id"), F.col("first_id").alias("query_first")).join(near, "query_first")
        .select("query_id", F.explode("near").alias("near"))
        .select("query_id", "near.score", F.explode("near.ids").alias("vec_id"))
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    return nearest_vectors(read_corpus(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
