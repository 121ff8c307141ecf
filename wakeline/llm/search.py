"""Ranked lexical search: the best documents for each of a set of stated queries.

Queries are cut into tiles of a compact vocabulary of their own.  Each task turns
its documents into tiles of term impacts and multiplies the two as dense matrices.
All weights and impacts are whole numbers, and the columns of a tile are chosen so
that no sum reaches 2**53: the products are exact in float64.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.corpus import read_corpus, text_or_empty
from wakeline.session import new_work_dir

# Bytes of a term stand for themselves, A-Z for a-z, and all others for a space.  Bytes from 0x80 on belong to
# characters outside ASCII, which are all part of terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
# Distinct terms of queries that are searched for in one pass over the documents.
PASS_TERMS = 2_000_000
# Queries and terms in a tile, and numbers in a tile of documents.
TILE_QUERIES, TILE_TERMS, TILE_CELLS = 256, 4096, 4_000_000
# An impact stays below this for any text, and sums of float64 are exact below 2**53.
IMPACT, EXACT = 1_000_000, 2**53


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and characters outside ASCII, with A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


def _count_query_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(i, term, n) for i, text in zip(batch.query_id, batch.text) for term, n in Counter(terms_of(text)).items()]
        yield pd.DataFrame(rows, columns=["query_id", "term", "n"])


def _vectors(vocabulary):
    """A function from documents to their length and their counts of the terms in a vocabulary."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                terms = terms_of(text)
                found = Counter(map(known.get, terms))
                found.pop(None, None)
                rows.append((doc_id, len(terms), list(found), list(found.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n_terms", "terms", "counts"])

    return count


def query_tiles(weights: dict[int, dict[int, int]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tiles (queries, terms, matrix) of queries given as {query: {term: weight}}.

    No row of a tile can reach 2**53 with any impacts.  A weight that is too large
    for that alone is shared by several tiles.
    """
    tiles, queries, most = [], sorted(weights), (EXACT - 1) // IMPACT
    for at in range(0, len(queries), TILE_QUERIES):
        rows = queries[at:at + TILE_QUERIES]
        columns: dict[int, list[tuple[int, int]]] = {}
        for row, query in enumerate(rows):
            for term, weight in weights[query].items():
                columns.setdefault(term, []).append((row, weight))
        terms, cells, used = [], [], np.zeros(len(rows), dtype="int64")

        def close():
            matrix = np.zeros((len(rows), len(terms)))
            for column, entries in enumerate(cells):
                for row, weight in entries:
                    matrix[row, column] = weight
            tiles.append((np.array(rows), np.array(terms), matrix))

        for term in sorted(columns):
            entries = columns[term]
            while entries:
                part = [(row, min(weight, most)) for row, weight in entries]
                if len(terms) == TILE_TERMS or any(used[row] + weight > most for row, weight in part):
                    close()
                    terms, cells, used = [], [], np.zeros(len(rows), dtype="int64")
                for row, weight in part:
                    used[row] += weight
                terms.append(term)
                cells.append(part)
                entries = [(row, weight - most) for row, weight in entries if weight > most]
        if terms:
            close()
    return tiles


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest scores above 0 in each row, equal scores by ascending id.

    All columns that reach the k-th score are ordered, so ties at the edge are decided by id too.
    """
    keep = min(k, scores.shape[1])
    edge = np.partition(scores, scores.shape[1] - keep, axis=1)[:, scores.shape[1] - keep]
    row, column = np.nonzero((scores >= edge[:, None]) & (scores > 0))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    nth = np.arange(len(row)) - np.searchsorted(row, row)
    return row[nth < k], column[nth < k]


def _scored(tiles, n_terms: int, documents: int, words: int, k: int):
    """A function from document vectors to the ``k`` best documents of each query in a task."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        widest = max(len(terms) for _, terms, _ in tiles.value)
        size = max(1, TILE_CELLS // widest)
        places = [np.full(n_terms, -1) for _ in tiles.value]
        for place, (_, terms, _) in zip(places, tiles.value):
            place[terms] = np.arange(len(terms))
        best = pd.DataFrame({"query": [], "doc_id": [], "score": []}, dtype="int64")
        for batch in batches:
            for at in range(0, len(batch), size):
                rows = batch.iloc[at:at + size]
                ids = rows.doc_id.to_numpy()
                lengths = rows.terms.map(len).to_numpy()
                column = np.repeat(np.arange(len(rows)), lengths)
                term, count = np.concatenate(rows.terms.to_numpy()), np.concatenate(rows.counts.to_numpy())
                slowing = np.array([100 - 25 + 25 * n * documents // words for n in rows.n_terms.tolist()])
                impact = 1_000_000_000 * count // (1000 * count + 12 * slowing[column])
                found, totals = [best], {}
                for place, (queries, terms, matrix) in zip(places, tiles.value):
                    at_row = place[term]
                    held = at_row >= 0
                    impacts = np.zeros((len(terms), len(rows)))
                    impacts[at_row[held], column[held]] = impact[held]
                    partial = (matrix @ impacts).astype("int64")
                    first = int(queries[0])
                    totals[first] = (queries, totals[first][1] + partial if first in totals else partial)
                for queries, total in totals.values():
                    row, col = best_of(total, ids, k)
                    found.append(pd.DataFrame({"query": queries[row], "doc_id": ids[col], "score": total[row, col]}))
                best = pd.concat(found).sort_values(["query", "score", "doc_id"], ascending=[True, False, True]).groupby("query").head(k)
        yield best

    return score


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 20, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``k`` highest-scoring documents (doc_id, text) for each query (query_id, text), all documents compared.

    Returns query_id, rank from 1, doc_id and score; equal scores go to the
    smaller doc_id, and documents with score 0 are left out.  Null and empty
    texts have no terms.  Documents without an id take no part; rows that share a
    doc_id are documents of their own.  Equal query rows count once, and different
    texts under one query_id are one query.  Other columns are not read.

    A term weighs more the fewer documents hold it, and counts less the more often
    a document repeats it and the longer the document is.  Queries are searched in
    passes of at most ``pass_terms`` terms or one query, so what every task holds
    is bounded however many queries there are.
    """
    spark = documents.sparkSession
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").cast("binary").alias("text"))
    asked = queries.select("query_id", text_or_empty("text").cast("binary").alias("text")).distinct()
    id_type = dict(queries.dtypes)["query_id"]
    folder = new_work_dir(spark, "search")
    (asked.mapInPandas(_count_query_terms, f"query_id {id_type}, term binary, n long")
     .groupBy("query_id", "term").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/queries"))
    query_terms = spark.read.parquet(f"{folder}/queries")
    passes = max(1, -(-query_terms.count() // pass_terms))
    results = None
    for number in range(passes):
        stated = query_terms.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == number).collect()
        part = _one_pass(spark, texts, stated, id_type, k, f"{folder}/documents-{number}")
        results = part if results is None else results.union(part)
    return results


def _one_pass(spark: SparkSession, texts: DataFrame, stated: list, id_type: str, k: int, path: str) -> DataFrame:
    """The best documents for the queries of one pass, given as rows of query_id, term and n."""
    names = sorted({row.query_id for row in stated}, key=lambda name: (name is None, name))
    numbers = {name: number for number, name in enumerate(names)}
    terms = sorted({bytes(row.term) for row in stated})
    known = {term: number for number, term in enumerate(terms)}
    texts.mapInPandas(_vectors(spark.sparkContext.broadcast(known)), "doc_id long, n_terms long, terms array<int>, counts array<long>").write.parquet(path)
    vectors = spark.read.parquet(path)
    size = vectors.where("n_terms > 0").agg(F.count("*").alias("documents"), F.sum("n_terms").alias("words")).first()
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights: dict[int, dict[int, int]] = {}
    for row in stated:
        term = known[bytes(row.term)]
        if term in holders:
            weight = math.floor(1000 * math.log((2 * size.documents + 2) / (2 * holders[term] + 1)))
            if weight:
                weights.setdefault(numbers[row.query_id], {})[term] = weight * row.n
    names_frame = spark.createDataFrame(list(enumerate(names)), f"query int, query_id {id_type}")
    tiles = query_tiles(weights)
    if not tiles:
        found = spark.createDataFrame([], "query int, doc_id long, score long")
    else:
        score = _scored(spark.sparkContext.broadcast(tiles), len(terms), size.documents, size.words, k)
        found = vectors.where(F.size("terms") > 0).mapInPandas(score, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .join(names_frame, "query").select("query_id", "rank", "doc_id", "score")
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    items = read_corpus(spark, tables_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return ranked_search(read_corpus(spark, tables_dir, "documents"), items).withColumnRenamed("query_id", "item_id")
