"""From raw documents to the shards of a training corpus.

Toxic documents go, one of each group of similar documents stays, documents with
benchmark text go, sources are mixed to their target weights, and the mix is
dealt to shards.  Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.contamination import without_benchmark_text
from wakeline.llm.corpus import read_corpus
from wakeline.llm.mixing import mixed_documents
from wakeline.llm.sharding import assign_shards
from wakeline.llm.similar import one_of_each_group
from wakeline.llm.toxicity import train_toxicity, without_toxic
from wakeline.session import new_work_dir

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not find toxic."""
    return without_toxic(docs, train_toxicity(docs, read_corpus(spark, tables_dir, "labels")))


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones, and all others."""
    return one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_benchmark_text(docs, read_corpus(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All rows with their shard, their slot in it, and their shard once one more is added."""
    return assign_shards(docs, SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages on the ``documents`` of a folder; stages are written to the shared working folder."""
    docs = read_corpus(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
