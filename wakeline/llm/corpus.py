"""The corpus tables and the text expressions that several jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus, such as ``documents``, below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(text: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: str | Column) -> Column:
    """Number of words of a text as a long; null has none."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def held_out_fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds
