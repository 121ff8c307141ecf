"""Benchmark passages inside training documents, found by winnowing.

Of every ``WINDOW`` consecutive word grams of a text only the one with the
smallest hash is kept as a fingerprint.  Two texts that share a span of at least
``GRAM + WINDOW - 1`` words therefore share a fingerprint in it.  Fingerprints of
documents and benchmark items are joined, and each match is extended along its
alignment by comparing the words themselves, so a hash collision changes
nothing.  Items shorter than that span keep one fingerprint, of all their words,
and documents keep all grams of that length for them.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.corpus import read_corpus, text_or_empty

# Words are runs of ASCII digits and letters and of all other characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = 10
GRAM = 5
WINDOW = SPAN - GRAM + 1
# A fingerprint is the upper part of a 64-bit hash; the lower bits hold its word position.
_POSITION_BITS = 31
_POSITION = (1 << _POSITION_BITS) - 1


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all else as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def terms(text: str | Column) -> Column:
    """The words of a text in order; null has none."""
    return F.regexp_extract_all(lower_ascii(text_or_empty(text)), F.lit(TERM), F.lit(0))


def fingerprints(words: Column, gram: int, window: int) -> Column:
    """The smallest of every ``window`` consecutive hashes of ``gram`` words, each with its word position."""

    def of_hashes(hashes: Column) -> Column:
        def packed(at: Column) -> Column:
            mixed = F.xxhash64(*[hashes[at + j] for j in range(gram)])
            return mixed.bitwiseAND(~_POSITION).bitwiseOR(at.cast("long"))

        grams = F.transform(F.sequence(F.lit(0), F.size(hashes) - gram), packed)
        if window == 1:
            return grams
        return with_value(grams, lambda g: F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.size(g) - window + 1), lambda at: F.array_min(F.slice(g, at, F.lit(window))))))

    return with_value(words, lambda w: F.when(
        F.size(w) >= gram + window - 1, with_value(F.transform(w, lambda word: F.xxhash64(word)), of_hashes)))


def _exploded(rows: DataFrame, keys: list[str], text: str, gram: int, window: int, at: str) -> DataFrame:
    packed = F.explode(fingerprints(terms(text), gram, window))
    return rows.select(*keys, packed.alias("__fp")).select(
        *keys, F.shiftright("__fp", _POSITION_BITS).alias("__fp"), F.col("__fp").bitwiseAND(_POSITION).alias(at))


def benchmark_hits(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """Words of documents that lie inside occurrences of benchmark windows.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  A window is ``span`` consecutive words of an item, or all words of
    a shorter one.  Returns distinct (doc_id, text_key, item_id, position);
    ``text_key`` is a hash of the text that tells apart rows that share an id.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    items = items.select("item_id", F.col("text").alias("item_text")).distinct() \
        .withColumn("__item", F.xxhash64("item_id", "item_text")).withColumn("__n", F.size(terms("item_text")))
    short = sorted(r["__n"] for r in items.where((F.col("__n") > 0) & (F.col("__n") < span)).select("__n").distinct().collect())
    pairs = None
    for length in [*short, span]:
        gram, window = (GRAM, span - GRAM + 1) if length == span else (length, 1)
        chosen = items.where(F.col("__n") >= span if length == span else F.col("__n") == length)
        found = (
            _exploded(docs, ["doc_id", "text_key"], "text", gram, window, "__at")
            .join(_exploded(chosen, ["__item"], "item_text", gram, window, "__of"), "__fp")
            .select("doc_id", "text_key", "__item", (F.col("__at") - F.col("__of")).cast("int").alias("__shift"))
        )
        pairs = found if pairs is None else pairs.unionByName(found)
    pairs = pairs.distinct().join(items, "__item").withColumnRenamed("doc_id", "__doc").withColumnRenamed("text_key", "__key")

    def spans(item: Column) -> Column:
        """First positions in the document of the windows that occur at this alignment."""
        shift = F.col("__shift")
        equal = with_value(terms("text"), lambda doc: F.transform(
            item, lambda word, j: F.coalesce(F.get(doc, F.when(shift + j >= 0, shift + j)) == word, F.lit(False))))
        length = F.least(F.size(item), F.lit(span))
        return with_value(equal, lambda e: F.filter(
            F.sequence(F.lit(0), F.size(e) - length), lambda s: F.forall(F.slice(e, s + 1, length), lambda x: x)))

    first = F.col("__shift") + F.col("__first")
    return (
        docs.join(pairs, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("text_key") == F.col("__key")))
        .select("doc_id", "text_key", "item_id", "__n", "__shift", F.explode(with_value(terms("item_text"), spans)).alias("__first"))
        .select("doc_id", "text_key", "item_id",
                F.explode(F.sequence(first, first + F.least(F.col("__n"), F.lit(span)) - 1)).alias("position"))
        .distinct()
    )


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document row its words, the words hit by benchmark windows, and the items they come from.

    Null and empty texts have no words and no hits.  Hit words of an item without
    an id count, the item does not.  Rows that repeat an id and text repeat their
    result.  Without items nothing is hit.
    """
    found = (
        benchmark_hits(docs, items)
        .groupBy(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__key"))
        .agg(F.count_distinct("position").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    none = F.array().cast("array<string>")
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                    F.regexp_count(lower_ascii(text_or_empty("text")), F.lit(TERM)).cast("long").alias("n_words"))
        .join(found, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("text_key") == F.col("__key")), "left")
        .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))
    )


def without_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, columns unchanged, in which no benchmark window occurs."""
    hit = benchmark_hits(docs, items).select(F.col("doc_id").alias("__doc"), F.col("text_key").alias("__key")).distinct()
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64(F.col("text")) == F.col("__key")), "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document comes from the benchmark, with a digest of the items involved."""
    found = contamination(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
