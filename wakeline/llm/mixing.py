"""Mixing the sources of a corpus to target weights.

Each source has a budget of words.  Whole epochs of the source come first; the
rest of the budget is a weighted sample without replacement after Efraimidis
and Spirakis: every document draws an exponential key divided by its quality
weight, and documents are taken in the order of their keys until their words
fill the budget.  The sums run over ranges of keys, and only the range in which
a budget ends is ever sorted, so no source is gathered in one task.  The finished
plan has one row per source; texts stay where they are read unless it is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.corpus import read_corpus, text_or_empty, word_count
from wakeline.session import checkpoint_root

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
KEY_RANGES = 4096
# Bytes up to which the plan of all sources is sent to every task, and the parts into which a source is split beyond that.
BROADCAST_BYTES = 16 << 20
SALTS = 64
_SYMBOLS = r"[#$%&*|@{}<>\\^~]"


def quality_weight(text: str) -> Column:
    """Quality of a text from 0.05 to 1: prose has 1, text full of symbols less."""
    share = F.regexp_count(text_or_empty(text), F.lit(_SYMBOLS)) / F.greatest(F.length(text_or_empty(text)), F.lit(1))
    return F.greatest(F.lit(0.05), F.lit(1.0) - 4 * share)


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words to take from each source.

    Sources in code-point order, null last, get ``weights`` in turn and share
    the total size by weight.  A target ends at ``max_epochs`` times the size of
    its source; the excess goes to the others by weight.  Sources filled first
    are those with the smallest limit per weight, so one ordered pass finds the
    common level.  The table has one row per source, and a single task orders it.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1).cast("int"))
    fill = Window.orderBy("__ratio", F.asc_nulls_last("source"))
    every = Window.partitionBy()
    before = F.coalesce(F.sum("__limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(every) - before) / F.sum("__weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("__weight", weight)
        .withColumn("__limit", F.col("source_size") * float(max_epochs))
        .withColumn("__ratio", F.col("__limit") / F.col("__weight"))
        .withColumn("__level", level)
        .withColumn("__level", F.max(F.when(F.col("__ratio") >= F.col("__level"), F.col("__level"))).over(every))
        .withColumn("target", F.least(F.col("__limit"), F.coalesce(F.col("__level") * F.col("__weight"), F.col("__limit"))))
        .select("source", "source_size", "target")
    )


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with their words, their sampling key in (0, inf) and the range of keys it lies in."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    return (
        docs.withColumn("__size", word_count("text"))
        .withColumn("__key", -F.log(uniform) / quality_weight("text"))
        .withColumn("__range", F.floor((1 - F.exp(-F.col("__key"))) * KEY_RANGES))
    )


def _beside_plan(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """``keyed`` documents, each with the row of ``plan`` for its source; no source lands in one task."""
    checkpoint_root(keyed.sparkSession)
    plan = plan.checkpoint()
    same = F.col("source").eqNullSafe(F.col("__source"))
    size = plan.agg(F.sum(100 + F.coalesce(F.octet_length("__source"), F.lit(0)))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return keyed.join(F.broadcast(plan), same, "left")
    salted = keyed.withColumn("__salt", F.pmod(F.hash("__key"), F.lit(SALTS)))
    parts = plan.withColumn("__part_of", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(parts, same & (F.col("__salt") == F.col("__part_of")), "left").drop("__salt", "__part_of")


def plan_mix(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, text, source and more) with their part in the mix.

    Adds ``size`` (words), ``source_size``, ``target`` (both of the source),
    ``epochs`` (whole passes over the source), ``extra`` (words taken in the
    last, partial pass) and ``taken`` (all words taken, repeats counted).  The
    document at which a budget ends is taken in part.  The same rows and seed
    give the same mix.  Equal rows draw equal keys and share a partial take.
    Null texts and texts without words have size 0; null is a source of its own.
    Columns that already carry one of the added names are replaced.
    """
    added = ("size", "source_size", "target", "epochs", "extra", "taken")
    keyed = _keyed(docs.select(*[c for c in docs.columns if c.lower() not in added]), seed)
    ranges = keyed.groupBy("source", "__range").agg(F.sum("__size").alias("__words"))
    budgets = (
        source_targets(ranges.groupBy("source").agg(F.sum("__words").alias("source_size")), weights, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(1))
        .withColumn("__rest", F.greatest(F.lit(0), F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")))
        .withColumnRenamed("source", "__source")
    )
    same = F.col("source").eqNullSafe(F.col("__source"))
    # The range of keys in which the budget of each source ends.
    before = F.coalesce(F.sum("__words").over(
        Window.partitionBy("source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = (
        ranges.withColumn("__before", before)
        .join(budgets, same)
        .where((F.col("__before") < F.col("__rest")) & (F.col("__rest") <= F.col("__before") + F.col("__words")))
        .select("__source", F.col("__range").alias("__end"), (F.col("__rest") - F.col("__before")).alias("__left"))
    )
    # The document in that range at which it ends, with what it still gives.
    line = Window.partitionBy("__source").orderBy("__key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        keyed.select("source", "doc_id", "__range", "__key", "__size")
        .join(ends, same & (F.col("__range") == F.col("__end")))
        .groupBy("__source", "__left", "__key", "doc_id").agg(F.sum("__size").alias("__size"), F.count("*").alias("__copies"))
        .withColumn("__part", F.col("__left") - F.coalesce(F.sum("__size").over(line), F.lit(0)))
        .where((F.col("__part") > 0) & (F.col("__part") <= F.col("__size")))
        .select(F.col("__source").alias("__cut_source"), F.col("__key").alias("__cut"), F.col("doc_id").alias("__cut_id"),
                F.floor(F.col("__part") / F.col("__copies")).alias("__part"))
    )
    plan = budgets.join(cuts, F.col("__source").eqNullSafe(F.col("__cut_source")), "left")
    at_cut = (F.col("__key") == F.col("__cut")) & F.col("doc_id").eqNullSafe(F.col("__cut_id"))
    first = (F.col("__key") < F.col("__cut")) | (
        (F.col("__key") == F.col("__cut")) & (F.coalesce(F.col("doc_id") < F.col("__cut_id"), F.col("doc_id").isNull())))
    extra = F.when(at_cut, F.col("__part")).when(first, F.col("__size")).otherwise(0).cast("long")
    kept = [c for c in keyed.columns if not c.startswith("__")]
    return (
        _beside_plan(keyed, plan)
        .withColumn("extra", extra)
        .select(*kept, F.col("__size").alias("size"), "source_size", "target", F.col("epochs").cast("int").alias("epochs"), "extra",
                (F.col("epochs") * F.col("__size") + F.col("extra")).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix with the columns of ``docs``: a document appears once per epoch that takes it.

    A document taken in part appears whole when at least half of it is taken.
    Documents without words appear once per whole epoch.
    """
    mixed = plan_mix(docs, **options)
    copies = F.col("epochs") + F.when((F.col("size") > 0) & (2 * F.col("extra") >= F.col("size")), 1).otherwise(0)
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with the size and target of its source."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")
