"""Shards for a corpus by jump consistent hashing.

The shard of a row depends only on its key and on the number of shards, so no
ring or placement table is kept.  Appending a shard moves only the rows that
the new shard receives, about one in ``n_shards + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.corpus import read_corpus, text_or_empty

# Multiplier of the 64-bit generator that jump consistent hashing prescribes, in two halves.
_MULTIPLIER = 2862933555777941757
_HIGH, _LOW = _MULTIPLIER >> 32, _MULTIPLIER & 0xFFFFFFFF
_MASK32, _MASK16 = 0xFFFFFFFF, 0xFFFF

# Slots are numbered within this many parts of a shard, so no task sorts a whole shard.
SLOT_PARTS = 256


def _next_key(high: Column, low: Column) -> tuple[Column, Column]:
    """``key * multiplier + 1`` modulo 2**64 on 32-bit halves; no product leaves the range of a long."""
    upper = F.shiftrightunsigned(low, 16) * _LOW
    total = low.bitwiseAND(_MASK16) * _LOW + F.shiftleft(upper.bitwiseAND(_MASK16), 16) + 1
    carried = (
        F.shiftrightunsigned(total, 32)
        + F.shiftrightunsigned(upper, 16)
        + high.bitwiseAND(_MASK16) * _LOW
        + F.shiftleft((F.shiftrightunsigned(high, 16) * _LOW).bitwiseAND(_MASK16), 16)
        + low * _HIGH
    )
    return carried.bitwiseAND(_MASK32), total.bitwiseAND(_MASK32)


def jump_shard(key: str, n_shards: int) -> Column:
    """A struct of ``shard`` for ``n_shards`` shards and ``grown_shard`` for one more.

    ``key`` names an integer column; a null key counts as 0.  Each step jumps
    ahead to the next shard count at which the key would move, and the last
    jump that stays below the shard count names the shard.
    """
    value = F.coalesce(F.col(key).cast("long"), F.lit(0).cast("long"))
    start = F.struct(
        F.shiftrightunsigned(value, 32).alias("high"),
        value.bitwiseAND(_MASK32).alias("low"),
        F.lit(-1).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("jump"),
    )

    def step(state: Column, _: Column) -> Column:
        high, low = _next_key(state["high"], state["low"])
        stretch = F.lit(float(1 << 31)) / (F.shiftrightunsigned(high, 1) + 1).cast("double")
        moved = F.struct(
            high.alias("high"),
            low.alias("low"),
            state["jump"].alias("shard"),
            F.floor((state["jump"] + 1).cast("double") * stretch).cast("long").alias("jump"),
        )
        return F.when(state["jump"] < n_shards, moved).otherwise(state)

    def named(state: Column) -> Column:
        grown = F.when(state["jump"] == n_shards, F.lit(n_shards).cast("long")).otherwise(state["shard"])
        return F.struct(state["shard"].cast("int").alias("shard"), grown.cast("int").alias("grown_shard"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(n_shards)), start, step, named)


def assign_shards(rows: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard``, ``slot`` (gapless from 0 within the shard) and ``grown_shard``.

    All rows stay, repeated ones included, and each gets a slot of its own.
    Columns of these three names are replaced.  An empty table stays empty.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot", "grown_shard")]

    def placed(frame: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64(F.col(key)), F.lit(SLOT_PARTS))
        return frame.withColumn("__at", jump_shard(key, n_shards)).withColumn("__part", part)

    # One row per shard and part, so at most n_shards * SLOT_PARTS rows.
    offsets = (
        placed(rows.select(key))
        .groupBy(F.col("__at.shard").alias("__shard"), F.col("__part").alias("__of"))
        .agg(F.count("*").alias("__rows"))
        .withColumn("__before", F.sum("__rows").over(
            Window.partitionBy("__shard").orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)))
    )
    order = Window.partitionBy("__at.shard", "__part").orderBy(key)
    return (
        placed(rows.select(*kept))
        .withColumn("__nth", F.row_number().over(order))
        .join(F.broadcast(offsets), (F.col("__at.shard") == F.col("__shard")) & (F.col("__part") == F.col("__of")))
        .select(
            *kept,
            F.col("__at.shard").alias("shard"),
            (F.coalesce("__before", F.lit(0)) + F.col("__nth") - 1).cast("long").alias("slot"),
            F.col("__at.grown_shard").alias("grown_shard"),
        )
    )


def document_shards(spark: SparkSession, tables_dir: str, n_shards: int = 24) -> DataFrame:
    """The shard manifest of all documents: where each goes now and after one more shard is added."""
    text = text_or_empty("text")
    rows = read_corpus(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(rows, n_shards).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
