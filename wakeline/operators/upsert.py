"""Keyed delete-and-insert (upsert) over DataFrames and Parquet tables.

Parquet has no MERGE or DELETE, so a table upsert rewrites only the partitions
the updates touch: it reads those partitions, drops rows whose key is updated
(a left anti join), adds the update rows and writes the partitions back with
dynamic partition overwrite.  Untouched partitions are never read or written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.operators.dedup import dedup_latest
from wakeline.sources.tables import (
    partition_dirs, partition_value_text, read_current, read_partitions, table_exists, with_partition_keys,
    write_partitioned, write_unpartitioned,
)


def anti_join(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key has no match among the updates: the delete half of an upsert.

    Keys compare exactly (NULL never matches).  Spark broadcasts the keys if
    their measured size allows it, and else shuffles both sides.
    """
    return target.join(updates.select(*keys), list(keys), "left_anti").select(*target.columns)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update rows replace whole target rows with the same key; other target rows stay."""
    return (anti_join(target, updates, keys)
            .unionByName(updates.select(*target.columns)))


def touched_partitions(updates: DataFrame, partition_cols: Sequence[str]) -> list[tuple]:
    """Distinct partition values of the updates, in one small job."""
    return [tuple(r) for r in updates.select(*partition_cols).distinct().collect()]


def _stored_partitions(spark: SparkSession, path: str, touched: list[tuple], partition_cols: Sequence[str],
                       schema: T.StructType) -> DataFrame | None:
    """Stored rows of the touched partitions; only their directories are listed and read."""
    wanted = {tuple(partition_value_text(c, v) for c, v in zip(partition_cols, vals)) for vals in touched}
    values = {c: {vals[i] for vals in wanted} for i, c in enumerate(partition_cols)}
    existing = [p for p, vals in partition_dirs(spark, path, partition_cols, lambda col, value: value in values[col])
                if vals in wanted]
    return read_partitions(spark, path, existing, schema)


def upsert_table(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                 columns: Sequence[str], time_col: str | None = None,
                 partition_cols: Sequence[str] = (), cluster_cols: Sequence[str] = ("user_id",),
                 keep_latest: Sequence[str | Column] | None = None, layout: str = "rebalance",
                 touched: list[tuple] | None = None) -> list[tuple]:
    """Upsert ``updates`` into the Parquet table at ``path``; returns the touched partitions.

    * A missing table is created from the updates (a full build).
    * Partitioned tables: only partitions holding update rows are rewritten.
    * Unpartitioned tables: the new contents are written beside the old ones;
      until they are complete, readers see the old ones.
    * ``keep_latest``: instead of the update row always winning, the row with
      the greatest version (these columns, then the payload) wins between the
      stored and the update row -- an idempotent, order-independent merge.
    * ``layout``: 'rebalance' (default, no sampling pass) or 'range' clustering.
    * ``touched``: the updates' partition values when the caller already has them.
    """
    updates = updates.select(*columns)
    if not table_exists(spark, path):
        _write(updates, path, time_col, partition_cols, cluster_cols, layout, dynamic=False)
        return []
    persisted = False
    if partition_cols:
        if touched is None:
            updates = updates.persist()
            persisted = True
            touched = touched_partitions(with_partition_keys(updates, time_col, partition_cols), partition_cols)
        if not touched:
            if persisted:
                updates.unpersist()
            return []
        stored = _stored_partitions(spark, path, touched, partition_cols, updates.schema)
        current = (stored.select(*columns) if stored is not None
                   else updates.limit(0))
    else:
        touched = []
        current = read_current(spark, path, updates.schema).select(*columns)
    if keep_latest is None:
        merged = upsert(current, updates, keys)
    else:
        candidates = current.unionByName(updates)
        merged = dedup_latest(candidates, keys, list(keep_latest))
    try:
        _write(merged, path, time_col, partition_cols, cluster_cols, layout)
    finally:
        if persisted:
            updates.unpersist()
    return touched


def merge_latest(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], columns: Sequence[str],
                 version: Sequence[Column], time_col: str, partition_cols: Sequence[str],
                 cluster_cols: Sequence[str] = ("user_id",)) -> None:
    """Merge ``updates``, one row per key, into a partitioned table that keeps the greatest ``version`` of each key.

    Updates with new keys are appended and outdated ones dropped.  A partition is
    rewritten only if one of its rows may give way to an update; of the other stored
    rows only the key, the first version column and a hash are shuffled.
    """
    if not table_exists(spark, path):
        upsert_table(spark, path, updates, keys, columns, time_col, partition_cols, cluster_cols)
        return
    updates = updates.select(*columns).persist()
    try:
        keyed = with_partition_keys(updates, time_col, partition_cols)
        touched = touched_partitions(keyed, partition_cols)
        stored = _stored_partitions(spark, path, touched, partition_cols, updates.schema)
        rewritten = []
        if stored is not None:
            # A repeated batch brings the rows that are stored; a hash of value and NULL flag per column tells them from other versions.
            row = F.xxhash64(*version, *[v.isNull() for v in version])
            held = stored.select(*keys, F.struct(version[0].alias("version"), row.alias("row")).alias("held"))
            settled = F.coalesce(version[0] < F.col("held.version"), F.lit(False)) | (row == F.col("held.row"))
            # A join does not match NULL keys, so a merge of whole partitions looks after them.
            no_key = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
            rewritten = touched_partitions(keyed.join(held, list(keys), "left").where(no_key | (F.col("held").isNotNull() & ~settled)),
                                           partition_cols)
        if rewritten:
            names = ["/".join(partition_value_text(c, v) for c, v in zip(partition_cols, vals)) for vals in rewritten]
            in_rewritten = F.concat_ws("/", *[F.col(c).cast("string") for c in partition_cols]).isin(names)
            upsert_table(spark, path, keyed.where(in_rewritten), keys, columns, time_col, partition_cols, cluster_cols,
                         keep_latest=version, touched=rewritten)
            keyed = keyed.where(~in_rewritten)
        rest = [vals for vals in touched if vals not in rewritten]
        if rest:
            stored = _stored_partitions(spark, path, rest, partition_cols, updates.schema)
            new = keyed.select(*columns) if stored is None else anti_join(keyed.select(*columns), stored, keys)
            write_partitioned(new, path, time_col, partition_cols, cluster_cols, mode="append")
    finally:
        updates.unpersist()


def _write(df: DataFrame, path: str, time_col: str | None, partition_cols: Sequence[str],
           cluster_cols: Sequence[str], layout: str = "rebalance", dynamic: bool = True) -> None:
    if partition_cols:
        write_partitioned(df, path, time_col, partition_cols, cluster_cols, layout=layout,
                          dynamic=dynamic)
    else:
        write_unpartitioned(df, path, cluster_cols, layout=layout)
