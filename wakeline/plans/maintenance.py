"""Raw-table layout and maintenance: monthly appends, compaction, retention, scans, stats.

The raw table is append-only and partitioned by ``month`` (year * 100 + month
of ``produced_at``), rows sorted by vessel and time inside each month.
Compaction keeps the latest consumed version per report key; retention
expires rows one calendar year after their *date* (the raw rule) or their
*timestamp* (the staging rule).  Both rewrite only the partitions they change:
partly changed partitions go through dynamic partition overwrite, emptied ones
are dropped with a static ``INSERT OVERWRITE ... PARTITION`` of no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.timekeys import month_key, plus_one_calendar_year, to_ts
from wakeline.plans.staging import (
    STAGED_PARTITIONS, build_staging, latest_versions, read_staging, staged_sql,
)
from wakeline.schemas import RAW_COLUMNS, RAW_SCHEMA
from wakeline.session import new_work_dir
from wakeline.sources.tables import (
    partition_dirs, read_raw, read_table, with_partition_keys, write_partitioned,
)

RAW_PARTITIONS = ("month",)


# --------------------------------------------------------------------------------------
# Raw table layout.

def append_raw(df: DataFrame, path: str) -> None:
    """Append reports to the monthly raw table; existing months are added to, never rewritten."""
    write_partitioned(df.select(*RAW_COLUMNS), path, "produced_at", RAW_PARTITIONS, ["user_id"],
                      mode="append")


def read_raw_table(spark: SparkSession, path: str, since: str | None = None,
                   with_month: bool = False) -> DataFrame:
    """Scan the monthly raw table, from ``since`` on if given (month partitions pruned)."""
    df = read_table(spark, path, RAW_SCHEMA, since=since, partition_cols=RAW_PARTITIONS)
    if with_month:
        df = df.withColumn("month", month_key("produced_at"))
    return df


# --------------------------------------------------------------------------------------
# Partition-level rewrites.

def _sql_literal(v) -> str:
    import datetime as dt
    if isinstance(v, dt.date):
        return f"DATE'{v.isoformat()}'"
    return str(int(v))


def overwrite_top_partitions(spark: SparkSession, path: str, rows: DataFrame,
                             partition_cols: Sequence[str], top_values: Sequence) -> None:
    """Replace whole top-level partitions (months) of the table at ``path`` with ``rows``.

    Issued as Spark SQL on a temporary external table over ``path``: a static
    ``INSERT OVERWRITE ... PARTITION (month=m, ...)`` per month deletes the old
    month and writes its new rows; a month without new rows disappears.
    ``rows`` must not read the table itself (checkpoint it first).
    """
    if not top_values:
        return
    name = f"wakeline_maint_{uuid.uuid4().hex[:12]}"
    view = f"{name}_rows"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    rows.createOrReplaceTempView(view)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    top = partition_cols[0]
    try:
        schema = spark.table(name).schema
        data_cols = [f.name for f in schema.fields if f.name not in partition_cols]
        rest = [c for c in partition_cols[1:]]
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        for value in top_values:
            parts = ", ".join([f"{top}={_sql_literal(value)}"] + rest)
            select = ", ".join(f"`{c}`" for c in data_cols + rest)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({parts}) "
                      f"SELECT {select} FROM {view} WHERE {top} = {_sql_literal(value)}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def rewrite_partitions(spark: SparkSession, path: str, keep: Column, time_col: str,
                       partition_cols: Sequence[str], cluster_cols: Sequence[str] = ("user_id",),
                       columns: Sequence[str] | None = None) -> list:
    """Keep only rows matching ``keep``, rewriting just what loses rows.

    Per-partition counts are collected first (one row per partition), so
    untouched partitions are neither read nor written.  A month with no
    untouched sub-partition is rewritten whole from its kept rows (a month
    left empty disappears).  In a month that still has untouched days, only
    the emptied days are dropped and only the partly expired days rewritten.
    Kept rows are checkpointed to the shared checkpoint folder first, cutting
    the lineage to the files about to be replaced.  Returns the affected months.
    """
    if not partition_dirs(spark, path, partition_cols):
        return []
    table = spark.read.parquet(path)
    columns = list(columns or [c for c in table.columns if c not in partition_cols])
    top = partition_cols[0]
    stats = (table.groupBy(*partition_cols)
             .agg(F.count_if(~keep).alias("gone"), F.count(F.lit(1)).alias("rows")).collect())
    months: dict = {}
    for r in stats:
        months.setdefault(r[top], []).append(r)
    whole, emptied_parts, partly_parts = [], [], []
    for month, parts in months.items():
        if not any(p["gone"] > 0 for p in parts):
            continue
        if len(partition_cols) == 1 or not any(p["gone"] == 0 for p in parts):
            whole.append(month)
            continue
        for p in parts:
            values = {c: p[c] for c in partition_cols}
            if p["gone"] == p["rows"]:
                emptied_parts.append(values)
            elif p["gone"] > 0:
                partly_parts.append(values)
    order = list(partition_cols) + list(cluster_cols) + [time_col]
    if whole:
        kept = table.where(F.col(top).isin(*whole) & keep).select(*columns)
        kept = with_partition_keys(kept, time_col, partition_cols)
        kept = kept.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
        overwrite_top_partitions(spark, path, kept, partition_cols, whole)
    if partly_parts:
        cond = None
        for values in partly_parts:
            term = None
            for c, v in values.items():
                t = F.col(c) == F.lit(v)
                term = t if term is None else term & t
            cond = term if cond is None else cond | term
        kept = table.where(cond & keep).select(*columns).checkpoint(eager=True)
        write_partitioned(kept, path, time_col, partition_cols, cluster_cols)
    for values in emptied_parts:
        drop_partition(spark, path, partition_cols, values)
    return sorted(months_with_loss for months_with_loss in months
                  if any(p["gone"] > 0 for p in months[months_with_loss]))


def drop_partition(spark: SparkSession, path: str, partition_cols: Sequence[str], values: dict) -> None:
    """Empty one leaf partition with a static ``INSERT OVERWRITE`` of no rows; its folder stays."""
    empty = spark.createDataFrame([], spark.read.parquet(path).schema)
    overwrite_leaf(spark, path, empty, partition_cols, values)


def overwrite_leaf(spark: SparkSession, path: str, rows: DataFrame, partition_cols: Sequence[str],
                   values: dict) -> None:
    """Replace one leaf partition (every partition column fixed) of the table at ``path``."""
    name = f"wakeline_maint_{uuid.uuid4().hex[:12]}"
    view = f"{name}_rows"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    rows.createOrReplaceTempView(view)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    try:
        schema = spark.table(name).schema
        data_cols = [f.name for f in schema.fields if f.name not in partition_cols]
        spec = ", ".join(f"{c}={_sql_literal(values[c])}" for c in partition_cols)
        select = ", ".join(f"`{c}`" for c in data_cols)
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {select} FROM {view}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE IF EXISTS {name}")


# --------------------------------------------------------------------------------------
# Maintenance operations.

def compact_raw(spark: SparkSession, path: str, months: Sequence[int] | None = None) -> None:
    """Keep the latest consumed version of each report key in the chosen months (all by default).

    Each month is rewritten in place of the old one, its files in the order of vessel and time;
    running it again changes nothing.
    """
    if not partition_dirs(spark, path, RAW_PARTITIONS):
        return
    table = spark.read.parquet(path)
    if months is not None:
        table = table.where(F.col("month").isin(*months))
    latest = latest_versions(table.select(*RAW_COLUMNS))
    write_partitioned(latest, path, "produced_at", RAW_PARTITIONS, ["user_id"], layout="range")


def raw_expiry_keep(as_of: str | None) -> Column:
    """Raw rule: keep a row while the date of produced_at plus 12 calendar months is after as_of's date."""
    return F.add_months(F.to_date("produced_at"), 12) > F.to_date(to_ts(as_of))


def staged_expiry_keep(as_of: str | None) -> Column:
    """Staging rule: keep a row while produced_at plus one calendar year is after as_of."""
    return plus_one_calendar_year("produced_at") > to_ts(as_of)


def expire_raw(df: DataFrame, as_of: str | None) -> DataFrame:
    return df.where(raw_expiry_keep(as_of))


def expire_staged(df: DataFrame, as_of: str | None) -> DataFrame:
    return df.where(staged_expiry_keep(as_of))


# --------------------------------------------------------------------------------------
# Jobs over a tables folder.  Each lands the raw reports into a monthly table of
# its own, then maintains that table.

def _landed_raw(spark: SparkSession, tables_dir: str, name: str) -> str:
    path = new_work_dir(spark, name) + "/position_reports"
    append_raw(read_raw(spark, tables_dir), path)
    return path


def monthly_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the raw reports out as month partitions, sorted by vessel then time; return them."""
    path = _landed_raw(spark, tables_dir, "monthly-layout")
    return read_raw_table(spark, path, with_month=True)


def raw_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw reports monthly, compact every month, return the compacted table."""
    path = _landed_raw(spark, tables_dir, "raw-compaction")
    compact_raw(spark, path)
    return read_raw_table(spark, path)


def raw_retention(spark: SparkSession, tables_dir: str, as_of: str = "2025-02-28 12:00:00") -> DataFrame:
    """Land the raw reports monthly, expire rows older than a year by date, return the rest."""
    path = _landed_raw(spark, tables_dir, "raw-retention")
    rewrite_partitions(spark, path, raw_expiry_keep(as_of), "produced_at", RAW_PARTITIONS,
                       columns=RAW_COLUMNS)
    return read_raw_table(spark, path)


def staged_retention(spark: SparkSession, tables_dir: str, as_of: str = "2025-02-28 12:00:00") -> DataFrame:
    """Build the staging table, expire staged rows older than a year by timestamp, return the rest."""
    path = new_work_dir(spark, "staged-retention") + "/stg_position_reports"
    build_staging(spark, read_raw(spark, tables_dir), path)
    rewrite_partitions(spark, path, staged_expiry_keep(as_of), "produced_at", STAGED_PARTITIONS)
    return read_staging(spark, path)


def time_range_scan(spark: SparkSession, tables_dir: str, since: str = "2024-02-28 06:00:00") -> DataFrame:
    """Raw rows produced at or after ``since`` (the predicate reaches the Parquet scan)."""
    return read_raw(spark, tables_dir).where(F.col("produced_at") >= to_ts(since))


def month_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: raw rows, distinct report keys, duplicates, vessels and time bounds.

    Three aggregation levels (key, vessel, month), each with a partial
    aggregate before its shuffle, give exact distinct counts without
    collecting any group: a hot vessel contributes one partial row per task.
    """
    raw = read_raw(spark, tables_dir).withColumn("month", month_key("produced_at"))
    per_key = (raw.groupBy("month", "user_id", "produced_at")
               .agg(F.count(F.lit(1)).alias("n"), F.max("consumed_at").alias("max_consumed_at")))
    per_vessel = (per_key.groupBy("month", "user_id")
                  .agg(F.sum("n").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_keys"),
                       F.min("produced_at").alias("min_produced_at"),
                       F.max("produced_at").alias("max_produced_at"),
                       F.max("max_consumed_at").alias("max_consumed_at")))
    return (per_vessel.groupBy("month")
            .agg(F.sum("raw_rows").cast("bigint").alias("raw_rows"),
                 F.sum("distinct_keys").cast("bigint").alias("distinct_keys"),
                 F.count(F.lit(1)).alias("vessels"),
                 F.min("min_produced_at").alias("min_produced_at"),
                 F.max("max_produced_at").alias("max_produced_at"),
                 F.max("max_consumed_at").alias("max_consumed_at"))
            .withColumn("duplicate_rows", F.col("raw_rows") - F.col("distinct_keys"))
            .select("month", "raw_rows", "distinct_keys", "duplicate_rows", "vessels",
                    "min_produced_at", "max_produced_at", "max_consumed_at"))


def raw_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of raw rows, uncompacted copies included."""
    return read_raw(spark, tables_dir).agg(F.count(F.lit(1)).alias("row_count"))


def preview(raw: DataFrame, n: int = 1000) -> DataFrame:
    """Up to ``n`` raw reports with seven map columns, the same rows on every run.

    A total order over all columns makes the choice repeatable; Spark plans
    ``orderBy().limit()`` as a per-task top-n merged in one final task, never
    a full sort.
    """
    picked = raw.orderBy(*[F.col(c).asc_nulls_first() for c in RAW_COLUMNS]).limit(n)
    return picked.select("user_id", "longitude", "latitude", "cog", "sog", "true_heading",
                         "navigational_status")


def raw_preview(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """Preview of the raw table (see ``preview``)."""
    return preview(read_raw(spark, tables_dir), n)


# --------------------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect), used to check the jobs.

_RAW_COLS_SQL = ", ".join(f'"{c}"' for c in RAW_COLUMNS)

MONTHLY_LAYOUT_SQL = f"""
SELECT {_RAW_COLS_SQL}, CAST(year(produced_at) * 100 + month(produced_at) AS INTEGER) AS month
FROM position_reports"""

RAW_COMPACTION_SQL = f"""
SELECT {_RAW_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, produced_at ORDER BY consumed_at DESC,
    message_id DESC, longitude DESC, latitude DESC, position_accuracy DESC, raim DESC, "timestamp" DESC,
    cog DESC, sog DESC, true_heading DESC, rate_of_turn DESC, navigational_status DESC,
    special_manoeuvre_indicator DESC) AS _rank
  FROM position_reports) WHERE _rank = 1"""

RAW_RETENTION_SQL = """
SELECT * FROM position_reports
WHERE CAST(produced_at AS DATE) + INTERVAL 12 MONTH > DATE '2025-02-28'"""

TIME_RANGE_SCAN_SQL = "SELECT * FROM position_reports WHERE produced_at >= TIMESTAMPTZ '2024-02-28 06:00:00+00'"

MONTH_PARTITION_STATS_SQL = """
SELECT CAST(year(produced_at) * 100 + month(produced_at) AS INTEGER) AS month,
       count(*) AS raw_rows, count(DISTINCT (user_id, produced_at)) AS distinct_keys,
       count(*) - count(DISTINCT (user_id, produced_at)) AS duplicate_rows,
       count(DISTINCT user_id) AS vessels, min(produced_at) AS min_produced_at,
       max(produced_at) AS max_produced_at, max(consumed_at) AS max_consumed_at
FROM position_reports GROUP BY 1"""

RAW_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM position_reports"

STAGED_RETENTION_SQL = (f"SELECT * FROM ({staged_sql()}) "
                        f"WHERE produced_at + INTERVAL 1 YEAR > TIMESTAMPTZ '2025-02-28 12:00:00+00'")
