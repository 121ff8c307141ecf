"""Last known position per vessel, and the dashboard queries over it.

Each value column takes its own latest non-NULL value, so one row may combine
several reports.  The incremental refresh aggregates only the staged rows at
or after the table's newest ``last_seen_at`` and replaces those vessels' whole
rows: ``total_messages`` then counts slice rows only and an older known value
is not carried over (a full build gives lifetime totals).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.labels import status_label, status_label_sql
from wakeline.functions.timekeys import to_ts
from wakeline.operators.latest import latest_value
from wakeline.operators.upsert import upsert_table
from wakeline.plans.staging import high_water_mark, since_mark, staged_sql, staged_values
from wakeline.schemas import LAST_POSITION_COLUMNS, LAST_POSITION_KEY, LAST_POSITION_SCHEMA
from wakeline.session import new_work_dir
from wakeline.sources.tables import read_raw, read_table, table_exists, visible_at, write_unpartitioned

VALUE_COLUMNS = ["latitude", "longitude", "sog", "cog", "navigational_status", "true_heading"]


def last_position(staged: DataFrame) -> DataFrame:
    """One row per vessel: latest known values, newest report time, report count.

    A partial hash aggregate runs before the shuffle on user_id, so even a
    vessel holding a third of the rows sends one partial row per task.
    """
    return (staged.groupBy("user_id")
            .agg(*[latest_value(c, "produced_at").alias(c) for c in VALUE_COLUMNS],
                 F.max("produced_at").alias("last_seen_at"),
                 F.count(F.lit(1)).alias("total_messages"))
            .select(*LAST_POSITION_COLUMNS))


def read_last_position(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LAST_POSITION_SCHEMA)


def build_last_position(staged: DataFrame, path: str) -> None:
    """Full build: overwrite the last-position table, rows clustered by user_id."""
    write_unpartitioned(last_position(staged), path, ["user_id"])


def refresh_last_position(spark: SparkSession, staged: DataFrame, path: str,
                          mark=None) -> None:
    """Aggregate staged rows at or after the newest last_seen_at; replace those vessels.

    ``mark`` may be passed when the caller tracks the newest last_seen_at.
    """
    if mark is None and table_exists(spark, path):
        mark = high_water_mark(read_last_position(spark, path), "last_seen_at")
    if mark is None:
        build_last_position(staged, path)
        return
    updates = last_position(since_mark(staged, mark))
    upsert_table(spark, path, updates, LAST_POSITION_KEY, LAST_POSITION_COLUMNS)


def seen_within(last: DataFrame, as_of: str | None = None, hours: int = 1,
                column: str = "last_seen_at") -> DataFrame:
    """Rows, by default vessels whose last report is at or after ``as_of`` minus ``hours`` (not hour-aligned)."""
    bound = to_ts(as_of) - F.expr(f"INTERVAL {hours} HOURS")
    return last.where(F.col(column) >= bound)


def vessel_map(last: DataFrame) -> DataFrame:
    """Every vessel's last position, course, speed, heading and status label; no time filter."""
    return last.select(F.col("user_id").alias("ship_id"), "longitude", "latitude", "cog", "sog",
                       "true_heading", status_label("navigational_status").alias("navigational_status"))


def status_counts(last: DataFrame, as_of: str | None = None) -> DataFrame:
    """Recently seen vessels per status label, largest first.

    The code is labelled before grouping, so every undefined code falls into
    one 'Not defined' row.
    """
    return (seen_within(last, as_of)
            .select(status_label("navigational_status").alias("navigational_status"))
            .groupBy("navigational_status").agg(F.count(F.lit(1)).alias("vessel_cnt"))
            .orderBy(F.desc("vessel_cnt"), F.asc("navigational_status")))


# --------------------------------------------------------------------------------------
# Jobs over a tables folder.

def last_position_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the last-position table from the staged rows of the whole raw table."""
    path = new_work_dir(spark, "last-position") + "/vessel_last_position"
    build_last_position(staged_values(read_raw(spark, tables_dir), *VALUE_COLUMNS), path)
    return read_last_position(spark, path)


def last_position_incremental_refresh(spark: SparkSession, tables_dir: str,
                                      built_at: str = "2024-03-01 00:00:00") -> DataFrame:
    """Build last positions from rows visible at ``built_at``, then refresh from the whole table."""
    raw = read_raw(spark, tables_dir)
    path = new_work_dir(spark, "last-position-incremental") + "/vessel_last_position"
    build_last_position(staged_values(visible_at(raw, built_at), *VALUE_COLUMNS), path)
    refresh_last_position(spark, staged_values(raw, *VALUE_COLUMNS), path)
    return read_last_position(spark, path)


def last_position_drift(spark: SparkSession, tables_dir: str,
                        built_at: str = "2024-03-01 00:00:00") -> DataFrame:
    """Vessels whose incrementally refreshed row differs from a full rebuild.

    A full outer join on user_id compares the nine columns NULL-safely; a
    vessel missing on one side counts as differing.
    """
    a = last_position_incremental_refresh(spark, tables_dir, built_at).alias("a")
    b = last_position(staged_values(read_raw(spark, tables_dir), *VALUE_COLUMNS)).alias("b")
    joined = a.join(b, F.col("a.user_id") == F.col("b.user_id"), "full_outer")
    missing = F.col("a.user_id").isNull() | F.col("b.user_id").isNull()
    value_diff = missing
    for c in VALUE_COLUMNS + ["last_seen_at"]:
        value_diff = value_diff | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    total_diff = ~F.col("a.total_messages").eqNullSafe(F.col("b.total_messages"))
    return (joined.where(value_diff | total_diff)
            .select(F.coalesce(F.col("a.user_id"), F.col("b.user_id")).alias("user_id"),
                    F.col("a.total_messages").alias("incremental_total"),
                    F.col("b.total_messages").alias("full_total"),
                    value_diff.alias("values_differ")))


def vessel_map_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vessel_map(last_position(staged_values(read_raw(spark, tables_dir), *VALUE_COLUMNS)))


def fleet_status_counts(spark: SparkSession, tables_dir: str,
                        as_of: str = "2024-03-04 18:00:00") -> DataFrame:
    """Recently seen vessels per status label.

    The status is never NULL, so the latest one of a vessel seen in the last
    hour was reported in that hour, and only that hour is read.
    """
    recent = seen_within(read_raw(spark, tables_dir), as_of, column="produced_at")
    return status_counts(last_position(staged_values(recent, *VALUE_COLUMNS)), as_of)


def recent_vessels(spark: SparkSession, tables_dir: str,
                   as_of: str = "2024-03-04 18:00:00") -> DataFrame:
    return seen_within(last_position(staged_values(read_raw(spark, tables_dir), *VALUE_COLUMNS)), as_of)


def latest_non_null_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel, the latest known heading, when it was reported, and whether the newest report lacks it."""
    staged = staged_values(read_raw(spark, tables_dir), "true_heading")
    known = F.when(F.col("true_heading").isNotNull(), F.col("produced_at"))
    return (staged.groupBy("user_id")
            .agg(latest_value("true_heading", "produced_at").alias("true_heading"),
                 F.max(known).alias("heading_seen_at"),
                 F.max_by(F.col("true_heading").isNull(), F.col("produced_at")).alias("latest_is_null")))


# --------------------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect), used to check the jobs.  DuckDB's arg_max skips NULL values, as the
# latest-known-value rule needs.

def last_position_sql(staged: str) -> str:
    values = ", ".join(f"arg_max({c}, produced_at) FILTER (WHERE {c} IS NOT NULL) AS {c}"
                       for c in VALUE_COLUMNS)
    return f"""
SELECT user_id, {values}, max(produced_at) AS last_seen_at, count(*) AS total_messages
FROM ({staged}) GROUP BY user_id"""


LAST_POSITION_FULL_BUILD_SQL = last_position_sql(staged_sql(columns=VALUE_COLUMNS))

_RECENT = "last_seen_at >= TIMESTAMPTZ '2024-03-04 17:00:00+00'"

RECENT_VESSELS_SQL = f"SELECT * FROM ({LAST_POSITION_FULL_BUILD_SQL}) WHERE {_RECENT}"

VESSEL_MAP_SQL = f"""
SELECT user_id AS ship_id, longitude, latitude, cog, sog, true_heading,
       {status_label_sql('navigational_status')} AS navigational_status
FROM ({LAST_POSITION_FULL_BUILD_SQL})"""

FLEET_STATUS_COUNTS_SQL = f"""
SELECT navigational_status, count(*) AS vessel_cnt FROM (
  SELECT {status_label_sql('navigational_status')} AS navigational_status
  FROM ({LAST_POSITION_FULL_BUILD_SQL}) WHERE {_RECENT})
GROUP BY navigational_status ORDER BY vessel_cnt DESC, navigational_status"""

_BUILT = "consumed_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'"

LAST_POSITION_INCREMENTAL_SQL = f"""
WITH target AS ({last_position_sql(staged_sql(_BUILT, columns=VALUE_COLUMNS))}),
     slice AS ({last_position_sql(
        "SELECT * FROM (" + staged_sql(columns=VALUE_COLUMNS) + ") WHERE produced_at >= (SELECT max(last_seen_at) FROM ("
        + last_position_sql(staged_sql(_BUILT, columns=VALUE_COLUMNS)) + "))")})
SELECT * FROM target t WHERE NOT EXISTS (SELECT 1 FROM slice s WHERE s.user_id = t.user_id)
UNION ALL SELECT * FROM slice"""

LATEST_NON_NULL_VALUE_SQL = f"""
SELECT user_id,
       arg_max(true_heading, produced_at) FILTER (WHERE true_heading IS NOT NULL) AS true_heading,
       max(produced_at) FILTER (WHERE true_heading IS NOT NULL) AS heading_seen_at,
       arg_max(true_heading IS NULL, produced_at) AS latest_is_null
FROM ({staged_sql(columns=['true_heading'])}) GROUP BY user_id"""

LAST_POSITION_DRIFT_SQL = f"""
WITH a AS ({LAST_POSITION_INCREMENTAL_SQL}), b AS ({LAST_POSITION_FULL_BUILD_SQL}),
j AS (
  SELECT coalesce(a.user_id, b.user_id) AS user_id, a.total_messages AS incremental_total,
         b.total_messages AS full_total,
         (a.user_id IS NULL OR b.user_id IS NULL
          OR a.latitude IS DISTINCT FROM b.latitude OR a.longitude IS DISTINCT FROM b.longitude
          OR a.sog IS DISTINCT FROM b.sog OR a.cog IS DISTINCT FROM b.cog
          OR a.navigational_status IS DISTINCT FROM b.navigational_status
          OR a.true_heading IS DISTINCT FROM b.true_heading
          OR a.last_seen_at IS DISTINCT FROM b.last_seen_at) AS values_differ
  FROM a FULL OUTER JOIN b ON a.user_id = b.user_id)
SELECT * FROM j WHERE values_differ OR incremental_total IS DISTINCT FROM full_total"""
