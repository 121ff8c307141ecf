"""Repair of the derived tables after missed or partial refreshes.

An incremental refresh reads only reports newer than its mark, so reports that
arrive later than that never reach staging, and hours that no refresh covered in
time stay missing or incomplete.  A repair compares the tables with what they
should hold and rewrites only what differs:

* staging       -- report keys that are missing, or that have a newer version;
* activity      -- vessel-hours whose row is missing or has other values;
* last position -- vessels whose row is missing or has other values.

Each table is repaired before the next one is compared with it, and every step
replaces rows by key, so a repair that breaks off can simply run again.  A second
repair finds nothing to do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.upsert import upsert_table
from wakeline.plans.activity import (
    ACTIVITY_INCREMENTAL_SQL, ACTIVITY_PARTITIONS, activity_sql, build_activity, hourly_activity, refresh_activity,
)
from wakeline.plans.last_position import build_last_position, last_position, read_last_position, refresh_last_position
from wakeline.plans.refresh import Warehouse
from wakeline.plans.staging import (
    STAGED_PARTITIONS, build_staging, read_staging, refresh_staging, since_mark, stage_reports, staged_sql,
)
from wakeline.schemas import (
    ACTIVITY_COLUMNS, ACTIVITY_KEY, ACTIVITY_SCHEMA, LAST_POSITION_COLUMNS, LAST_POSITION_KEY, REPORT_KEY, STAGED_COLUMNS,
)
from wakeline.session import checkpoint_root, new_work_dir
from wakeline.sources.tables import read_raw, read_table, visible_at

# Mean speeds are sums in any order, so equal ones may differ in their last digits.
SPEED_TOLERANCE = 1e-9


def missed_reports(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Keys of raw reports that ``staged`` lacks or holds in an older version.

    Only the keys and ``consumed_at`` are read from both sides.  Versions with one
    ``consumed_at`` arrive together, so they are never staged apart.
    """
    newest = raw.groupBy(*REPORT_KEY).agg(F.max("consumed_at").alias("newest"))
    held = staged.select(*REPORT_KEY, F.col("consumed_at").alias("held"))
    return (newest.join(held, REPORT_KEY, "left")
            .where(F.col("held").isNull() | (F.col("held") < F.col("newest"))).select(*REPORT_KEY))


def _differs(column: str) -> Column:
    """Whether a stored value is not the right one."""
    right, stored = F.col(f"right.{column}"), F.col(f"stored.{column}")
    if column == "avg_speed":
        return F.coalesce(F.abs(right - stored) > SPEED_TOLERANCE * (1 + F.abs(right)), right.isNull() != stored.isNull())
    return ~right.eqNullSafe(stored)


def wrong_rows(right: DataFrame, stored: DataFrame, keys: list[str], old: dict[str, str]) -> DataFrame:
    """Rows of ``right`` that ``stored`` lacks or holds with other values, plus stored values under the names ``old`` gives."""
    same_key = [F.col(f"right.{k}") == F.col(f"stored.{k}") for k in keys]
    wrong = F.col(f"stored.{keys[0]}").isNull()
    for column in right.columns:
        if column not in keys:
            wrong = wrong | _differs(column)
    return (right.alias("right").join(stored.alias("stored"), same_key, "left").where(wrong)
            .select("right.*", *[F.col(f"stored.{column}").alias(name) for column, name in old.items()]))


def repair_tables(spark: SparkSession, raw: DataFrame, wh: Warehouse, as_of: str,
                  since: str | dt.datetime | None = None) -> DataFrame:
    """Bring staging, activity and last positions to what full builds at ``as_of`` would give.

    ``since`` limits staging and activity to reports produced, and hours begun, from
    then on, for repairs of recent days; it should be the start of an hour.  Last
    positions always follow the whole staging table.  Partitions without a wrong
    row keep their files.

    Returns the vessel-hours whose activity row was missing or had another count
    or completeness: user_id, hour, messages_before (NULL if the row was missing)
    and messages_after.  Rows whose reports have expired from staging stay.
    """
    checkpoint_root(spark)
    if since is not None:
        since = since if isinstance(since, dt.datetime) else dt.datetime.strptime(since, "%Y-%m-%d %H:%M:%S")
        raw = since_mark(raw, since)
    missed = missed_reports(raw, read_staging(spark, wh.staging, since=since)).checkpoint()
    upsert_table(spark, wh.staging, stage_reports(raw.join(missed, REPORT_KEY, "left_semi")), REPORT_KEY,
                 STAGED_COLUMNS, "produced_at", STAGED_PARTITIONS, ["user_id"])

    stored = read_table(spark, wh.activity, ACTIVITY_SCHEMA, since=since, time_col="hour", partition_cols=ACTIVITY_PARTITIONS)
    hours = wrong_rows(hourly_activity(read_staging(spark, wh.staging, since=since), as_of), stored, ACTIVITY_KEY,
                       {"messages_count": "messages_before", "is_complete": "complete_before"}).checkpoint()
    upsert_table(spark, wh.activity, hours, ACTIVITY_KEY, ACTIVITY_COLUMNS, "hour", ACTIVITY_PARTITIONS, ["user_id"])

    vessels = wrong_rows(last_position(read_staging(spark, wh.staging)), read_last_position(spark, wh.last_position),
                         LAST_POSITION_KEY, {}).checkpoint()
    if not vessels.isEmpty():
        upsert_table(spark, wh.last_position, vessels, LAST_POSITION_KEY, LAST_POSITION_COLUMNS)
    recounted = ~F.col("messages_before").eqNullSafe(F.col("messages_count")) | ~F.col("complete_before").eqNullSafe(F.col("is_complete"))
    return hours.where(recounted).select("user_id", "hour", "messages_before", F.col("messages_count").alias("messages_after"))


# --------------------------------------------------------------------------------------
# Jobs over a tables folder.

def refreshed_tables(spark: SparkSession, raw: DataFrame, root: str, built_at: str, as_of: str) -> Warehouse:
    """The three tables as built at ``built_at`` and next refreshed at ``as_of``, with no refresh in between."""
    wh = Warehouse(root)
    build_staging(spark, visible_at(raw, built_at), wh.staging)
    build_activity(read_staging(spark, wh.staging), wh.activity, built_at)
    build_last_position(read_staging(spark, wh.staging), wh.last_position)
    refresh_staging(spark, raw, wh.staging)
    refresh_activity(spark, stage_reports(raw), wh.activity, as_of)
    refresh_last_position(spark, stage_reports(raw), wh.last_position)
    return wh


def late_report_repair(spark: SparkSession, tables_dir: str, built_at: str = "2024-03-01 00:00:00",
                       as_of: str = "2024-03-05 00:10:00") -> DataFrame:
    """Repair tables that missed all refreshes from ``built_at`` to ``as_of``; the corrected vessel-hours."""
    raw = read_raw(spark, tables_dir)
    wh = refreshed_tables(spark, raw, new_work_dir(spark, "repair"), built_at, as_of)
    return repair_tables(spark, raw, wh, as_of)


# The corrected vessel-hours as SQL (DuckDB dialect), used to check the job.
LATE_REPORT_REPAIR_SQL = f"""
WITH stored AS ({ACTIVITY_INCREMENTAL_SQL}),
     repaired AS ({activity_sql(staged_sql(), "2024-03-05 00:00:00")})
SELECT r.user_id, r.hour, s.messages_count AS messages_before, r.messages_count AS messages_after
FROM repaired r LEFT JOIN stored s ON r.user_id = s.user_id AND r.hour = s.hour
WHERE s.messages_count IS DISTINCT FROM r.messages_count OR s.is_complete IS DISTINCT FROM r.is_complete"""
