"""Staging: one row per report key, latest delivered version, sentinels as NULL, lag added.

``stage_reports`` is the pure DataFrame transformation; ``build_staging`` and
``refresh_staging`` persist it as a table partitioned by month and UTC day of
``produced_at``, rows clustered by vessel.  The incremental refresh reads only
raw rows at or after the newest staged report time (a global, inclusive high
water mark).  Of the stored rows only those at the mark itself can change, so new
reports are appended, and a day is rewritten only if such a row has a newer
version.  Raw rows older than the mark that arrive later never reach staging; a
repair or a full build recovers them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.sentinels import SENTINELS, null_to_sentinel, sentinel_to_null
from wakeline.functions.timekeys import lag_ms, to_ts, utc_datetime
from wakeline.operators.dedup import dedup_latest
from wakeline.operators.upsert import anti_join, upsert_table
from wakeline.schemas import RAW_COLUMNS, REPORT_KEY, STAGED_COLUMNS, STAGED_SCHEMA
from wakeline.session import new_work_dir
from wakeline.sources.tables import (
    partition_dirs, partition_values, read_partitions, read_raw, read_table, table_exists, visible_at,
    write_partitioned,
)

# Derived tables are partitioned by month, then by UTC day: an incremental
# refresh rewrites the day(s) it touches, not the whole month.
STAGED_PARTITIONS = ("month", "day")

# Tie-break order among versions with the same consumed_at: the payload columns.
TIE_BREAK = [c for c in RAW_COLUMNS if c not in ("user_id", "produced_at", "consumed_at")]


def staged_version() -> list[Column]:
    """The order of versions on staged columns: the same row wins as before staging."""
    names = ["utc_second" if c == "timestamp" else c for c in TIE_BREAK]
    return [F.col("consumed_at"), *[null_to_sentinel(c) if c in SENTINELS else F.col(c) for c in names]]


def latest_versions(raw: DataFrame, columns: Sequence[str] = TIE_BREAK) -> DataFrame:
    """Per (user_id, produced_at), the raw row with the greatest consumed_at; ties on the payload ``columns``."""
    payload = [c for c in TIE_BREAK if c in columns]
    return dedup_latest(raw.select(*REPORT_KEY, "consumed_at", *payload), REPORT_KEY, ["consumed_at"], payload)


def staged_projection(latest: DataFrame) -> DataFrame:
    """Rename, order columns, add the lag and turn sentinels into NULL (no coordinate filter)."""
    return latest.select(
        "produced_at", "consumed_at",
        lag_ms("produced_at", "consumed_at").alias("pipeline_lag_ms"),
        "user_id", "longitude", "latitude", "position_accuracy", "raim",
        F.col("timestamp").alias("utc_second"),
        "message_id", "navigational_status", "special_manoeuvre_indicator",
        sentinel_to_null("cog").alias("cog"),
        sentinel_to_null("sog").alias("sog"),
        sentinel_to_null("true_heading").alias("true_heading"),
        sentinel_to_null("rate_of_turn").alias("rate_of_turn"),
    )


def stage_reports(raw: DataFrame) -> DataFrame:
    """Staged rows of a raw frame: dedup, then the staging projection."""
    return staged_projection(latest_versions(raw))


def staged_values(raw: DataFrame, *columns: str) -> DataFrame:
    """The key and some payload ``columns`` of the staged rows, for summaries that need no others.

    Only these columns and ``consumed_at`` are read.  Of versions that tie on
    ``consumed_at`` the greatest by these columns is kept, so another summary may
    keep another of them.
    """
    values = [sentinel_to_null(c).alias(c) if c in SENTINELS else F.col(c) for c in columns]
    return latest_versions(raw, columns).select(*REPORT_KEY, *values)


def staged_lags(raw: DataFrame) -> DataFrame:
    """(user_id, produced_at, pipeline_lag_ms) of the staged rows, without staging them whole.

    The kept version of a key is the one with the greatest consumed_at, so its
    lag needs only max(consumed_at) per key: a partial hash aggregate over three
    columns instead of sorting every payload column for the tie-break.
    """
    latest = raw.groupBy(*REPORT_KEY).agg(F.max("consumed_at").alias("consumed_at"))
    return latest.select("user_id", "produced_at",
                         lag_ms("produced_at", "consumed_at").alias("pipeline_lag_ms"))


def high_water_mark(df: DataFrame, column: str = "produced_at") -> dt.datetime | None:
    """The greatest value of ``column`` in UTC as a driver-side scalar (None for an empty frame).

    Collected as one value so later filters see a literal: Parquet row groups
    and month partitions before it are skipped.
    """
    return utc_datetime(df.agg(F.unix_micros(F.max(column)).alias("m")).collect()[0]["m"])


def since_mark(df: DataFrame, mark: dt.datetime | None, column: str = "produced_at") -> DataFrame:
    """Rows at or after the mark; no mark (empty or missing target) means no filter.

    On a frame read from a month-partitioned table the month key is bounded
    too, so months before the mark are pruned from the listing.
    """
    if mark is None:
        return df
    if "month" in df.columns and column == "produced_at":
        df = df.where(F.col("month") >= F.lit(mark.year * 100 + mark.month))
    return df.where(F.col(column) >= to_ts(mark))


def staging_mark(spark: SparkSession, path: str) -> dt.datetime | None:
    """Newest produced_at of the staging table, read from its newest day partition only."""
    dirs = partition_dirs(spark, path, STAGED_PARTITIONS)
    if not dirs:
        return None
    newest = max(dirs, key=lambda d: (int(d[1][0]), d[1][1]))[0]
    return high_water_mark(read_partitions(spark, path, [newest], STAGED_SCHEMA))


def read_staging(spark: SparkSession, path: str, since=None) -> DataFrame:
    """The staging table, from ``since`` on if given (older day partitions are not listed)."""
    return read_table(spark, path, STAGED_SCHEMA, since=since, partition_cols=STAGED_PARTITIONS)


def build_staging(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Full build: overwrite the staging table from the whole raw frame."""
    write_partitioned(stage_reports(raw), path, "produced_at", STAGED_PARTITIONS,
                      ["user_id"], dynamic=False)


def refresh_staging(spark: SparkSession, raw: DataFrame, path: str,
                    mark: dt.datetime | None = None) -> dt.datetime | None:
    """Incremental refresh of the staging table at ``path``; returns the new mark.

    The slice is every raw row with produced_at >= the newest staged time,
    staged on its own; its rows replace stored rows with the same key.  A
    missing or empty table means a full build.  ``mark`` may be passed when
    the caller already knows it (a schedule tracks it between runs).
    """
    new_mark, slice_ = refresh_staging_slice(spark, raw, path, mark)
    if slice_ is not None:
        slice_.unpersist()
    return new_mark


def refresh_staging_slice(spark: SparkSession, raw: DataFrame, path: str,
                          mark: dt.datetime | None = None):
    """Like ``refresh_staging`` but also returns the staged slice, still persisted.

    After the refresh the slice holds exactly the staged rows at or after the
    previous mark, which is what a last-position refresh at that mark reads;
    the caller unpersists it.  The slice is None after a full build.
    """
    if mark is None and table_exists(spark, path):
        mark = staging_mark(spark, path)
    if mark is None:
        build_staging(spark, raw, path)
        return staging_mark(spark, path), None
    # It must not read the table: Spark drops what it keeps of a table's readers when the table is written.
    slice_ = stage_reports(since_mark(raw, mark)).persist()
    try:
        return _replace_slice(spark, path, mark, slice_), slice_
    except Exception:
        slice_.unpersist()
        raise


def _replace_slice(spark: SparkSession, path: str, mark: dt.datetime, slice_: DataFrame) -> dt.datetime:
    """Upsert a staged slice, all of it at or after the table's newest time ``mark``; returns the newest time after it."""
    # Only rows at the mark itself can be stored already: at most one per vessel.
    stored = (read_staging(spark, path, since=mark).where(F.col("produced_at") == to_ts(mark))
              .select(*REPORT_KEY, F.struct("consumed_at").alias("held")))
    compared = slice_.join(F.broadcast(stored), REPORT_KEY, "left")
    new = F.col("held").isNull()
    changed = F.col("held.consumed_at") != F.col("consumed_at")
    found = compared.agg(F.unix_micros(F.max(F.when(new, F.col("produced_at")))).alias("newest"), F.max(changed).alias("changed")).first()
    if found["changed"]:
        upsert_table(spark, path, compared.where(changed), REPORT_KEY, STAGED_COLUMNS, "produced_at", STAGED_PARTITIONS, ["user_id"],
                     touched=[partition_values(STAGED_PARTITIONS, mark)])
    if found["newest"] is None:
        return mark
    write_partitioned(compared.where(new).select(*STAGED_COLUMNS), path, "produced_at", STAGED_PARTITIONS, ["user_id"], mode="append")
    return max(mark, utc_datetime(found["newest"]))


# --------------------------------------------------------------------------------------
# Jobs over a tables folder (``<dir>/position_reports.parquet``).

def staging_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the staging table from the whole raw table and return it."""
    path = new_work_dir(spark, "staging") + "/stg_position_reports"
    build_staging(spark, read_raw(spark, tables_dir), path)
    return read_staging(spark, path)


def staged_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of the whole raw table, as a plan (nothing is written)."""
    return stage_reports(read_raw(spark, tables_dir))


def staging_incremental_refresh(spark: SparkSession, tables_dir: str,
                                built_at: str = "2024-03-01 00:00:00") -> DataFrame:
    """Stage the raw table as it stood at ``built_at``, then refresh it from the whole table."""
    raw = read_raw(spark, tables_dir)
    path = new_work_dir(spark, "staging-incremental") + "/stg_position_reports"
    build_staging(spark, visible_at(raw, built_at), path)
    refresh_staging(spark, raw, path)
    return read_staging(spark, path)


def staging_slice(spark: SparkSession, tables_dir: str,
                  built_at: str = "2024-03-01 00:00:00") -> DataFrame:
    """Raw rows an incremental staging run reads after a build at ``built_at``.

    The mark is the newest produced_at among rows visible at ``built_at``
    (what a staging table built then holds); every raw row at or after it is
    read, whatever its consumed_at.
    """
    raw = read_raw(spark, tables_dir)
    mark = high_water_mark(visible_at(raw, built_at))
    return since_mark(raw, mark)


def high_water_mark_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the newest produced_at of the raw table (NULL when empty)."""
    return read_raw(spark, tables_dir).agg(F.max("produced_at").alias("high_water_mark"))


def late_rows_missed_by_mark(spark: SparkSession, tables_dir: str,
                             built_at: str = "2024-03-01 00:00:00") -> DataFrame:
    """Raw rows arriving after ``built_at`` but produced before the mark then: never staged."""
    raw = read_raw(spark, tables_dir)
    mark = high_water_mark(visible_at(raw, built_at))
    late = raw.where(F.col("consumed_at") >= to_ts(built_at))
    if mark is None:
        late = late.limit(0)
    else:
        late = late.where(F.col("produced_at") < to_ts(mark))
    return late.select("user_id", "produced_at", "consumed_at",
                       lag_ms("produced_at", "consumed_at").alias("lateness_ms"))


def null_sentinels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with the four sentinels turned into NULL."""
    raw = read_raw(spark, tables_dir)
    return raw.select([sentinel_to_null(c).alias(c) if c in ("cog", "sog", "true_heading", "rate_of_turn")
                       else F.col(c) for c in RAW_COLUMNS])


def report_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw report's producer-to-ingest delay in milliseconds."""
    raw = read_raw(spark, tables_dir)
    return raw.select("user_id", "produced_at", "consumed_at",
                      lag_ms("produced_at", "consumed_at").alias("pipeline_lag_ms"))


def _split_staged(spark: SparkSession, tables_dir: str, split_at: str):
    raw = read_raw(spark, tables_dir)
    cut = to_ts(split_at)
    target = stage_reports(raw.where(F.col("consumed_at") < cut))
    updates = stage_reports(raw.where(F.col("consumed_at") >= cut))
    return target, updates


def keyed_anti_join(spark: SparkSession, tables_dir: str,
                    split_at: str = "2024-03-01 00:00:00") -> DataFrame:
    """Rows staged before ``split_at`` whose key is not re-staged from later arrivals."""
    target, updates = _split_staged(spark, tables_dir, split_at)
    return anti_join(target, updates, REPORT_KEY)


def upsert_by_key(spark: SparkSession, tables_dir: str,
                  split_at: str = "2024-03-01 00:00:00") -> DataFrame:
    """Stage arrivals before ``split_at`` into a table, then upsert the later arrivals by key.

    Only the day partitions holding update rows are rewritten.
    """
    target, updates = _split_staged(spark, tables_dir, split_at)
    path = new_work_dir(spark, "upsert") + "/stg_position_reports"
    write_partitioned(target, path, "produced_at", STAGED_PARTITIONS, ["user_id"], dynamic=False)
    upsert_table(spark, path, updates, REPORT_KEY, STAGED_COLUMNS, "produced_at",
                 STAGED_PARTITIONS, ["user_id"])
    return read_staging(spark, path)


# --------------------------------------------------------------------------------------
# The staging results as SQL (DuckDB dialect), used to check the jobs; tables are views by name.

def staged_sql(where: str = "TRUE", source: str = "position_reports", columns: Sequence[str] = TIE_BREAK) -> str:
    """SQL text of the staged rows of ``source`` rows matching ``where``, tied versions ordered by ``columns``."""
    order = ", ".join(["consumed_at DESC", *[f'"{c}" DESC' for c in TIE_BREAK if c in columns]])
    return f"""
SELECT produced_at, consumed_at,
       epoch_us(consumed_at) // 1000 - epoch_us(produced_at) // 1000 AS pipeline_lag_ms,
       user_id, longitude, latitude, position_accuracy, raim,
       "timestamp" AS utc_second, message_id, navigational_status, special_manoeuvre_indicator,
       nullif(cog, CAST(360 AS FLOAT)) AS cog,
       nullif(sog, CAST(102.3 AS FLOAT)) AS sog,
       nullif(true_heading, 511) AS true_heading,
       nullif(rate_of_turn, CAST(-128 AS SMALLINT)) AS rate_of_turn
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, produced_at
                               ORDER BY {order}) AS _rank
  FROM {source} WHERE {where}
) WHERE _rank = 1"""


STAGED_REPORTS_SQL = staged_sql()

_SPLIT = "TIMESTAMPTZ '2024-03-01 00:00:00+00'"

STAGING_INCREMENTAL_SQL = f"""
WITH target AS ({staged_sql(f"consumed_at < {_SPLIT}")}),
     slice AS ({staged_sql("produced_at >= (SELECT max(produced_at) FROM position_reports WHERE consumed_at < " + _SPLIT + ")")})
SELECT * FROM target t WHERE NOT EXISTS (
  SELECT 1 FROM slice s WHERE s.user_id = t.user_id AND s.produced_at = t.produced_at)
UNION ALL SELECT * FROM slice"""

STAGING_SLICE_SQL = f"""
SELECT * FROM position_reports
WHERE produced_at >= (SELECT max(produced_at) FROM position_reports WHERE consumed_at < {_SPLIT})"""

HIGH_WATER_MARK_SQL = "SELECT max(produced_at) AS high_water_mark FROM position_reports"

LATE_ROWS_MISSED_BY_MARK_SQL = f"""
SELECT user_id, produced_at, consumed_at, epoch_us(consumed_at) // 1000 - epoch_us(produced_at) // 1000 AS lateness_ms
FROM position_reports
WHERE consumed_at >= {_SPLIT}
  AND produced_at < (SELECT max(produced_at) FROM position_reports WHERE consumed_at < {_SPLIT})"""

NULL_SENTINELS_SQL = """
SELECT produced_at, consumed_at, message_id, user_id, longitude, latitude, position_accuracy, raim,
       "timestamp", nullif(cog, CAST(360 AS FLOAT)) AS cog, nullif(sog, CAST(102.3 AS FLOAT)) AS sog,
       nullif(true_heading, 511) AS true_heading, nullif(rate_of_turn, CAST(-128 AS SMALLINT)) AS rate_of_turn,
       navigational_status, special_manoeuvre_indicator
FROM position_reports"""

REPORT_LAG_SQL = """
SELECT user_id, produced_at, consumed_at, epoch_us(consumed_at) // 1000 - epoch_us(produced_at) // 1000 AS pipeline_lag_ms
FROM position_reports"""

KEYED_ANTI_JOIN_SQL = f"""
WITH target AS ({staged_sql(f"consumed_at < {_SPLIT}")}),
     updates AS ({staged_sql(f"consumed_at >= {_SPLIT}")})
SELECT * FROM target t WHERE NOT EXISTS (
  SELECT 1 FROM updates u WHERE u.user_id = t.user_id AND u.produced_at = t.produced_at)"""

UPSERT_BY_KEY_SQL = f"""
WITH target AS ({staged_sql(f"consumed_at < {_SPLIT}")}),
     updates AS ({staged_sql(f"consumed_at >= {_SPLIT}")})
SELECT * FROM target t WHERE NOT EXISTS (
  SELECT 1 FROM updates u WHERE u.user_id = t.user_id AND u.produced_at = t.produced_at)
UNION ALL SELECT * FROM updates"""
