"""One stream from captured feed envelopes to every table behind the vessel map.

Each micro-batch passes through all tables in turn: rejects, raw, staging, last
positions, hourly activity.  A batch that breaks off between two of them runs again
from its start and gives the same tables:

* rejects are one folder per batch, which a repeated batch overwrites;
* raw reports may be appended twice; staging keeps one version per report;
* staged hours are summarised anew from staging, whatever they held before;
* last positions name the last batch they include, so a repeated one is left out
  (a new checkpoint folder starts a new series of batches).

A batch reads only the days that its reports touch, except for a vessel whose last
known value was withdrawn by a newer version of its report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.geo import within_boxes
from wakeline.functions.timekeys import hour_start, to_ts
from wakeline.operators.latest import latest_value
from wakeline.operators.upsert import anti_join, touched_partitions, upsert_table
from wakeline.plans.activity import ACTIVITY_PARTITIONS, hourly_activity
from wakeline.plans.last_position import VALUE_COLUMNS
from wakeline.plans.maintenance import append_raw
from wakeline.plans.staging import STAGED_PARTITIONS, read_staging, staging_mark
from wakeline.schemas import (
    ACTIVITY_COLUMNS, ACTIVITY_KEY, ACTIVITY_SCHEMA, LAST_POSITION_KEY, LAST_POSITION_SCHEMA,
    RAW_COLUMNS, REPORT_KEY, STAGED_SCHEMA,
)
from wakeline.session import checkpoint_root
from wakeline.sources.feed import classify_envelopes, split_envelopes
from wakeline.sources.tables import partition_dirs, partition_value_text, read_current, read_partitions, table_exists, with_partition_keys
from wakeline.streaming.batches import AfterBatch, each_batch, start
from wakeline.streaming.summaries import merge_staged_batch

# The last-position table of a live stream also holds when each value was reported and the last batch it includes.
VALUE_TIMES = [f"{c}_at" for c in VALUE_COLUMNS]
LIVE_POSITION_SCHEMA = T.StructType(
    LAST_POSITION_SCHEMA.fields + [T.StructField(c, T.TimestampType()) for c in VALUE_TIMES] + [T.StructField("batch", T.StringType())])


@dataclass(frozen=True)
class LiveTables:
    """Paths of the tables that one stream keeps."""
    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/position_reports"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def staging(self) -> str:
        return f"{self.root}/stg_position_reports"

    @property
    def activity(self) -> str:
        return f"{self.root}/vessel_activity"

    @property
    def last_position(self) -> str:
        return f"{self.root}/vessel_last_position"


def stamped_reports(reports: DataFrame, clock: dt.datetime) -> DataFrame:
    """Raw rows of captured reports: produced when captured, consumed at ``clock``.

    Of reports with one vessel and time, a later capture is stamped some microseconds
    later, so that it is the version that staging keeps.
    """
    order = Window.partitionBy("user_id", "captured_at").orderBy("capture_id")
    consumed_at = F.timestamp_micros(F.unix_micros(to_ts(clock)) + F.row_number().over(order) - 1)
    return reports.withColumn("produced_at", F.col("captured_at")).withColumn("consumed_at", consumed_at).select(*RAW_COLUMNS)


def _days(spark: SparkSession, path: str, days: set[tuple], schema: T.StructType, columns: list[str]) -> DataFrame:
    """Rows of a table in the given (month, day) partitions."""
    wanted = {tuple(partition_value_text(c, v) for c, v in zip(STAGED_PARTITIONS, day)) for day in days}
    found = read_partitions(spark, path, [p for p, values in partition_dirs(spark, path, STAGED_PARTITIONS) if values in wanted], schema)
    return spark.createDataFrame([], schema).select(*columns) if found is None else found.select(*columns)


def known_values(staged: DataFrame) -> DataFrame:
    """Per vessel the latest known value of each column with its time, the newest report time and the report count."""
    values = [latest_value(c, "produced_at").alias(c) for c in VALUE_COLUMNS]
    times = [F.max(F.when(F.col(c).isNotNull(), F.col("produced_at"))).alias(f"{c}_at") for c in VALUE_COLUMNS]
    return staged.groupBy("user_id").agg(
        *values, *times, F.max("produced_at").alias("last_seen_at"), F.count(F.lit(1)).alias("total_messages"))


def merged_positions(fresh: DataFrame, stored: DataFrame, counted: DataFrame, hours: DataFrame) -> DataFrame:
    """Last positions after some vessel-hours were summarised anew, and whether a vessel ``lost`` a value.

    ``fresh`` has the known values of those hours, ``stored`` the table so far,
    ``counted`` the reports of those hours that it includes, and ``hours`` the hours
    per vessel.  A stored value from one of the hours is dropped, as ``fresh`` has it
    if it still holds.  If ``fresh`` has none, an older one must be looked up: lost.
    """
    joined = (fresh.alias("new").join(hours, "user_id").join(stored.alias("old"), "user_id", "left")
              .join(counted, "user_id", "left"))
    columns, lost = [], []
    for c in VALUE_COLUMNS:
        new_at, old_at = F.col(f"new.{c}_at"), F.col(f"old.{c}_at")
        withdrawn = F.array_contains("hours", hour_start(old_at))
        keep: Column = F.coalesce(~withdrawn & (new_at.isNull() | (old_at > new_at)), F.lit(False))
        columns += [F.when(keep, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c),
                    F.when(keep, old_at).otherwise(new_at).alias(f"{c}_at")]
        lost.append(F.coalesce(withdrawn & new_at.isNull(), F.lit(False)))
    total = F.col("new.total_messages") + F.coalesce("old.total_messages", F.lit(0)) - F.coalesce("counted", F.lit(0))
    return joined.select("user_id", *columns, F.greatest("new.last_seen_at", "old.last_seen_at").alias("last_seen_at"),
                         total.alias("total_messages"), reduce(Column.__or__, lost).alias("lost"))


def live_batch(envelopes: DataFrame, stream: str, batch_id: int, area: Iterable, tables: LiveTables) -> None:
    """Take one micro-batch of captured envelopes through all tables; ``stream`` and ``batch_id`` name the batch."""
    spark = envelopes.sparkSession
    checkpoint_root(spark)
    classified = classify_envelopes(envelopes).persist()
    try:
        reports, rejects = split_envelopes(classified)
        rejects.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{tables.rejects}/batch_id={batch_id}")
        arrived = stamped_reports(within_boxes(reports, area), dt.datetime.now(dt.timezone.utc)).checkpoint()
    finally:
        classified.unpersist()
    append_raw(arrived, tables.raw)
    update_tables(arrived, f"{stream}/{batch_id}", tables)


def update_tables(arrived: DataFrame, batch: str, tables: LiveTables) -> None:
    """Take the raw reports of one batch through staging, last positions and activity.

    Reports may come in any order, repeated, and in an older version than one that
    is staged already.  ``batch`` names the batch when it is repeated, and ``arrived``
    must give the same rows each time it is read.
    """
    spark = arrived.sparkSession
    days = set(touched_partitions(with_partition_keys(arrived, "produced_at", STAGED_PARTITIONS), STAGED_PARTITIONS))
    if not days:
        return
    merge_staged_batch(spark, arrived, tables.staging)

    # The vessel-hours that the batch touches, as staging has them now.
    hours = arrived.select("user_id", hour_start("produced_at").alias("hour")).distinct()
    staged = (_days(spark, tables.staging, days, STAGED_SCHEMA, [*REPORT_KEY, *VALUE_COLUMNS])
              .withColumn("hour", hour_start("produced_at")).join(hours, ["user_id", "hour"], "left_semi").drop("hour").persist())
    try:
        summarised = _days(spark, tables.activity, days, ACTIVITY_SCHEMA, ACTIVITY_COLUMNS)
        _update_positions(spark, staged, hours, summarised, batch, tables)
        _update_activity(spark, staged, summarised, staging_mark(spark, tables.staging), tables)
    finally:
        staged.unpersist()


def _update_positions(spark: SparkSession, staged: DataFrame, hours: DataFrame, summarised: DataFrame, batch: str,
                      tables: LiveTables) -> None:
    """Merge the batch into the last positions, unless they include it already."""
    exists = table_exists(spark, tables.last_position)
    stored = read_current(spark, tables.last_position, LIVE_POSITION_SCHEMA) if exists else spark.createDataFrame([], LIVE_POSITION_SCHEMA)
    if not stored.where(F.col("batch") == batch).isEmpty():
        return
    # Activity is written after this table, so it still has the counts that this table includes.
    counted = summarised.join(hours, ACTIVITY_KEY, "left_semi").groupBy("user_id").agg(F.sum("messages_count").alias("counted"))
    per_vessel = hours.groupBy("user_id").agg(F.collect_set("hour").alias("hours"))
    merged = merged_positions(known_values(staged), stored, counted, per_vessel).checkpoint()
    lost = merged.where("lost").select("user_id")
    updates = merged.where("NOT lost").drop("lost")
    if not lost.isEmpty():
        updates = updates.unionByName(known_values(read_staging(spark, tables.staging).join(lost, "user_id", "left_semi")))
    upsert_table(spark, tables.last_position, updates.withColumn("batch", F.lit(batch)), LAST_POSITION_KEY,
                 LIVE_POSITION_SCHEMA.fieldNames())


def _update_activity(spark: SparkSession, staged: DataFrame, summarised: DataFrame, newest: dt.datetime, tables: LiveTables) -> None:
    """Write the batch's vessel-hours, and complete those of hours that ended before ``newest``, the time of the newest report."""
    updates = hourly_activity(staged, newest)
    if table_exists(spark, tables.activity):
        # Only the newest hour of the table can be open, as every batch completes those before.
        newest_day, _ = max(partition_dirs(spark, tables.activity, ACTIVITY_PARTITIONS), key=lambda day: day[1])
        ended = (read_partitions(spark, tables.activity, [newest_day], ACTIVITY_SCHEMA).select(*ACTIVITY_COLUMNS)
                 .where(~F.col("is_complete") & (F.col("hour") < hour_start(to_ts(newest)))).withColumn("is_complete", F.lit(True)))
        updates = updates.unionByName(anti_join(ended, updates, ACTIVITY_KEY))
    upsert_table(spark, tables.activity, updates, ACTIVITY_KEY, ACTIVITY_COLUMNS, "hour", ACTIVITY_PARTITIONS, ["user_id"])


def start_live_summaries(raw: DataFrame, tables: LiveTables, checkpoint: str, available_now: bool = False,
                         processing_time: str | None = None, after_batch: AfterBatch | None = None) -> StreamingQuery:
    """Keep staging, last positions and activity up to date from a stream of raw deliveries, repeats included."""
    checkpoint_root(raw.sparkSession)
    writer = each_batch(raw, lambda batch, batch_id: update_tables(batch.checkpoint(), f"{checkpoint}/{batch_id}", tables), after_batch)
    return start(writer, checkpoint, available_now, processing_time)


def start_live_tables(envelopes: DataFrame, area: Iterable, tables: LiveTables, checkpoint: str, available_now: bool = False,
                      processing_time: str | None = None, after_batch: AfterBatch | None = None) -> StreamingQuery:
    """Keep all tables up to date from a stream of captured envelopes."""
    area = list(area)
    writer = each_batch(envelopes, lambda batch, batch_id: live_batch(batch, checkpoint, batch_id, area, tables), after_batch)
    return start(writer, checkpoint, available_now, processing_time)
