"""Streaming forms of staging, hourly activity and last position.

* ``start_staging_stream``: each micro-batch of raw rows is staged on its own
  and merged into the staging table by report key, keeping the latest consumed
  version between the stored and the new row -- replays and out-of-order
  batches converge to the batch staging result.
* ``hourly_activity_stream``: one-hour tumbling windows per vessel on event
  time with a one-hour lateness allowance (watermark); rows older than the
  watermark are dropped and closed windows are evicted from state.
* ``last_position_stream``: per-vessel latest known values, never evicted;
  the final table equals the batch build whatever the batch boundaries.

Streaming results reach their tables through ``foreachBatch`` upserts, which
are idempotent, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators.latest import latest_value
from wakeline.operators.upsert import merge_latest, upsert_table
from wakeline.plans.last_position import VALUE_COLUMNS
from wakeline.plans.staging import STAGED_PARTITIONS, stage_reports, staged_version
from wakeline.schemas import (
    LAST_POSITION_COLUMNS, LAST_POSITION_KEY, RAW_SCHEMA, REPORT_KEY, STAGED_COLUMNS,
)
from wakeline.streaming.batches import AfterBatch, each_batch, start

WINDOW_COLUMNS = ["user_id", "window_start", "window_end", "messages_count", "avg_speed",
                  "min_speed", "max_speed"]


def read_files(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*schema.fieldNames())


# --------------------------------------------------------------------------------------
# Staging from the raw table as a stream.

def merge_staged_batch(spark: SparkSession, batch: DataFrame, staging_path: str) -> None:
    """Stage one batch of raw rows and merge it into the staging table, latest version winning."""
    staged = stage_reports(batch.select(*[f.name for f in RAW_SCHEMA.fields]))
    merge_latest(spark, staging_path, staged, REPORT_KEY, STAGED_COLUMNS, staged_version(), "produced_at", STAGED_PARTITIONS)


def start_staging_stream(raw_stream: DataFrame, staging_path: str, checkpoint: str,
                         available_now: bool = False, processing_time: str | None = None,
                         after_batch: AfterBatch | None = None) -> StreamingQuery:
    writer = each_batch(raw_stream, lambda df, _i: merge_staged_batch(df.sparkSession, df, staging_path), after_batch)
    return start(writer, checkpoint, available_now, processing_time)


# --------------------------------------------------------------------------------------
# Hourly activity over staged rows as a stream.

def hourly_activity_stream(staged_stream: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Windowed per-vessel aggregates with a watermark of ``lateness`` on produced_at."""
    windowed = (staged_stream
                .withWatermark("produced_at", lateness)
                .groupBy("user_id", F.window("produced_at", "1 hour"))
                .agg(F.count(F.lit(1)).alias("messages_count"),
                     F.avg("sog").alias("avg_speed"),
                     F.min("sog").alias("min_speed"),
                     F.max("sog").alias("max_speed")))
    return windowed.select("user_id", F.col("window.start").alias("window_start"),
                           F.col("window.end").alias("window_end"),
                           "messages_count", "avg_speed", "min_speed", "max_speed")


def start_hourly_activity(staged_stream: DataFrame, table_path: str, checkpoint: str,
                          lateness: str = "1 hour", available_now: bool = False,
                          processing_time: str | None = None,
                          state_partitions: int | None = None, after_batch: AfterBatch | None = None) -> StreamingQuery:
    """Upsert each batch's updated windows into a table partitioned by window day."""
    writer = each_batch(hourly_activity_stream(staged_stream, lateness), lambda df, _i: upsert_table(
        df.sparkSession, table_path, df, ["user_id", "window_start"], WINDOW_COLUMNS,
        "window_start", STAGED_PARTITIONS, ["user_id"]), after_batch).outputMode("update")
    return start(writer, checkpoint, available_now, processing_time,
                  staged_stream.sparkSession, state_partitions)


# --------------------------------------------------------------------------------------
# Last position over staged rows as a stream.

def last_position_stream(staged_stream: DataFrame) -> DataFrame:
    """Per-vessel latest known values; state is kept for every vessel for the whole stream."""
    return (staged_stream.groupBy("user_id")
            .agg(*[latest_value(c, "produced_at").alias(c) for c in VALUE_COLUMNS],
                 F.max("produced_at").alias("last_seen_at"),
                 F.count(F.lit(1)).alias("total_messages"))
            .select(*LAST_POSITION_COLUMNS))


def start_last_position(staged_stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = False, processing_time: str | None = None,
                        state_partitions: int | None = None, after_batch: AfterBatch | None = None) -> StreamingQuery:
    """Upsert the vessels changed in each batch into the last-position table."""
    writer = each_batch(last_position_stream(staged_stream), lambda df, _i: upsert_table(
        df.sparkSession, table_path, df, LAST_POSITION_KEY, LAST_POSITION_COLUMNS), after_batch).outputMode("update")
    return start(writer, checkpoint, available_now, processing_time,
                  staged_stream.sparkSession, state_partitions)

