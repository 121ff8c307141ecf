"""Stored tables replayed through the streaming jobs, in the order in which their rows arrived.

Used to backfill a stream's tables from history and to rehearse restarts: the rows
are landed chunk by chunk, one chunk is one micro-batch, and the query is broken off
inside a batch, after its tables are written, and resumed from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.plans.last_position import read_last_position, vessel_map
from wakeline.plans.maintenance import read_raw_table
from wakeline.plans.staging import read_staging, stage_reports
from wakeline.schemas import ENVELOPE_SCHEMA, RAW_SCHEMA, REPORT_KEY, STAGED_SCHEMA, TOPIC_SCHEMA
from wakeline.session import new_work_dir
from wakeline.sources.feed import default_area, read_envelopes
from wakeline.sources.tables import read_input, read_raw
from wakeline.streaming.batches import AfterBatch
from wakeline.streaming.ingest import start_topic_ingest
from wakeline.streaming.live import LiveTables, start_live_tables
from wakeline.streaming.silence import read_alarms, start_silence_watch
from wakeline.streaming.summaries import WINDOW_COLUMNS, read_files, start_hourly_activity, start_last_position, start_staging_stream

# Micro-batches of a replay, and files of a batch, written and read in parallel.
CHUNKS, FILES = 8, 4
# Bytes of a row group of these files: Spark divides a large file among tasks by row groups, and a batch has few files.
ROW_GROUP = 8 << 20


class StopOnce:
    """Breaks a query off after the tables of one batch are written, before the batch is committed."""

    def __init__(self, batch_id: int):
        self.batch_id, self.done = batch_id, False

    def __call__(self, batch_id: int) -> None:
        if batch_id == self.batch_id and not self.done:
            self.done = True
            raise RuntimeError("stopped for a rehearsal")


def land_in_order(rows: DataFrame, order: list[str | Column], path: str, chunks: int = CHUNKS) -> None:
    """Write ``rows`` as files that arrive in ``order``, ``FILES`` of them per chunk.

    The rows are shuffled once: range partitioning gives every file its part of the
    order, so no task holds a whole chunk.  They are kept so that every chunk is cut
    from the same split.
    """
    ranges = rows.repartitionByRange(chunks * FILES, *order).withColumn("_range", F.spark_partition_id()).persist()
    try:
        # Very few or equal rows leave ranges empty; those of a chunk are then dealt out to its files.
        filled = ranges.select("_range").distinct().count() == chunks * FILES
        for chunk in range(chunks):
            landed = ranges.where(F.col("_range").between(chunk * FILES, (chunk + 1) * FILES - 1)).drop("_range")
            # Partitioned writes leave no empty file, which would count as one of the chunk's.
            writer = landed.withColumn("chunk", F.lit(chunk)).write.partitionBy("chunk") if filled else landed.repartition(FILES).write
            writer.mode("append").option("parquet.block.size", ROW_GROUP).parquet(path)
    finally:
        ranges.unpersist()


def replay(start: Callable[[AfterBatch | None], StreamingQuery], stop_in: int | None = CHUNKS // 2) -> None:
    """Run a query over everything that has landed, broken off in batch ``stop_in`` and started again."""
    stop = None if stop_in is None else StopOnce(stop_in)
    try:
        start(stop).awaitTermination()
    except StreamingQueryException:
        if stop is None or not stop.done:
            raise
        start(None).awaitTermination()


def topic_to_raw_ingest(spark: SparkSession, tables_dir: str, stop_in: int | None = None) -> DataFrame:
    """Topic records streamed in (partition, offset) order into a monthly raw table."""
    root = new_work_dir(spark, "topic-ingest")
    land_in_order(read_input(spark, tables_dir, "topic_messages"), ["msg_partition", "msg_offset"], f"{root}/landing")
    replay(lambda after_batch: start_topic_ingest(
        read_files(spark, f"{root}/landing", TOPIC_SCHEMA, FILES), f"{root}/position_reports", f"{root}/rejects",
        f"{root}/checkpoint", available_now=True, after_batch=after_batch), stop_in)
    return read_raw_table(spark, f"{root}/position_reports")


def ingest_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same ingest, stopped while a batch is in progress and resumed: that batch is appended again."""
    return topic_to_raw_ingest(spark, tables_dir, stop_in=CHUNKS // 2)


def stream_staged_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows streamed as the table received them, staged and merged into the staging table per batch; stopped and resumed."""
    root = new_work_dir(spark, "staging-stream")
    # Spark reads the files of a large table in any order, so the ingest clock tells the order of the rows.
    land_in_order(read_raw(spark, tables_dir), ["consumed_at"], f"{root}/landing")
    replay(lambda after_batch: start_staging_stream(
        read_files(spark, f"{root}/landing", RAW_SCHEMA, FILES), f"{root}/stg_position_reports",
        f"{root}/checkpoint", available_now=True, after_batch=after_batch))
    return read_staging(spark, f"{root}/stg_position_reports")


def stream_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows streamed in consumed_at order into hourly windows; stopped and resumed."""
    root = new_work_dir(spark, "activity-stream")
    land_in_order(stage_reports(read_raw(spark, tables_dir)), ["consumed_at"], f"{root}/landing")
    replay(lambda after_batch: start_hourly_activity(
        read_files(spark, f"{root}/landing", STAGED_SCHEMA, FILES), f"{root}/vessel_activity_windows", f"{root}/checkpoint",
        available_now=True, state_partitions=spark.sparkContext.defaultParallelism, after_batch=after_batch))
    return spark.read.parquet(f"{root}/vessel_activity_windows").select(*WINDOW_COLUMNS)


def stream_last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows streamed in consumed_at order into the last-position table; stopped and resumed."""
    root = new_work_dir(spark, "last-position-stream")
    land_in_order(stage_reports(read_raw(spark, tables_dir)), ["consumed_at"], f"{root}/landing")
    replay(lambda after_batch: start_last_position(
        read_files(spark, f"{root}/landing", STAGED_SCHEMA, FILES), f"{root}/vessel_last_position", f"{root}/checkpoint",
        available_now=True, state_partitions=spark.sparkContext.defaultParallelism, after_batch=after_batch))
    return read_last_position(spark, f"{root}/vessel_last_position")


def feed_to_vessel_map(spark: SparkSession, tables_dir: str, chunks: int = CHUNKS) -> DataFrame:
    """Captured envelopes streamed in capture order through all tables to the vessel map; stopped and resumed."""
    root = new_work_dir(spark, "live")
    tables = LiveTables(root)
    land_in_order(read_envelopes(spark, tables_dir), ["capture_id"], f"{root}/landing", chunks)
    area = default_area(spark, tables_dir)
    replay(lambda after_batch: start_live_tables(
        read_files(spark, f"{root}/landing", ENVELOPE_SCHEMA, FILES), area, tables, f"{root}/checkpoint",
        available_now=True, after_batch=after_batch), chunks // 2)
    return vessel_map(read_last_position(spark, tables.last_position))


def silence_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw deliveries streamed in table order through the watch for silent vessels; stopped and resumed."""
    root = new_work_dir(spark, "silence-watch")
    reports = read_raw(spark, tables_dir).select(*REPORT_KEY).withColumn("_row", F.monotonically_increasing_id())
    land_in_order(reports, ["_row"], f"{root}/landing")
    replay(lambda after_batch: start_silence_watch(
        read_files(spark, f"{root}/landing", reports.drop("_row").schema, FILES), root, available_now=True, after_batch=after_batch))
    return read_alarms(spark, root)
