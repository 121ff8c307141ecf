"""Continuous ingest: topic records to the raw table, and feed envelopes to topic or raw.

Both are stateless micro-batch jobs.  Each micro-batch is decoded and split
into accepted rows and rejects; accepted rows are appended to their sink and
rejects to a quarantine table, so bad input never stops the stream.  Offsets
are checkpointed: a restart resumes after the last committed batch.  Delivery
into the raw table is at least once -- a batch interrupted before its commit is
replayed with a later ``consumed_at`` -- and staging absorbs such copies by
keeping the latest version per report key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.geo import within_boxes
from wakeline.plans.maintenance import append_raw
from wakeline.schemas import ENVELOPE_SCHEMA, RAW_COLUMNS, REPORT_FIELDS, TOPIC_SCHEMA, WIRE_TIMESTAMP_FORMAT
from wakeline.sources.feed import classify_envelopes, split_envelopes
from wakeline.sources.topic import classify_records, split_records, stamp_consumed
from wakeline.streaming.batches import AfterBatch, each_batch, start


def read_topic_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files, read as a stream with an explicit schema."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_envelope_files(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Captured envelopes landed as Parquet files, read as a stream with an explicit schema."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def ingest_batch(batch: DataFrame, raw_path: str, rejects_path: str) -> None:
    """Decode one batch of topic records: append reports to the raw table, quarantine the rest.

    The batch is classified once and kept while both outputs are written.
    """
    classified = classify_records(batch).persist()
    try:
        accepted, rejected = split_records(classified)
        append_raw(stamp_consumed(accepted).select(*RAW_COLUMNS), raw_path)
        (rejected.select("msg_partition", "msg_offset", "msg_ts", "value", "reject_reason")
            .write.mode("append").parquet(rejects_path))
    finally:
        classified.unpersist()


def start_topic_ingest(records: DataFrame, raw_path: str, rejects_path: str, checkpoint: str,
                       available_now: bool = False, processing_time: str | None = None,
                       after_batch: AfterBatch | None = None) -> StreamingQuery:
    """Start the topic-to-raw ingest over a stream of topic records."""
    writer = each_batch(records, lambda df, _i: ingest_batch(df, raw_path, rejects_path), after_batch)
    return start(writer, checkpoint, available_now, processing_time)


# --------------------------------------------------------------------------------------
# Feed envelopes.

def topic_values(reports: DataFrame) -> DataFrame:
    """Topic values for parsed feed reports: flat JSON, ``produced_at`` = capture time."""
    payload = F.struct(*[F.col(c) for c in REPORT_FIELDS], F.col("captured_at").alias("produced_at"))
    return reports.select("capture_id", F.to_json(payload, {"timestampFormat": WIRE_TIMESTAMP_FORMAT})
                          .alias("value"))


def publish_feed_batch(envelopes: DataFrame, area: Iterable, topic_path: str, rejects_path: str,
                       servers: str | None = None, topic: str | None = None) -> None:
    """One batch of the feed job: keep valid reports in the area, publish, quarantine rejects.

    With ``servers`` and ``topic`` the values go to Kafka, unkeyed (needs the
    Spark Kafka connector); otherwise they are appended to ``topic_path`` as
    Parquet (capture_id, value) -- the file form used where no broker runs.
    """
    classified = classify_envelopes(envelopes).persist()
    try:
        reports, rejects = split_envelopes(classified)
        values = topic_values(within_boxes(reports, area))
        if servers and topic:
            from wakeline.sources.topic import write_topic_batch
            write_topic_batch(values, servers, topic)
        else:
            values.write.mode("append").parquet(topic_path)
        rejects.write.mode("append").parquet(rejects_path)
    finally:
        classified.unpersist()


def direct_raw_batch(envelopes: DataFrame, area: Iterable, raw_path: str, rejects_path: str) -> None:
    """One batch of the broker-less feed job: valid reports in the area straight to the raw table."""
    classified = classify_envelopes(envelopes).persist()
    try:
        reports, rejects = split_envelopes(classified)
        kept = within_boxes(reports, area).withColumn("produced_at", F.col("captured_at"))
        append_raw(stamp_consumed(kept).select(*RAW_COLUMNS), raw_path)
        rejects.write.mode("append").parquet(rejects_path)
    finally:
        classified.unpersist()


def start_feed(envelopes: DataFrame, area: Iterable, topic_path: str, rejects_path: str,
               checkpoint: str, available_now: bool = False, servers: str | None = None,
               topic: str | None = None) -> StreamingQuery:
    """Start the feed-to-topic job over a stream of captured envelopes."""
    area = list(area)
    writer = each_batch(envelopes, lambda df, _i: publish_feed_batch(df, area, topic_path, rejects_path, servers, topic))
    return start(writer, checkpoint, available_now)


def start_direct_raw(envelopes: DataFrame, area: Iterable, raw_path: str, rejects_path: str,
                     checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start the broker-less feed job writing straight into the raw table."""
    area = list(area)
    writer = each_batch(envelopes, lambda df, _i: direct_raw_batch(df, area, raw_path, rejects_path))
    return start(writer, checkpoint, available_now)


# --------------------------------------------------------------------------------------
# Jobs over a tables folder: one batch over the captured envelopes table.

def feed_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the captured envelopes' valid position reports in the default area; return the topic."""
    from wakeline.session import new_work_dir
    from wakeline.sources.feed import default_area, read_envelopes
    root = new_work_dir(spark, "feed-to-topic")
    publish_feed_batch(read_envelopes(spark, tables_dir), default_area(spark, tables_dir),
                       f"{root}/topic", f"{root}/rejects")
    return spark.read.parquet(f"{root}/topic").select("capture_id", "value")


def feed_to_raw_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the captured envelopes' valid reports in the default area straight into a raw table."""
    from wakeline.plans.maintenance import read_raw_table
    from wakeline.session import new_work_dir
    from wakeline.sources.feed import default_area, read_envelopes
    root = new_work_dir(spark, "feed-to-raw")
    direct_raw_batch(read_envelopes(spark, tables_dir), default_area(spark, tables_dir),
                     f"{root}/position_reports", f"{root}/rejects")
    return read_raw_table(spark, f"{root}/position_reports")
