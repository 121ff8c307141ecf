"""Streaming jobs driven to completion with availableNow, compared with their batch forms."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from wakeline.plans.last_position import last_position, read_last_position
from wakeline.plans.maintenance import read_raw_table
from wakeline.plans.staging import read_staging, stage_reports
from wakeline.schemas import (
    RAW_COLUMNS, RAW_SCHEMA, STAGED_SCHEMA, TOPIC_SCHEMA, WIRE_COLUMNS,
)
from wakeline.session import new_work_dir
from wakeline.sources.tables import read_input, read_raw
from wakeline.sources.topic import decode_records
from wakeline.streaming import replay
from wakeline.streaming.batches import each_batch, start
from wakeline.streaming.ingest import (
    feed_to_topic, read_topic_files, start_topic_ingest,
)
from wakeline.streaming.summaries import (
    WINDOW_COLUMNS, read_files, start_hourly_activity, start_last_position, start_staging_stream,
)

CHUNKS = 4


@pytest.fixture(scope="module")
def tables():
    return f"{data_root()}/sf0.001"


def chunked(df, order):
    return (df.repartitionByRange(CHUNKS, *order).withColumn("_chunk", F.spark_partition_id())
            .checkpoint(eager=True))


def land(chunks_df, cols, path, chunk_ids):
    for i in chunk_ids:
        chunks_df.where(F.col("_chunk") == i).select(*cols).coalesce(1).write.mode("append").parquet(path)


def run(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_staging_stream_equals_batch(spark, tables):
    root = new_work_dir(spark, "t-staging-stream")
    raw = read_raw(spark, tables)
    parts = chunked(raw.withColumn("_row", F.monotonically_increasing_id()), ["_row"])
    land(parts, RAW_COLUMNS, f"{root}/landing", range(CHUNKS))
    run(start_staging_stream(read_files(spark, f"{root}/landing", RAW_SCHEMA, 1), f"{root}/stg",
                             f"{root}/ckpt", available_now=True))
    cols = [f.name for f in STAGED_SCHEMA.fields]
    assert rows(read_staging(spark, f"{root}/stg"), cols) == rows(stage_reports(raw), cols)


@pytest.mark.parametrize("count", [400, 20])
def test_rows_land_in_order(spark, tmp_path, count):
    """Chunks arrive in order and in equal numbers of files, also if there are fewer rows than files."""
    rows_ = spark.range(count, numPartitions=3).select((F.lit(count) - F.col("id")).alias("id"), F.lit("x").alias("text"))
    replay.land_in_order(rows_, ["id"], f"{tmp_path}/landing")
    batches = {}
    stream = read_files(spark, f"{tmp_path}/landing", rows_.schema, replay.FILES)
    run(start(each_batch(stream, lambda batch, i: batches.update({i: [r.id for r in batch.select("id").collect()]})), f"{tmp_path}/checkpoint", True))
    got = [batches[i] for i in sorted(batches)]
    assert sorted(sum(got, [])) == list(range(1, count + 1))
    if count == 400:
        assert len(got) == replay.CHUNKS
        assert all(max(a) < min(b) for a, b in zip(got, got[1:]))


def test_large_landed_files_are_read_by_several_tasks(spark, tmp_path):
    texts = spark.range(60_000).select("id", F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 512) for i in range(16)]).alias("text"))
    replay.land_in_order(texts, ["id"], f"{tmp_path}/landing", chunks=1)
    landed = spark.read.parquet(f"{tmp_path}/landing")
    assert len(landed.inputFiles()) == replay.FILES
    assert landed.groupBy(F.spark_partition_id()).count().count() > replay.FILES


def test_staging_stream_converges_in_any_order(spark, tables):
    # Newest deliveries first: the merge keeps the latest version whatever the arrival order.
    root = new_work_dir(spark, "t-staging-reverse")
    raw = read_raw(spark, tables)
    parts = chunked(raw, [F.col("consumed_at").desc()])
    land(parts, RAW_COLUMNS, f"{root}/landing", range(CHUNKS))
    run(start_staging_stream(read_files(spark, f"{root}/landing", RAW_SCHEMA, 1), f"{root}/stg",
                             f"{root}/ckpt", available_now=True))
    cols = [f.name for f in STAGED_SCHEMA.fields]
    assert rows(read_staging(spark, f"{root}/stg"), cols) == rows(stage_reports(raw), cols)


def test_last_position_stream_equals_batch(spark, tables):
    root = new_work_dir(spark, "t-lp-stream")
    staged = stage_reports(read_raw(spark, tables))
    parts = chunked(staged, ["consumed_at"])
    cols = [f.name for f in STAGED_SCHEMA.fields]
    land(parts, cols, f"{root}/landing", range(CHUNKS))
    run(start_last_position(read_files(spark, f"{root}/landing", STAGED_SCHEMA, 1), f"{root}/lp",
                            f"{root}/ckpt", available_now=True))
    got = read_last_position(spark, f"{root}/lp")
    want = last_position(staged)
    assert rows(got, got.columns) == rows(want, got.columns)


def test_hourly_windows_match_batch_for_timely_rows(spark, tables):
    root = new_work_dir(spark, "t-activity-stream")
    staged = stage_reports(read_raw(spark, tables))
    parts = chunked(staged, ["consumed_at"])
    cols = [f.name for f in STAGED_SCHEMA.fields]
    for leg in (range(0, CHUNKS // 2), range(CHUNKS // 2, CHUNKS)):
        land(parts, cols, f"{root}/landing", leg)
        run(start_hourly_activity(read_files(spark, f"{root}/landing", STAGED_SCHEMA, 1), f"{root}/act",
                                  f"{root}/ckpt", available_now=True))
    got = {(r.user_id, r.window_start): tuple(r) for r in
           spark.read.parquet(f"{root}/act").select(*WINDOW_COLUMNS).collect()}
    # Timeliness by arrival order: produced_at at least the newest earlier event time minus one hour.
    arrivals = sorted(staged.select("consumed_at", "produced_at", "user_id").collect())
    newest, late_windows = None, set()
    for consumed, group in _by_time(arrivals):
        for _, produced, user in group:
            if newest is not None and produced < newest - dt.timedelta(hours=1):
                late_windows.add((user, produced.replace(minute=0, second=0, microsecond=0)))
        newest = max([newest] + [p for _, p, _ in group] if newest else [p for _, p, _ in group])
    batch = (staged.groupBy("user_id", F.window("produced_at", "1 hour").alias("w"))
             .agg(F.count(F.lit(1)).alias("messages_count"), F.avg("sog").alias("avg_speed"),
                  F.min("sog").alias("min_speed"), F.max("sog").alias("max_speed"))
             .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "messages_count", "avg_speed", "min_speed", "max_speed").collect())
    checked = 0
    for r in batch:
        key = (r.user_id, r.window_start)
        if key in late_windows:
            continue
        assert got[key] == tuple(r)
        checked += 1
    assert checked > 0


def _by_time(arrivals):
    group, current = [], None
    for row in arrivals:
        if current is not None and row[0] != current:
            yield current, group
            group = []
        current = row[0]
        group.append(row)
    if group:
        yield current, group


def test_topic_ingest_resumes_from_checkpoint(spark, tables):
    root = new_work_dir(spark, "t-ingest")
    records = read_input(spark, tables, "topic_messages")
    parts = chunked(records, ["msg_partition", "msg_offset"])
    cols = [f.name for f in TOPIC_SCHEMA.fields]
    for leg in (range(0, CHUNKS // 2), range(CHUNKS // 2, CHUNKS)):
        land(parts, cols, f"{root}/landing", leg)
        run(start_topic_ingest(read_topic_files(spark, f"{root}/landing", 1), f"{root}/raw",
                               f"{root}/rejects", f"{root}/ckpt", available_now=True))
    got = read_raw_table(spark, f"{root}/raw")
    accepted, rejected = decode_records(records)
    assert rows(got, WIRE_COLUMNS) == rows(accepted, WIRE_COLUMNS)
    assert got.where(F.col("consumed_at").isNull()).count() == 0
    assert spark.read.parquet(f"{root}/rejects").count() == rejected.count()
