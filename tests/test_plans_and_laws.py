"""Physical-plan checks and algebraic laws of the table operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from wakeline.operators.upsert import upsert, upsert_table
from wakeline.plans import analytics, last_position, maintenance, staging
from wakeline.plans.staging import (
    STAGED_PARTITIONS, build_staging, read_staging, refresh_staging, stage_reports,
)
from wakeline.schemas import REPORT_KEY, STAGED_COLUMNS
from wakeline.session import new_work_dir
from wakeline.sources.tables import read_raw

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")


@pytest.fixture(scope="module")
def tables():
    return f"{data_root()}/sf0.001"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,payload", [
    (analytics.daily_vessel_activity, {"sog"}), (last_position.vessel_map_query, set(last_position.VALUE_COLUMNS)),
    (last_position.latest_non_null_value, {"true_heading"}), (analytics.invalid_coordinates, {"latitude", "longitude"}),
], ids=lambda v: getattr(v, "__name__", ""))
def test_summaries_read_only_their_columns(spark, tables, job, payload):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    read = plan_text(job(spark, tables)).split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in read.split(",")} == {"user_id", "produced_at", "consumed_at"} | payload


def test_time_bound_reaches_the_scan(spark, tables):
    text = plan_text(maintenance.time_range_scan(spark, tables))
    assert "PushedFilters: [IsNotNull(produced_at), GreaterThanOrEqual(produced_at" in text


def test_box_predicate_reaches_the_scan(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    text = plan_text(analytics.bbox_filter(spark, tables))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)" in text
    assert "Or(" in text.split("PushedFilters")[1]


def test_since_reads_only_later_partitions(spark, tables):
    path = new_work_dir(spark, "prune") + "/stg"
    build_staging(spark, read_raw(spark, tables), path)
    df = read_staging(spark, path, since="2024-03-04 17:00:00")
    text = plan_text(df)
    assert "day=2024-03-0" in text and "day=2024-01" not in text and "day=2024-02" not in text
    full = read_staging(spark, path)
    assert df.count() == full.where(F.col("produced_at") >= F.lit("2024-03-04 17:00:00").cast("timestamp")).count()


def test_dedup_limits_before_the_shuffle(spark, tables):
    text = plan_text(staging.staged_reports(spark, tables))
    assert text.count("WindowGroupLimit") >= 2
    assert "hashpartitioning(user_id" in text and "produced_at" in text.split("hashpartitioning(")[1][:60]


def test_vessel_aggregates_are_partial_before_the_shuffle(spark, tables):
    text = plan_text(last_position.vessel_map_query(spark, tables))
    assert "partial_max_by" in text and "SortAggregate" not in text


def test_upsert_laws(spark, tables):
    raw = read_raw(spark, tables)
    cut = F.lit("2024-03-01").cast("timestamp")
    target = stage_reports(raw.where(F.col("consumed_at") < cut))
    updates = stage_reports(raw.where(F.col("consumed_at") >= cut))
    once = upsert(target, updates, REPORT_KEY)
    twice = upsert(once, updates, REPORT_KEY)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    keys = once.select(*REPORT_KEY)
    assert keys.count() == keys.distinct().count()
    assert upsert(target, updates.limit(0), REPORT_KEY).exceptAll(target).count() == 0


def test_table_upsert_is_idempotent(spark, tables):
    raw = read_raw(spark, tables)
    cut = F.lit("2024-03-01").cast("timestamp")
    path = new_work_dir(spark, "idem") + "/stg"
    build_staging(spark, raw.where(F.col("consumed_at") < cut), path)
    updates = stage_reports(raw.where(F.col("consumed_at") >= cut))
    upsert_table(spark, path, updates, REPORT_KEY, STAGED_COLUMNS, "produced_at", STAGED_PARTITIONS)
    first = sorted(map(tuple, read_staging(spark, path).collect()), key=repr)
    upsert_table(spark, path, updates, REPORT_KEY, STAGED_COLUMNS, "produced_at", STAGED_PARTITIONS)
    assert sorted(map(tuple, read_staging(spark, path).collect()), key=repr) == first


def test_incremental_equals_full_build_without_late_rows(spark, tables):
    # Keep only rows produced before the split or consumed after it: nothing arrives late.
    raw = read_raw(spark, tables)
    cut = F.lit("2024-03-01").cast("timestamp")
    mark = raw.where(F.col("consumed_at") < cut).agg(F.max("produced_at")).first()[0]
    timely = raw.where((F.col("consumed_at") < cut) | (F.col("produced_at") >= F.lit(mark)))
    path = new_work_dir(spark, "timely") + "/stg"
    build_staging(spark, timely.where(F.col("consumed_at") < cut), path)
    refresh_staging(spark, timely, path)
    got = read_staging(spark, path)
    want = stage_reports(timely)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
