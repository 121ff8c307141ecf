"""Behaviour away from the usual case: other time zones, failed writes, empty tables, text that is almost JSON."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from wakeline.functions.geo import within_boxes
from wakeline.operators.upsert import upsert_table
from wakeline.plans import analytics, maintenance, staging
from wakeline.plans.last_position import build_last_position, read_last_position, refresh_last_position
from wakeline.schemas import RAW_SCHEMA
from wakeline.sources.tables import read_raw
from wakeline.streaming.summaries import merge_staged_batch

# Two runs across midnight UTC, each with marks read back from the tables.
ZONE_JOB = """
import sys
from wakeline.plans import refresh
from wakeline.session import build_session
from wakeline.sources.tables import read_raw
spark = build_session("zone", master="local[2]", shuffle_partitions=4)
root = sys.argv[2]
for as_of in ("2024-03-04 23:00:00", "2024-03-04 23:45:00", "2024-03-05 00:15:00"):
    refresh.refresh_all(spark, read_raw(spark, sys.argv[1]), refresh.Warehouse(root), as_of)
w = refresh.Warehouse(root)
tables = refresh.read_staging(spark, w.staging), refresh.read_activity(spark, w.activity), refresh.read_last_position(spark, w.last_position)
print("RESULT", [t.selectExpr("count(*)", "sum(xxhash64(*) % 1000000007)").first()[:] for t in tables])
"""


def test_refreshes_do_not_depend_on_the_local_time_zone(small_dir, tmp_path):
    results = []
    for zone in ("UTC", "America/New_York", "Europe/Istanbul"):
        run = subprocess.run([sys.executable, "-c", ZONE_JOB, small_dir, f"{tmp_path}/{zone.replace('/', '-')}"], capture_output=True, text=True,
                             env=os.environ | {"TZ": zone}, timeout=600)
        results.append([line for line in run.stdout.splitlines() if line.startswith("RESULT")])
    assert results[0] and results[0] == results[1] == results[2]


def test_a_failed_write_leaves_the_last_positions(spark, small_dir, tmp_path):
    staged = staging.stage_reports(read_raw(spark, small_dir)).cache()
    path = f"{tmp_path}/last"
    build_last_position(staged, path)
    before = sorted(read_last_position(spark, path).collect())
    late = staged.where("produced_at >= timestamp'2024-03-04 12:00:00'")
    broken = read_last_position(spark, path).limit(5).withColumn("user_id", F.raise_error(F.lit("broken off")).cast("string"))
    with pytest.raises(Exception, match="broken off"):
        upsert_table(spark, path, broken, ["user_id"], broken.columns)
    assert sorted(read_last_position(spark, path).collect()) == before
    refresh_last_position(spark, late, path)
    assert {r.user_id for r in read_last_position(spark, path).collect()} == {r.user_id for r in before}


def test_tied_versions_stage_alike_in_one_batch_or_two(spark, small_dir, tmp_path):
    one = read_raw(spark, small_dir).limit(1).cache()
    tied = [one.withColumns({"cog": F.lit(c).cast("float"), "rate_of_turn": F.lit(r).cast("smallint")}) for c, r in ((360, 5), (90, -128), (90, 3))]
    merge_staged_batch(spark, tied[0].union(tied[1]).union(tied[2]), f"{tmp_path}/one")
    for batch in (tied[2], tied[0], tied[1]):
        merge_staged_batch(spark, batch, f"{tmp_path}/three")
    want = staging.stage_reports(tied[0].union(tied[1]).union(tied[2])).collect()
    assert want[0].cog is None
    assert staging.read_staging(spark, f"{tmp_path}/one").collect() == staging.read_staging(spark, f"{tmp_path}/three").collect() == want


def test_a_merge_rewrites_only_days_with_a_newer_version(spark, tmp_path):
    """New reports are appended and repeated or older ones change no file; a newer version replaces its report, also without a vessel."""
    def reports(*keys):
        values = {"longitude": 28.9, "latitude": 41.0, "position_accuracy": True, "raim": False, "cog": 10.0, "sog": 1.0}
        made = [values | {"user_id": vessel, "produced_at": dt.datetime(2024, 3, day, 8), "consumed_at": dt.datetime(2024, 3, day, 9, minute)}
                for vessel, day, minute in keys]
        return spark.createDataFrame([tuple(r.get(c, 1) for c in RAW_SCHEMA.fieldNames()) for r in made], RAW_SCHEMA)

    def files():
        return {str(f) for f in tmp_path.glob("stg/month=*/day=*/*.parquet")}

    first = reports(("1", 1, 5), ("2", 1, 5), ("1", 2, 5), (None, 3, 5))
    merge_staged_batch(spark, first, f"{tmp_path}/stg")
    before = files()
    merge_staged_batch(spark, reports(("1", 1, 5), ("2", 1, 4), ("3", 1, 5), ("3", 2, 5)), f"{tmp_path}/stg")
    appended = files()
    assert before < appended
    merge_staged_batch(spark, reports(("1", 1, 6), ("4", 2, 5), (None, 3, 6)), f"{tmp_path}/stg")
    kept = {f for f in appended if "day=2024-03-02" in f}
    assert kept < files() and appended & files() == kept
    stored = staging.read_staging(spark, f"{tmp_path}/stg").select("user_id", F.dayofmonth("produced_at"), F.minute("consumed_at")).collect()
    assert sorted(map(str, map(tuple, stored))) == sorted(map(str, [
        ("1", 1, 6), ("2", 1, 5), ("3", 1, 5), ("1", 2, 5), ("3", 2, 5), ("4", 2, 5), (None, 3, 6)]))


def test_tables_without_rows(spark, small_dir, tmp_path):
    raw, none = read_raw(spark, small_dir), spark.createDataFrame([], RAW_SCHEMA)
    staged, landed, last = f"{tmp_path}/staged", f"{tmp_path}/raw", f"{tmp_path}/last"
    staging.build_staging(spark, none, staged)
    assert staging.read_staging(spark, staged).count() == 0
    staging.refresh_staging(spark, raw, staged)
    assert staging.read_staging(spark, staged).count() == staging.stage_reports(raw).count()
    build_last_position(staging.stage_reports(none), last)
    assert read_last_position(spark, last).count() == 0
    refresh_last_position(spark, staging.read_staging(spark, staged), last)
    assert read_last_position(spark, last).count() > 0
    maintenance.append_raw(none, landed)
    maintenance.compact_raw(spark, landed)
    assert maintenance.read_raw_table(spark, landed).count() == 0
    maintenance.append_raw(raw, landed)
    maintenance.rewrite_partitions(spark, landed, F.lit(False), "produced_at", maintenance.RAW_PARTITIONS)
    assert maintenance.read_raw_table(spark, landed).count() == 0
    assert maintenance.rewrite_partitions(spark, landed, F.lit(False), "produced_at", maintenance.RAW_PARTITIONS) == []


def test_any_number_of_boxes(spark, small_dir):
    points = spark.createDataFrame([(0.5, 0.5), (0.5, 1.5), (9999.5 / 1000, 9.0), (91.0, 0.5)], "latitude double, longitude double")
    boxes = [((k / 1000, 0.0), ((k + 1) / 1000, 1.0 if k < 9999 else 10.0)) for k in range(10_001)]
    assert sorted(map(tuple, within_boxes(points, boxes).collect())) == [(0.5, 0.5), (9.9995, 9.0)]
    assert within_boxes(points, []).count() == 0
    everything = analytics.invalid_coordinates(spark, small_dir, box_set="no such set")
    assert everything.count() == staging.staged_reports(spark, small_dir).count()
