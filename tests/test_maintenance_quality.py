"""Table maintenance laws, data-quality checks on injected violations, approximate analytics."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from wakeline.operators.quality import ACCEPTED_VALUES, check_accepted_values, check_not_null, source_tests
from wakeline.plans import analytics, maintenance
from wakeline.plans.staging import stage_reports
from wakeline.schemas import RAW_COLUMNS, RAW_SCHEMA
from wakeline.session import new_work_dir
from wakeline.sources.tables import read_raw


@pytest.fixture(scope="module")
def tables():
    return f"{data_root()}/sf0.001"


def _local(path):
    return path.replace("file:", "", 1)


def _with_files(path):
    """Partition folders below ``path`` that hold data; an emptied one may stay as a folder."""
    root = _local(path)
    return sorted(d for d in os.listdir(root) if "=" in d and any(f.endswith(".parquet") for _, _, names in os.walk(f"{root}/{d}") for f in names))


def _months(path):
    return _with_files(path)


def test_compaction_is_idempotent_and_keeps_layout(spark, tables):
    root = new_work_dir(spark, "compact-test")
    path = f"{root}/raw"
    maintenance.append_raw(read_raw(spark, tables), path)
    maintenance.compact_raw(spark, path)
    once = maintenance.read_raw_table(spark, path)
    rows_once = sorted(map(tuple, once.collect()), key=repr)
    keys = once.select("user_id", "produced_at")
    assert keys.count() == keys.distinct().count()
    maintenance.compact_raw(spark, path)
    rows_twice = sorted(map(tuple, maintenance.read_raw_table(spark, path).collect()), key=repr)
    assert rows_once == rows_twice


def test_appends_add_to_months(spark, tables):
    root = new_work_dir(spark, "append-test")
    path = f"{root}/raw"
    raw = read_raw(spark, tables)
    first = raw.where(F.col("produced_at") < F.lit("2024-02-01").cast("timestamp"))
    second = raw.where(F.col("produced_at") >= F.lit("2024-02-01").cast("timestamp"))
    maintenance.append_raw(first, path)
    january = sorted(os.listdir(_local(f"{path}/month=202401")))
    maintenance.append_raw(second, path)
    assert sorted(os.listdir(_local(f"{path}/month=202401"))) == january
    assert maintenance.read_raw_table(spark, path).count() == raw.count()


def test_retention_drops_emptied_months(spark, tables):
    root = new_work_dir(spark, "retention-test")
    path = f"{root}/raw"
    maintenance.append_raw(read_raw(spark, tables), path)
    assert _months(path) == ["month=202401", "month=202402", "month=202403"]
    maintenance.rewrite_partitions(spark, path, maintenance.raw_expiry_keep("2025-02-28 12:00:00"),
                                   "produced_at", ("month",), columns=RAW_COLUMNS)
    assert _months(path) == ["month=202403"]
    left = maintenance.read_raw_table(spark, path)
    assert left.where(F.col("produced_at") < F.lit("2024-03-01").cast("timestamp")).count() == 0


def test_leap_day_expiry(spark):
    # Raw expires by date plus 12 months; staging by timestamp plus one year.
    rows = [(dt.datetime(2024, 2, 29, 10, 0),), (dt.datetime(2024, 2, 29, 13, 0),),
            (dt.datetime(2024, 2, 28, 13, 0),), (dt.datetime(2024, 3, 1, 0, 0),)]
    df = spark.createDataFrame(rows, "produced_at timestamp")
    raw_kept = {r[0] for r in maintenance.expire_raw(df, "2025-02-28 12:00:00").collect()}
    assert raw_kept == {dt.datetime(2024, 3, 1, 0, 0)}
    staged_kept = {r[0] for r in maintenance.expire_staged(df, "2025-02-28 12:00:00").collect()}
    assert staged_kept == {dt.datetime(2024, 2, 29, 13, 0), dt.datetime(2024, 2, 28, 13, 0),
                           dt.datetime(2024, 3, 1, 0, 0)}
    at_ten = maintenance.expire_raw(df, "2025-02-28 00:00:00").count()
    assert at_ten == 1


def test_quality_checks_report_injected_violations(spark):
    # Made-up rows: bad codes and NULLs in checked columns.
    base = (dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1), 1, "271000001", 28.9, 41.0, True, False,
            0, 90.0, 10.0, 90, 0, 0, 0)
    bad_message = base[:2] + (4,) + base[3:]
    bad_status = base[:13] + (16,) + base[14:]
    bad_manoeuvre = base[:14] + (3,)
    null_status = base[:13] + (None,) + base[14:]
    df = spark.createDataFrame([base, bad_message, bad_status, bad_status, bad_manoeuvre, null_status],
                               RAW_SCHEMA)
    nulls = {r.column_name: r.failures for r in check_not_null(df, RAW_COLUMNS).collect()}
    assert len(nulls) == 15 and nulls["navigational_status"] == 1 and nulls["cog"] == 0
    offenders = {(r.column_name, r.value): r.failures
                 for r in check_accepted_values(df, ACCEPTED_VALUES).collect()}
    assert offenders == {("message_id", 4): 1, ("navigational_status", 16): 2,
                         ("special_manoeuvre_indicator", 3): 1}
    tests = {r.test_name: (r.failures, r.status) for r in source_tests(df, RAW_COLUMNS, ACCEPTED_VALUES).collect()}
    assert len(tests) == 18
    assert tests["not_null_navigational_status"] == (1, "fail")
    assert tests["accepted_values_navigational_status"] == (2, "fail")
    assert tests["not_null_user_id"] == (0, "pass")


def test_lag_quantiles_within_rank_tolerance(spark, tables):
    staged = stage_reports(read_raw(spark, tables))
    got = {r.hour: r for r in analytics.lag_quantiles(staged).collect()}
    lags = {}
    for r in staged.select(F.date_trunc("hour", "produced_at").alias("hour"), "pipeline_lag_ms").collect():
        lags.setdefault(r.hour, []).append(r.pipeline_lag_ms)
    for hour, values in lags.items():
        values.sort()
        n = len(values)
        tol = max(1, math.ceil(0.01 * n))
        for q, name in ((0.5, "lag_p50"), (0.95, "lag_p95"), (0.99, "lag_p99")):
            exact = math.ceil(q * n)
            allowed = set(values[max(0, exact - 1 - tol):min(n, exact + tol)])
            assert getattr(got[hour], name) in allowed
        assert got[hour].rows == n


def test_approx_vessels_within_five_percent(spark, tables):
    raw = read_raw(spark, tables)
    got = {r.hour: (r.reports, r.vessels) for r in analytics.approx_vessels(raw).collect()}
    exact = (raw.groupBy(F.date_trunc("hour", "produced_at").alias("hour"))
             .agg(F.count_distinct("user_id", "produced_at").alias("k"), F.count_distinct("user_id").alias("v"))
             .collect())
    for r in exact:
        reports, vessels = got[r.hour]
        assert reports == r.k
        assert abs(vessels - r.v) <= math.ceil(0.05 * r.v)


def test_retention_in_a_month_with_untouched_days_drops_only_emptied_days(spark, tables):
    from wakeline.plans.staging import STAGED_PARTITIONS, build_staging, read_staging
    root = new_work_dir(spark, "retention-days")
    path = f"{root}/stg"
    build_staging(spark, read_raw(spark, tables), path)
    days_before = sorted(os.listdir(_local(f"{path}/month=202403")))
    untouched = [d for d in days_before if d >= "day=2024-03-03"]
    stamps = {d: os.path.getmtime(_local(f"{path}/month=202403/{d}")) for d in untouched}
    # Expire everything before 2024-03-02 12:00: March 1 goes, March 2 is split, later days stay.
    as_of = "2025-03-02 12:00:00"
    maintenance.rewrite_partitions(spark, path, maintenance.staged_expiry_keep(as_of), "produced_at",
                                   STAGED_PARTITIONS)
    days_after = _with_files(f"{path}/month=202403")
    assert "day=2024-03-01" not in days_after and "day=2024-03-02" in days_after
    assert _months(path) == ["month=202403"]
    for d in untouched:
        assert os.path.getmtime(_local(f"{path}/month=202403/{d}")) == stamps[d]
    left = read_staging(spark, path)
    bound = F.lit("2024-03-02 12:00:00").cast("timestamp")
    assert left.where(F.col("produced_at") <= bound).count() == 0
    full = staging_rows_after(spark, tables, bound)
    assert left.count() == full


def staging_rows_after(spark, tables, bound):
    return stage_reports(read_raw(spark, tables)).where(F.col("produced_at") > bound).count()
