"""Repair of stale tables, and recovery of a refresh that broke off."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from wakeline.plans import repair
from wakeline.plans.staging import STAGED_REPORTS_SQL, read_staging
from wakeline.sources.tables import read_raw

AS_OF = "2024-03-05 00:10:00"


def files(root: str) -> set[tuple[str, int]]:
    """Data files below a folder with their modification times."""
    return {(os.path.join(at, name), os.stat(os.path.join(at, name)).st_mtime_ns)
            for at, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_repair_of_recent_days_only(spark, small_dir, tmp_path):
    raw = read_raw(spark, small_dir)
    wh = repair.refreshed_tables(spark, raw, str(tmp_path), "2024-03-01 00:00:00", AS_OF)
    recent = repair.repair_tables(spark, raw, wh, AS_OF, since="2024-03-03 00:00:00")
    assert recent.count() and recent.where("hour < timestamp'2024-03-03 00:00:00'").isEmpty()
    rest = repair.repair_tables(spark, raw, wh, AS_OF)
    assert rest.count() and rest.where("hour >= timestamp'2024-03-03 00:00:00'").isEmpty()
    assert_same_rows(recent.union(rest), small_dir, repair.LATE_REPORT_REPAIR_SQL)
