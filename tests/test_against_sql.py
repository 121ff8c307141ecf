"""Each job against SQL for the same result, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from wakeline.plans import analytics, last_position, staging
ORDERED = [
    (last_position.fleet_status_counts, last_position.FLEET_STATUS_COUNTS_SQL),
    (analytics.vessel_track, analytics.VESSEL_TRACK_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    from conftest import data_root
    return f"{data_root()}/{request.param}"


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_matches_sql_in_order(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql, ordered=True)
