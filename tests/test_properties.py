"""Generated and brute-force checks of the keyed operators, including odd rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from conftest import data_root
from wakeline.operators.dedup import dedup_latest
from wakeline.operators.upsert import upsert
from wakeline.plans import maintenance
from wakeline.sources import topic

T0 = dt.datetime(2024, 2, 29, 23, 59, 59, 999999)
# Small made-up domains so keys, versions and payloads collide often; None is an odd value.
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B", None]),
              st.sampled_from([T0, T0 + dt.timedelta(microseconds=1), None]),
              st.sampled_from([T0, T0 + dt.timedelta(seconds=1)]),
              st.sampled_from([1.0, 2.0, None]),
              st.sampled_from([0, 511])),
    min_size=0, max_size=12)
SCHEMA = "user_id string, produced_at timestamp, consumed_at timestamp, sog double, heading int"


def brute_latest(rows):
    """Per key the greatest (consumed_at, payload) with NULLs lowest; keys compare NULL-equal."""
    best = {}
    for r in rows:
        key = (r[0], r[1])
        rank = (r[2], (r[3] is not None, r[3] or 0.0), r[4])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return Counter(v[1] for v in best.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_dedup_latest_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter(tuple(r) for r in dedup_latest(df, ["user_id", "produced_at"], ["consumed_at"]).collect())
    assert got == brute_latest(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows_strategy, updates=rows_strategy)
def test_upsert_matches_brute_force(spark, target, updates):
    t = dedup_latest(spark.createDataFrame(target, SCHEMA), ["user_id", "produced_at"], ["consumed_at"])
    u = dedup_latest(spark.createDataFrame(updates, SCHEMA), ["user_id", "produced_at"], ["consumed_at"])
    got = Counter(tuple(r) for r in upsert(t, u, ["user_id", "produced_at"]).collect())
    t_rows, u_rows = list(brute_latest(target)), list(brute_latest(updates))
    # Keys compare exactly: a NULL key never matches, so such target rows always stay.
    u_keys = {(r[0], r[1]) for r in u_rows if r[0] is not None and r[1] is not None}
    want = Counter([r for r in t_rows if (r[0], r[1]) not in u_keys] + u_rows)
    assert got == want


def test_topic_dedup_matches_brute_force(spark):
    tables = f"{data_root()}/odd"
    best = {}
    for r in pq.read_table(f"{tables}/topic_messages.parquet").to_pylist():
        reason, values = brute.decode_value(r["value"])
        if reason:
            continue
        key = (values["user_id"], values["produced_at"])
        rank = (r["msg_ts"], r["msg_partition"], r["msg_offset"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (r["msg_partition"], r["msg_offset"]))
    got = {(r.user_id, r.produced_at): (r.msg_partition, r.msg_offset)
           for r in topic.dedup_topic_records(spark, tables).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_raw_preview_is_repeatable_and_whole_rows(spark):
    tables = f"{data_root()}/sf0.001"
    first = [tuple(r) for r in maintenance.raw_preview(spark, tables).collect()]
    second = [tuple(r) for r in maintenance.raw_preview(spark, tables).collect()]
    assert len(first) == 1000 and Counter(first) == Counter(second)
    raw = Counter(tuple(r) for r in spark.read.parquet(f"{tables}/position_reports.parquet").select(
        "user_id", "longitude", "latitude", "cog", "sog", "true_heading", "navigational_status").collect())
    assert not Counter(first) - raw
    small = maintenance.raw_preview(spark, tables, n=5).count()
    assert small == 5


@pytest.mark.parametrize("n", [0, 3])
def test_preview_of_small_tables(spark, n):
    # Made-up raw rows: fewer rows than the preview size come back whole.
    from wakeline.schemas import RAW_SCHEMA
    rows = [(T0, T0, 1, f"27100000{i}", 28.9, 41.0, True, False, 0, 90.0, 10.0, 90, 0, 0, 0) for i in range(n)]
    df = spark.createDataFrame(rows + rows[:1], RAW_SCHEMA)
    got = maintenance.preview(df).collect()
    assert len(got) == n + min(n, 1)
    assert {r.user_id for r in got} == {r[3] for r in rows}
