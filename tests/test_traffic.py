"""Traffic analyses against plain Python on the smallest tables."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from wakeline.plans import traffic
from wakeline.plans.staging import stage_reports
from wakeline.sources.tables import read_raw


@pytest.fixture(scope="module")
def points(spark, small_dir):
    return sorted(map(tuple, traffic.staged_positions(read_raw(spark, small_dir)).collect()), key=lambda p: (p[0], p[1]))


def test_traffic_patterns(spark, small_dir, points):
    cell = lambda x: math.floor(Decimal(str(round(x, 6))) * 100)
    reports, vessels = Counter(), defaultdict(set)
    for user, at, lat, lon in points:
        key = (cell(lat), cell(lon), at.hour)
        reports[key] += 1
        vessels[key].add(user)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in traffic.traffic_patterns(spark, small_dir).collect()}
    assert got == {k: (n, len(vessels[k])) for k, n in reports.items()}


def test_area_visits(spark, small_dir, points):
    want = set()
    for b in spark.read.parquet(f"{small_dir}/bounding_boxes.parquet").where("box_set = 'anchorage'").collect():
        lats, lons = sorted((b.corner_a_lat, b.corner_b_lat)), sorted((b.corner_a_lon, b.corner_b_lon))
        run = []
        for user, at, lat, lon in [*points, (None, None, 0, 0)]:
            inside = lats[0] <= lat <= lats[1] and lons[0] <= lon <= lons[1]
            if run and not (inside and run[-1][0] == user and at - run[-1][1] <= timedelta(hours=1)):
                want.add((b.box_id, run[0][0], run[0][1], run[-1][1], len(run)))
                run = []
            if inside and user is not None:
                run.append((user, at))
    rows = traffic.area_visits(spark, small_dir).select("box_id", "user_id", "entered_at", "last_inside_at", "reports").collect()
    assert want and len(rows) == len(want) and set(map(tuple, rows)) == want
    assert traffic.area_visits(spark, small_dir, "no such set").count() == 0


def test_close_encounters(spark, medium_dir):
    points = map(tuple, traffic.staged_positions(read_raw(spark, medium_dir)).collect())
    by_time, want = sorted(points, key=lambda p: p[1]), {}
    for i, (user, at, lat, lon) in enumerate(by_time):
        for other, then, lat2, lon2 in by_time[i + 1:]:
            if then - at > timedelta(seconds=10):
                break
            h = math.sin(math.radians(lat - lat2) / 2) ** 2 + math.cos(math.radians(lat)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon - lon2) / 2) ** 2
            metres = 2 * 6_371_000 * math.asin(math.sqrt(h))
            if user != other and metres <= 1852:
                key = (min(user, other), max(user, other), then.replace(minute=0, second=0, microsecond=0))
                want[key] = min(metres, want.get(key, metres))
    got = {tuple(r)[:3]: r.closest_m for r in traffic.close_encounters(spark, medium_dir).collect()}
    assert want and got.keys() == want.keys() and all(math.isclose(got[k], want[k], abs_tol=1e-3) for k in want)


def test_ingest_outages(spark, small_dir):
    first, times = {}, set()
    for user, at, consumed in read_raw(spark, small_dir).select("user_id", "produced_at", "consumed_at").collect():
        first[user, at] = min(consumed, first.get((user, at), consumed))
        times.add(consumed)
    line = sorted(times)
    want = {(a, b, sum(a < at < b <= seen for (_, at), seen in first.items())) for a, b in zip(line, line[1:]) if b - a > timedelta(minutes=15)}
    assert want and set(map(tuple, traffic.ingest_outages(spark, small_dir).collect())) == want
