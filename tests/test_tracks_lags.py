"""Tracks against one pass in plain Python, and lag percentiles against sorted lags."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from conftest import data_root
from wakeline.plans import lags, tracks
from wakeline.plans.staging import staged_lags
from wakeline.plans.traffic import staged_positions
from wakeline.sources.tables import read_raw

HOUR = dt.timedelta(hours=1)


def metres(a, b):
    (lat0, lon0), (lat1, lon1) = [map(math.radians, p) for p in (a, b)]
    half = math.sin((lat1 - lat0) / 2) ** 2 + math.cos(lat0) * math.cos(lat1) * math.sin((lon1 - lon0) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, half)))


def brute_tracks(positions):
    """Every report beside all tracks of its id that there are so far."""
    by_user = defaultdict(list)
    for user, at, lat, lon in sorted(positions, key=lambda r: (r[0], r[1])):
        ways = [(metres(t["place"], (lat, lon)), t["start"], t) for t in by_user[user] if at - t["end"] <= HOUR]
        ways = [w for w in ways if w[0] <= 102.2 * 1852 * (at - w[2]["end"]).total_seconds() / 3600]
        if ways:
            min(ways, key=lambda w: w[:2])[2].update(end=at, place=(lat, lon), n=min(ways, key=lambda w: w[:2])[2]["n"] + 1)
        else:
            by_user[user].append({"start": at, "end": at, "place": (lat, lon), "n": 1})
    return {(u, t["start"], t["end"], t["n"], sum(o is not t and o["start"] <= t["end"] and t["start"] <= o["end"] for o in ts))
            for u, ts in by_user.items() for t in ts}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tracks_of_stored_reports(spark, folder):
    tables = f"{data_root()}/{folder}"
    positions = [tuple(r) for r in staged_positions(read_raw(spark, tables)).collect()]
    got = [tuple(r) for r in tracks.untangled_tracks(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_tracks(positions) and sum(r[3] for r in got) == len(positions)


def test_tracks_of_ships_that_share_an_id(spark):
    # Made-up reports: two ships under one id across midnight, a false position, a pause of exactly an hour and a longer one.
    start = dt.datetime(2024, 2, 1, 23, 0)
    rows = [("1", start + dt.timedelta(minutes=m), 41.0 + (m % 2) * 2, 29.0) for m in range(0, 120)]
    rows += [("1", start + dt.timedelta(minutes=60, seconds=30), -10.0, 100.0)]
    rows += [("2", start + dt.timedelta(minutes=m), 41.0, 29.0) for m in (0, 60, 121)]
    frame = spark.createDataFrame(rows, "user_id string, produced_at timestamp, latitude double, longitude double")
    got = {tuple(r) for r in tracks.tracks_of(frame).collect()}
    assert got == brute_tracks([tuple(r) for r in frame.collect()])
    assert sorted((r[0], r[3], r[4]) for r in got) == [("1", 1, 2), ("1", 60, 2), ("1", 60, 2), ("2", 1, 0), ("2", 2, 0)]
    assert tracks.tracks_of(frame.limit(0)).count() == 0


def test_lag_percentiles_are_within_the_error_of_their_sketches(spark, medium_dir):
    found = defaultdict(list)
    for r in staged_lags(read_raw(spark, medium_dir)).collect():
        day = r.produced_at.replace(hour=0, minute=0, second=0, microsecond=0)
        found["day", day].append(r.pipeline_lag_ms)
        found["week", day - dt.timedelta(days=day.weekday())].append(r.pipeline_lag_ms)
    got = lags.lag_history(spark, medium_dir).collect()
    assert {(r.period, r.starts_at) for r in got} == set(found) and len(got) == len(found)
    for r in got:
        # Days before the renewed ones are as they were stored; no later version of a report changes them here by much.
        exact = sorted(found[r.period, r.starts_at])
        assert abs(r.reports - len(exact)) <= 0.01 * len(exact)
        for name, q in lags.QUANTILES.items():
            assert bisect_left(exact, r[name]) / len(exact) - 0.02 <= q <= bisect_right(exact, r[name]) / len(exact) + 0.02
