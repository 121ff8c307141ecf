"""Tracks that one ship could have sailed, out of reports that share a vessel id."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_M, metres_between
from wakeline.operators.sequence import with_previous
from wakeline.plans.traffic import staged_positions
from wakeline.sources.tables import read_raw

# The highest speed that a report can state, in metres per second, and how long a track may pause.
TOP_SPEED = 102.2 * 1852 / 3600
PAUSE_SECONDS = 3600

_TRACKS = "user_id string, stretch timestamp, started_at timestamp, ended_at timestamp, reports long"


def _stretches(positions: DataFrame) -> DataFrame:
    """Reports with ``stretch``, the start of the reports of their vessel without a pause, and ``leaps``.

    A report leaps if no ship can have come to it from the report before.
    """
    steps = with_previous(positions, ["produced_at", "latitude", "longitude"])
    seconds = (F.unix_micros("produced_at") - F.unix_micros("before.produced_at")) / 1e6
    metres = metres_between(F.col("before.latitude"), F.col("before.longitude"), F.col("latitude"), F.col("longitude"))
    starts = F.coalesce(seconds > PAUSE_SECONDS, F.lit(True))
    steps = steps.withColumn("start", F.when(starts, F.col("produced_at"))).withColumn("leaps", ~starts & (metres > seconds * TOP_SPEED)).drop("before")
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("user_id", "day").agg(F.max("start").alias("last")).select("user_id", "day", F.max("last").over(earlier).alias("carried"))
    in_day = Window.partitionBy("user_id", "day").orderBy("produced_at")
    return (
        steps.withColumn("start", F.max("start").over(in_day)).join(days, ["user_id", "day"])
        .select("user_id", F.coalesce("start", "carried").alias("stretch"), "produced_at", "latitude", "longitude", "leaps")
    )


def _untangled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tracks of reports that come stretch by stretch and in time order.

    Only the tracks that can still go on are held, each as its start, last time, last
    place on the unit sphere and number of reports.
    """
    stretch, tracks = None, []

    def closed(done: list) -> list:
        return [(*stretch, pd.Timestamp(t[0], unit="us"), pd.Timestamp(t[1], unit="us"), t[5]) for t in done]

    for batch in batches:
        lat, lon = np.radians(batch.latitude.to_numpy()), np.radians(batch.longitude.to_numpy())
        place = zip((np.cos(lat) * np.cos(lon)).tolist(), (np.cos(lat) * np.sin(lon)).tolist(), np.sin(lat).tolist())
        times = batch.produced_at.to_numpy("datetime64[us]").astype("int64").tolist()
        out: list[tuple] = []
        for owner, at, (x, y, z) in zip(zip(batch.user_id, batch.stretch), times, place):
            if owner != stretch:
                out += closed(tracks)
                stretch, tracks = owner, []
            if ended := [t for t in tracks if at - t[1] > PAUSE_SECONDS * 1_000_000]:
                out += closed(ended)
                tracks = [t for t in tracks if at - t[1] <= PAUSE_SECONDS * 1_000_000]
            best, nearest = None, math.inf
            # Tracks are held by start, so the first of those equally near is the oldest.
            for track in tracks:
                chord = math.dist((x, y, z), track[2:5])
                if chord < nearest and 2 * EARTH_RADIUS_M * math.asin(min(1.0, chord / 2)) <= (at - track[1]) / 1e6 * TOP_SPEED:
                    best, nearest = track, chord
            if best is None:
                tracks.append([at, at, x, y, z, 1])
            else:
                best[1:] = at, x, y, z, best[5] + 1
        yield pd.DataFrame(out, columns=["user_id", "stretch", "started_at", "ended_at", "reports"])
    yield pd.DataFrame(closed(tracks), columns=["user_id", "stretch", "started_at", "ended_at", "reports"])


def tracks_of(positions: DataFrame) -> DataFrame:
    """Tracks in ``positions`` (user_id, produced_at, latitude, longitude), one row each.

    Each report of a vessel id goes on the track whose last place is nearest, among those
    that ended at most an hour before and that a ship at top speed can have come from; the
    oldest of equally near ones.  Without one it starts a track.  ``overlapping_tracks``
    counts the other tracks of the id that share time with this one.

    A pause of over an hour ends all tracks of an id, so what lies between two pauses is
    looked at on its own.  Where each report can follow the one before, that is one track
    and needs only an aggregation; the others are read in order, holding their open tracks.
    """
    steps = _stretches(positions)
    runs = steps.groupBy("user_id", "stretch").agg(
        F.max("produced_at").alias("ended_at"), F.count("*").alias("reports"), F.bool_or("leaps").alias("tangled"))
    plain = runs.where("NOT tangled").select("user_id", F.col("stretch").alias("started_at"), "ended_at", "reports", F.lit(0).cast("long").alias("overlapping_tracks"))
    tangled = (
        steps.drop("leaps").join(runs.where("tangled").select("user_id", "stretch"), ["user_id", "stretch"])
        .repartition("user_id", "stretch").sortWithinPartitions("user_id", "stretch", "produced_at").mapInPandas(_untangled, _TRACKS)
    )
    # Other tracks that have started when a track ends, without those that had ended when it started.
    so_far = Window.partitionBy("user_id", "stretch").orderBy("at", "is_end")
    ends = (
        tangled.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("is_end")).withColumn("at", F.when(F.col("is_end"), F.col("ended_at")).otherwise(F.col("started_at")))
        .withColumn("others", F.when(F.col("is_end"), F.count_if(~F.col("is_end")).over(so_far) - 1).otherwise(-F.count_if("is_end").over(so_far)))
    )
    counted = ends.groupBy("user_id", "started_at", "ended_at", "reports").agg(F.sum("others").alias("overlapping_tracks"))
    return plain.unionByName(counted)


def untangled_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks of all vessel ids, from the latest version of each report; ids with overlapping ones are used by several ships."""
    return tracks_of(staged_positions(read_raw(spark, tables_dir)))
