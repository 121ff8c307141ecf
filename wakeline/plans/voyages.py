"""Voyages: what a vessel sails between two stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import metres_between
from wakeline.functions.sentinels import sentinel_to_null
from wakeline.operators.sequence import with_previous
from wakeline.plans.traffic import staged_positions
from wakeline.sources.tables import read_raw

# Speed in knots from which a vessel is under way.
MOVING_KNOTS = 0.5


def voyages_of(positions: DataFrame, moving_knots: float = MOVING_KNOTS, pause: str = "10 minutes") -> DataFrame:
    """Voyages in ``positions`` (user_id, produced_at, latitude, longitude, sog).

    A voyage is a longest run of moving reports, each at most ``pause`` after the moving
    report before it; slow reports in between do not end it.  Whatever the navigational
    status says, only speed counts, and an unknown speed is not moving.

    Runs are built within a vessel's days.  What crosses midnight is joined from one row per run.
    """
    here = F.struct("produced_at", "latitude", "longitude")
    moving = with_previous(positions.where(sentinel_to_null("sog").cast("double") >= moving_knots).drop("sog"),
                           ["produced_at", "latitude", "longitude"])
    goes_on = F.coalesce(F.col("produced_at") <= F.col("before.produced_at") + F.expr(f"INTERVAL {pause}"), F.lit(False))
    sailed: Column = metres_between(F.col("before.latitude"), F.col("before.longitude"), F.col("latitude"), F.col("longitude"))
    steps = moving.withColumn("starts", (~goes_on).cast("int")).withColumn("metres", F.when(goes_on, sailed).otherwise(0.0))
    run = F.sum("starts").over(Window.partitionBy("user_id", "day").orderBy("produced_at"))
    pieces = steps.withColumn("run", run).groupBy("user_id", "day", "run").agg(
        F.min(here).alias("first"), F.max(here).alias("last"), F.sum("metres").alias("metres"),
        F.count("*").alias("reports"), F.max("starts").alias("starts"))
    voyage = F.sum("starts").over(Window.partitionBy("user_id").orderBy("first.produced_at"))
    return (
        pieces.withColumn("voyage", voyage).groupBy("user_id", "voyage")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("metres").alias("distance_m"), F.sum("reports").alias("moving_reports"))
        .select("user_id", F.col("first.produced_at").alias("departed_at"), F.col("last.produced_at").alias("arrived_at"),
                F.col("first.latitude").alias("from_latitude"), F.col("first.longitude").alias("from_longitude"),
                F.col("last.latitude").alias("to_latitude"), F.col("last.longitude").alias("to_longitude"), "distance_m", "moving_reports")
    )


def voyages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voyages of all vessels, from the latest version of each report."""
    return voyages_of(staged_positions(read_raw(spark, tables_dir), "sog"))


# --------------------------------------------------------------------------------------
# The same result as SQL (DuckDB dialect), used to check the job.

VOYAGES_SQL = """
WITH staged AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, produced_at ORDER BY consumed_at DESC, latitude DESC, longitude DESC, sog DESC) AS version
  FROM position_reports),
moving AS (
  SELECT user_id, produced_at, latitude, longitude, radians(latitude) AS lat, radians(longitude) AS lon
  FROM staged WHERE version = 1 AND latitude <> 91 AND longitude <> 181 AND sog >= 0.5 AND sog <> 102.3::FLOAT),
steps AS (
  SELECT *, lag(produced_at) OVER line AS before, lag(lat) OVER line AS lat0, lag(lon) OVER line AS lon0
  FROM moving WINDOW line AS (PARTITION BY user_id ORDER BY produced_at)),
runs AS (
  SELECT *, coalesce(produced_at <= before + INTERVAL 10 MINUTES, false) AS goes_on,
         sum(CASE WHEN produced_at <= before + INTERVAL 10 MINUTES THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY produced_at) AS voyage
  FROM steps)
SELECT user_id, min(produced_at) AS departed_at, max(produced_at) AS arrived_at,
       arg_min(latitude, produced_at) AS from_latitude, arg_min(longitude, produced_at) AS from_longitude,
       arg_max(latitude, produced_at) AS to_latitude, arg_max(longitude, produced_at) AS to_longitude,
       sum(CASE WHEN goes_on THEN 2 * 6371000.0 * asin(sqrt(least(1, sin((lat - lat0) / 2) ** 2 + cos(lat) * cos(lat0) * sin((lon - lon0) / 2) ** 2))) ELSE 0 END) AS distance_m,
       count(*) AS moving_reports
FROM runs GROUP BY user_id, voyage"""
