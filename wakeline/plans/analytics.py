"""Analytical queries over staged reports and last positions.

All are single DataFrame plans over the staged rows: per-vessel and per-day
rollups, track replay, area membership, lag percentiles and approximate
distinct vessel counts.  Aggregations are partial before their shuffle, and
area predicates are literal ranges the Parquet scan can use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import DEFAULT_BOX, box_contains, boxes_of_set, in_any_box, within_boxes
from wakeline.functions.labels import status_label, status_label_sql
from wakeline.functions.timekeys import hour_start, to_ts
from wakeline.plans.last_position import VALUE_COLUMNS, last_position, last_position_sql
from wakeline.plans.staging import staged_lags, staged_sql, staged_values
from wakeline.sources.tables import read_input, read_raw


SPEED, PLACE, SENTINEL_COLUMNS = ["sog"], ["latitude", "longitude"], ["cog", "sog", "true_heading", "rate_of_turn"]


def _staged(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return staged_values(read_raw(spark, tables_dir), *columns)


def sentinel_rates(staged: DataFrame) -> DataFrame:
    """Per vessel: staged reports and how many lack course, speed, heading or rate of turn."""
    return (staged.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_if(F.col("cog").isNull()).cast("bigint").alias("null_cog"),
                 F.count_if(F.col("sog").isNull()).cast("bigint").alias("null_sog"),
                 F.count_if(F.col("true_heading").isNull()).cast("bigint").alias("null_heading"),
                 F.count_if(F.col("rate_of_turn").isNull()).cast("bigint").alias("null_rate_of_turn")))


def coordinate_issues(staged: DataFrame, area=(DEFAULT_BOX,)) -> DataFrame:
    """Staged rows whose position is unavailable (91 / 181) or outside the area."""
    unavailable = (F.col("latitude") == 91) | (F.col("longitude") == 181)
    issue = F.when(unavailable, "unavailable").when(~in_any_box(area), "outside_area")
    return (staged.select("user_id", "produced_at", "latitude", "longitude", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def daily_activity(staged: DataFrame) -> DataFrame:
    """Per vessel and UTC day: reports, mean/min/max speed, first and last report time."""
    return (staged.groupBy("user_id", F.to_date("produced_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages_count"),
                 F.avg("sog").alias("avg_speed"),
                 F.min("sog").alias("min_speed"),
                 F.max("sog").alias("max_speed"),
                 F.min("produced_at").alias("first_seen_at"),
                 F.max("produced_at").alias("last_seen_at")))


def track(staged: DataFrame, user_id: str, start: str, end: str) -> DataFrame:
    """One vessel's staged positions in [start, end), in time order."""
    return (staged.where((F.col("user_id") == user_id)
                         & (F.col("produced_at") >= to_ts(start)) & (F.col("produced_at") < to_ts(end)))
            .select("produced_at", "latitude", "longitude", "sog", "cog", "true_heading",
                    "navigational_status")
            .orderBy("produced_at"))


def vessels_in_boxes(last: DataFrame, boxes) -> DataFrame:
    """(box, vessel) pairs whose last position lies in the box; one row per box a vessel is in.

    The box list is a small checked literal list: each row gets the array of
    boxes containing it and is exploded, one pass and no join.
    """
    hits = F.array(*[F.when(box_contains(F.col("latitude"), F.col("longitude"), a, b),
                            F.lit(box_id).cast("int"))
                     for box_id, a, b in boxes]) if boxes else F.array().cast("array<int>")
    return (last.select(F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("box_id"),
                        "user_id", "latitude", "longitude", "last_seen_at"))


def lag_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour of event time: staged rows and approximate p50 / p95 / p99 of the lag.

    ``percentile_approx`` keeps a bounded-size sketch per group (relative rank
    error 1 / accuracy), merged across tasks, so a busy hour never has to be
    sorted or collected as a whole.
    """
    q = F.percentile_approx("pipeline_lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (staged.groupBy(hour_start("produced_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("hour", "rows",
                    F.col("q")[0].cast("bigint").alias("lag_p50"),
                    F.col("q")[1].cast("bigint").alias("lag_p95"),
                    F.col("q")[2].cast("bigint").alias("lag_p99")))


def approx_vessels(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour: exact distinct report keys and an estimated distinct vessel count.

    The vessel count is a HyperLogLog++ sketch (relative standard deviation
    ``rsd``), merged across tasks.  Keys are counted exactly in two partial
    aggregation levels: (hour, key) first, then hour.
    """
    hourly = raw.select(hour_start("produced_at").alias("hour"), "user_id", "produced_at")
    keys = hourly.distinct()
    return (keys.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.approx_count_distinct("user_id", rsd).alias("vessels")))


# --------------------------------------------------------------------------------------
# Jobs over a tables folder.

def sentinel_rates_by_vessel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentinel_rates(_staged(spark, tables_dir, SENTINEL_COLUMNS))


def invalid_coordinates(spark: SparkSession, tables_dir: str, box_set: str = "default") -> DataFrame:
    boxes = boxes_of_set(read_input(spark, tables_dir, "bounding_boxes"), box_set)
    return coordinate_issues(_staged(spark, tables_dir, PLACE), [(a, b) for _, a, b in boxes])


def daily_vessel_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_activity(_staged(spark, tables_dir, SPEED))


def vessel_track(spark: SparkSession, tables_dir: str, user_id: str = "271999137",
                 start: str = "2024-02-10 00:00:00", end: str = "2024-02-11 00:00:00") -> DataFrame:
    return track(_staged(spark, tables_dir, VALUE_COLUMNS), user_id, start, end)


def vessels_in_box_latest(spark: SparkSession, tables_dir: str, box_set: str = "anchorage") -> DataFrame:
    boxes = boxes_of_set(read_input(spark, tables_dir, "bounding_boxes"), box_set)
    return vessels_in_boxes(last_position(_staged(spark, tables_dir, VALUE_COLUMNS)), boxes)


def lag_quantiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lag_quantiles(staged_lags(read_raw(spark, tables_dir)))


def approx_vessels_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_vessels(read_raw(spark, tables_dir))


def bbox_filter(spark: SparkSession, tables_dir: str, box_set: str = "strait") -> DataFrame:
    """Raw reports inside any box of ``box_set``; a report inside several boxes stays once."""
    boxes = boxes_of_set(read_input(spark, tables_dir, "bounding_boxes"), box_set)
    return within_boxes(read_raw(spark, tables_dir), [(a, b) for _, a, b in boxes])


def status_label_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct status code of the raw table with its label."""
    codes = read_raw(spark, tables_dir).select("navigational_status").distinct()
    return codes.select("navigational_status", status_label("navigational_status").alias("label"))


# --------------------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect), used to check the jobs.

SENTINEL_RATES_BY_VESSEL_SQL = f"""
SELECT user_id, count(*) AS reports, count(*) FILTER (WHERE cog IS NULL) AS null_cog,
       count(*) FILTER (WHERE sog IS NULL) AS null_sog,
       count(*) FILTER (WHERE true_heading IS NULL) AS null_heading,
       count(*) FILTER (WHERE rate_of_turn IS NULL) AS null_rate_of_turn
FROM ({staged_sql(columns=SENTINEL_COLUMNS)}) GROUP BY user_id"""


def _box_sql(box_set: str) -> str:
    return f"""(SELECT * FROM bounding_boxes WHERE box_set = '{box_set}')"""


INVALID_COORDINATES_SQL = f"""
WITH s AS ({staged_sql(columns=PLACE)}), b AS {_box_sql('default')}
SELECT user_id, produced_at, latitude, longitude,
       CASE WHEN latitude = 91 OR longitude = 181 THEN 'unavailable' ELSE 'outside_area' END AS issue
FROM s WHERE latitude = 91 OR longitude = 181 OR NOT EXISTS (
  SELECT 1 FROM b WHERE s.latitude BETWEEN least(corner_a_lat, corner_b_lat) AND greatest(corner_a_lat, corner_b_lat)
                    AND s.longitude BETWEEN least(corner_a_lon, corner_b_lon) AND greatest(corner_a_lon, corner_b_lon))"""

DAILY_VESSEL_ACTIVITY_SQL = f"""
SELECT user_id, CAST(produced_at AS DATE) AS day, count(*) AS messages_count, avg(sog) AS avg_speed,
       min(sog) AS min_speed, max(sog) AS max_speed, min(produced_at) AS first_seen_at,
       max(produced_at) AS last_seen_at
FROM ({staged_sql(columns=SPEED)}) GROUP BY ALL"""

VESSEL_TRACK_SQL = f"""
SELECT produced_at, latitude, longitude, sog, cog, true_heading, navigational_status
FROM ({staged_sql(columns=VALUE_COLUMNS)})
WHERE user_id = '271999137' AND produced_at >= TIMESTAMPTZ '2024-02-10 00:00:00+00'
  AND produced_at < TIMESTAMPTZ '2024-02-11 00:00:00+00'
ORDER BY produced_at"""

VESSELS_IN_BOX_LATEST_SQL = f"""
WITH l AS ({last_position_sql(staged_sql(columns=VALUE_COLUMNS))}), b AS {_box_sql('anchorage')}
SELECT b.box_id, l.user_id, l.latitude, l.longitude, l.last_seen_at
FROM l JOIN b ON l.latitude BETWEEN least(corner_a_lat, corner_b_lat) AND greatest(corner_a_lat, corner_b_lat)
             AND l.longitude BETWEEN least(corner_a_lon, corner_b_lon) AND greatest(corner_a_lon, corner_b_lon)"""

BBOX_FILTER_SQL = f"""
WITH b AS {_box_sql('strait')}
SELECT * FROM position_reports p WHERE latitude <> 91 AND longitude <> 181 AND EXISTS (
  SELECT 1 FROM b WHERE p.latitude BETWEEN least(corner_a_lat, corner_b_lat) AND greatest(corner_a_lat, corner_b_lat)
                    AND p.longitude BETWEEN least(corner_a_lon, corner_b_lon) AND greatest(corner_a_lon, corner_b_lon))"""

STATUS_LABEL_SQL = f"""
SELECT navigational_status, {status_label_sql('navigational_status')} AS label
FROM (SELECT DISTINCT navigational_status FROM position_reports)"""
