"""Traffic analyses over staged positions: heat map, anchorage visits, close encounters; and gaps of intake and refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import EARTH_RADIUS_M, boxes_of_set, metres_between
from wakeline.functions.timekeys import hour_start, to_ts
from wakeline.operators.sequence import with_previous
from wakeline.plans.refresh import Warehouse, run_schedule, slice_partitions
from wakeline.plans.activity import read_activity
from wakeline.schemas import REPORT_KEY
from wakeline.session import new_work_dir
from wakeline.sources.tables import read_input, read_raw

# Runs of a refresh that did not keep its schedule.
IRREGULAR_RUNS = tuple(f"2024-03-04 {t}:00" for t in ("06:30", "07:15", "12:30", "15:10", "16:10", "21:40", "23:20"))


def staged_positions(raw: DataFrame, *more: str) -> DataFrame:
    """(user_id, produced_at, latitude, longitude, ``more``) of the latest version of each report, known positions only."""
    position = F.struct("latitude", "longitude", *more)
    return (
        raw.groupBy(*REPORT_KEY).agg(F.max_by(position, F.struct("consumed_at", position)).alias("at"))
        .select(*REPORT_KEY, "at.*").where("latitude != 91 AND longitude != 181")
    )


def traffic_by_cell(positions: DataFrame) -> DataFrame:
    """Reports and vessels per cell of 0.01 degrees and hour of the day.

    Coordinates become decimals first, so a value on a border belongs to the cell that starts there.
    """
    def cell(column: str) -> Column:
        return F.floor(F.round(column, 6).cast("decimal(12,6)") * 100).cast("int").alias(f"cell_{column[:3]}")

    return (
        positions.select(cell("latitude"), cell("longitude").alias("cell_lon"), F.hour("produced_at").alias("hour_of_day"), "user_id")
        .groupBy("cell_lat", "cell_lon", "hour_of_day", "user_id").agg(F.count("*").alias("n"))
        .groupBy("cell_lat", "cell_lon", "hour_of_day").agg(F.sum("n").alias("reports"), F.count("*").alias("vessels"))
    )


def visits(positions: DataFrame, boxes: list, silence: str = "1 hour") -> DataFrame:
    """Runs of consecutive reports of a vessel inside a box, none more than ``silence`` after the one before.

    ``boxes`` are (box_id, corner, opposite corner).  Reports are ordered within
    a vessel's days; what crosses midnight is joined from one row per day and
    one per run, so a vessel with many reports is never in one task.
    """
    sides = [f"named_struct('id', {i}, 's', {min(a[0], b[0])!r}D, 'n', {max(a[0], b[0])!r}D, 'w', {min(a[1], b[1])!r}D, 'e', {max(a[1], b[1])!r}D)" for i, a, b in boxes]
    if not sides:
        return positions.select(F.lit(0).alias("box_id"), "user_id", F.col("produced_at").alias("entered_at"),
                                F.col("produced_at").alias("last_inside_at"), F.lit(0).cast("long").alias("reports")).limit(0)
    here = lambda point: F.transform(F.filter(F.expr(f"array({', '.join(sides)})"), lambda b: point["latitude"].between(b["s"], b["n"]) & point["longitude"].between(b["w"], b["e"])), lambda b: b["id"])
    inside = (
        with_previous(positions, ["produced_at", "latitude", "longitude"])
        .withColumn("boxes_before", F.when(F.col("before.produced_at") >= F.col("produced_at") - F.expr(f"INTERVAL {silence}"), here(F.col("before"))))
        .select("user_id", "day", "produced_at", "boxes_before", F.explode(here(F.struct("latitude", "longitude"))).alias("box_id"))
        .withColumn("starts", (~F.coalesce(F.array_contains("boxes_before", F.col("box_id")), F.lit(False))).cast("int"))
    )
    run = F.sum("starts").over(Window.partitionBy("box_id", "user_id", "day").orderBy("produced_at"))
    pieces = inside.withColumn("run", run).groupBy("box_id", "user_id", "day", "run").agg(
        F.min("produced_at").alias("first"), F.max("produced_at").alias("last"), F.count("*").alias("n"), F.max("starts").alias("starts"))
    visit = F.sum("starts").over(Window.partitionBy("box_id", "user_id").orderBy("first"))
    return (
        pieces.withColumn("visit", visit).groupBy("box_id", "user_id", "visit")
        .agg(F.min("first").alias("entered_at"), F.max("last").alias("last_inside_at"), F.sum("n").alias("reports")).drop("visit")
    )


def encounters(positions: DataFrame, metres: float = 1852.0, seconds: int = 10) -> DataFrame:
    """Pairs of vessels within ``metres`` and ``seconds`` of each other, with their least distance per hour.

    Every report lies in one cell of time and place, and looks for partners in
    all cells that its reach touches.  Cells are a few times as wide as the reach.
    """
    reach = metres / EARTH_RADIUS_M * 180 / 3.141592653589793 * 1.0001
    band = lambda lat: F.floor(lat / (3 * reach)).cast("int")
    # Longitudes per band: degrees of one reach where the band and its neighbours are narrowest, and whole cells round the globe.
    width = lambda b: reach / F.greatest(F.cos(F.radians(F.least(F.lit(89.9), (F.greatest(F.abs(b), F.abs(b + 1)) + 1) * 3 * reach))), F.lit(0.001))
    cells = lambda b: F.greatest(F.lit(1), F.floor(360 / (3 * width(b)))).cast("int")
    column = lambda lon, b: F.pmod(F.floor((lon + 180) * cells(b) / 360).cast("int"), cells(b))
    period = lambda micros: F.floor(micros / (6e6 * seconds)).cast("long")
    own = positions.withColumn("t", F.unix_micros("produced_at")).withColumn("band", band(F.col("latitude")))
    rows = own.select(period(F.col("t")).alias("p"), "band", column(F.col("longitude"), F.col("band")).alias("c"),
                      *[F.col(c).alias(f"{c}_b") for c in ("user_id", "t", "latitude", "longitude")])
    looks = (
        own.withColumn("p", F.explode(F.array_distinct(F.array(period(F.col("t")), period(F.col("t") - int(seconds * 1e6))))))
        .withColumn("band", F.explode(F.array_distinct(F.array(band(F.col("latitude") - reach), band(F.col("latitude") + reach)))))
        .withColumn("c", F.explode(F.array_distinct(F.array(*[column(F.col("longitude") + k * width(F.col("band")), F.col("band")) for k in (-1, 0, 1)]))))
        .select("p", "band", "c", "user_id", "t", "produced_at", "latitude", "longitude")
    )
    # The later report looks back; of two at the same time, the one of the larger id.
    back = (F.col("t") > F.col("t_b")) | ((F.col("t") == F.col("t_b")) & (F.col("user_id") > F.col("user_id_b")))
    return (
        looks.join(rows, ["p", "band", "c"]).where((F.col("user_id") != F.col("user_id_b")) & back & (F.col("t") - F.col("t_b") <= int(seconds * 1e6)))
        .withColumn("metres", metres_between(*map(F.col, ("latitude", "longitude", "latitude_b", "longitude_b")))).where(F.col("metres") <= metres)
        .groupBy(F.least("user_id", "user_id_b").alias("vessel_a"), F.greatest("user_id", "user_id_b").alias("vessel_b"), hour_start("produced_at").alias("hour"))
        .agg(F.min("metres").alias("closest_m"))
    )


def outages(raw: DataFrame, minutes: int = 15) -> DataFrame:
    """Stretches of more than ``minutes`` without any consumed report, and the reports first consumed after each.

    Neighbouring times are compared within each hour, and between hours by one row per hour.
    """
    times = raw.select("consumed_at", hour_start("consumed_at").alias("hour")).distinct()
    within = times.select(F.lag("consumed_at").over(Window.partitionBy("hour").orderBy("consumed_at")).alias("silent_from"), F.col("consumed_at").alias("silent_until"))
    hours = times.groupBy("hour").agg(F.min("consumed_at").alias("first"), F.max("consumed_at").alias("last"))
    between = hours.select(F.lag("last").over(Window.orderBy("hour")).alias("silent_from"), F.col("first").alias("silent_until"))
    silent = within.unionByName(between).where(F.col("silent_until") > F.col("silent_from") + F.expr(f"INTERVAL {minutes} MINUTES"))
    by_hour = silent.withColumn("hour", F.explode(F.sequence(hour_start("silent_from"), hour_start("silent_until"), F.expr("INTERVAL 1 HOUR"))))
    held = (
        raw.select(*REPORT_KEY, "consumed_at", hour_start("produced_at").alias("hour")).join(by_hour, "hour")
        .where("silent_from < produced_at AND produced_at < silent_until")
        .groupBy("silent_from", "silent_until", *REPORT_KEY).agg(F.min("consumed_at").alias("first"))
        .where("first >= silent_until").groupBy("silent_from").agg(F.count("*").alias("held"))
    )
    return silent.join(held, "silent_from", "left").select("silent_from", "silent_until", F.coalesce("held", F.lit(0)).cast("long").alias("reports_held_back"))


def completeness_gaps(activity: DataFrame, checked_at: str) -> DataFrame:
    """Vessel-hours still marked incomplete although the hour after them has ended at ``checked_at``."""
    over = F.col("hour") + F.expr("INTERVAL 2 HOURS") <= to_ts(checked_at)
    return activity.where(~F.col("is_complete") & over).select("user_id", "hour", "messages_count")


# --------------------------------------------------------------------------------------
# Jobs over a tables folder.

def traffic_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_by_cell(staged_positions(read_raw(spark, tables_dir)))


def area_visits(spark: SparkSession, tables_dir: str, box_set: str = "anchorage") -> DataFrame:
    boxes = boxes_of_set(read_input(spark, tables_dir, "bounding_boxes"), box_set)
    return visits(staged_positions(read_raw(spark, tables_dir)), boxes)


def close_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounters(staged_positions(read_raw(spark, tables_dir)))


def ingest_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outages(read_raw(spark, tables_dir))


def activity_completeness_gaps(spark: SparkSession, tables_dir: str, runs: tuple[str, ...] = IRREGULAR_RUNS) -> DataFrame:
    """Hours that a refresh with irregular runs left incomplete, as seen after its last run."""
    wh = Warehouse(new_work_dir(spark, "completeness-gaps"))
    run_schedule(spark, read_raw(spark, tables_dir), wh, list(runs), ("staging", "activity"), slice_partitions(spark))
    return completeness_gaps(read_activity(spark, wh.activity), runs[-1])
