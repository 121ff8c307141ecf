"""Alarms for vessels that have gone silent, from a stream of raw deliveries in any order.

What a stream remembers of a vessel are its stretches: times from one report to another
between which it was never silent for longer than allowed.  The silences are the gaps
between them.  New reports are stretches too, and joining stretches gives the same result
in whatever order and however often they come, so late reports shorten, split or withdraw
an alarm, and a repeated batch changes nothing.

A vessel is silent at the newest report time of any vessel, so each batch raises the
alarms that have become due, also of vessels that it does not mention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.timekeys import hour_start
from wakeline.session import checkpoint_root
from wakeline.sources.tables import is_complete, read_current, table_exists, write_unpartitioned
from wakeline.streaming.batches import AfterBatch, each_batch, start

# Hours without a report after which an alarm is due.
SILENT_HOURS = 6
STRETCH_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("heard_from", T.TimestampType()),
    T.StructField("heard_until", T.TimestampType()),
])


def join_stretches(stretches: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """``stretches`` of each vessel, with those joined that overlap or are at most ``hours`` apart."""
    by_start = Window.partitionBy("user_id").orderBy("heard_from", "heard_until")
    before = F.max("heard_until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("heard_from") > before + F.expr(f"INTERVAL {hours} HOURS"), F.lit(False))
    return (
        stretches.withColumn("_apart", apart.cast("int"))
        .withColumn("_stretch", F.sum("_apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "_stretch").agg(F.min("heard_from").alias("heard_from"), F.max("heard_until").alias("heard_until"))
        .drop("_stretch")
    )


def stretches_of(reports: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """The stretches of ``reports`` (user_id, produced_at).

    Reports of one clock hour are never further apart than ``hours``, so they are first
    reduced to one row per vessel and hour, before anything is shuffled.
    """
    hourly = reports.groupBy("user_id", hour_start("produced_at").alias("_hour")).agg(
        F.min("produced_at").alias("heard_from"), F.max("produced_at").alias("heard_until"))
    return join_stretches(hourly.drop("_hour"), hours)


def alarms_of(stretches: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """One alarm per silence of more than ``hours``; ``heard_again_at`` is NULL while it lasts."""
    newest = stretches.agg(F.max("heard_until").alias("_newest"))
    following = F.lead("heard_from").over(Window.partitionBy("user_id").orderBy("heard_from"))
    return (
        stretches.select("user_id", F.col("heard_until").alias("silent_from"), following.alias("heard_again_at"))
        .join(F.broadcast(newest))  # a single row
        .where(F.col("heard_again_at").isNotNull() | (F.col("_newest") > F.col("silent_from") + F.expr(f"INTERVAL {hours} HOURS")))
        .drop("_newest")
    )


def alarm_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to tell those on watch when alarms turn from ``before`` to ``after``.

    ``change`` is 'raised' (new, the vessel may have returned since), 'closed' (the vessel
    returned), 'corrected' (it returned at another time than told) or 'withdrawn' (there was
    no such silence).
    """
    old, new = F.col("old.silent_from"), F.col("new.silent_from")
    change = (F.when(old.isNull(), "raised").when(new.isNull(), "withdrawn")
              .when(F.col("old.heard_again_at").isNull(), "closed").otherwise("corrected"))
    return (
        before.alias("old").join(after.alias("new"), ["user_id", "silent_from"], "full_outer")
        .where(old.isNull() | new.isNull() | ~F.col("old.heard_again_at").eqNullSafe(F.col("new.heard_again_at")))
        .select("user_id", "silent_from", F.col("new.heard_again_at").alias("heard_again_at"), change.alias("change"))
    )


def _stretches_path(root: str) -> str:
    return f"{root}/stretches"


def _stored_stretches(spark: SparkSession, root: str) -> DataFrame:
    path = _stretches_path(root)
    return read_current(spark, path, STRETCH_SCHEMA) if table_exists(spark, path) else spark.createDataFrame([], STRETCH_SCHEMA)


def read_alarms(spark: SparkSession, root: str, hours: int = SILENT_HOURS) -> DataFrame:
    """All alarms of the stream at ``root`` as of its last batch."""
    return alarms_of(_stored_stretches(spark, root), hours)


def watch_batch(reports: DataFrame, batch_id: int, root: str, hours: int = SILENT_HOURS) -> None:
    """Add one micro-batch of reports and write the changes of alarms that it brings.

    Changes are written before the stretches.  If the batch breaks off in between, its
    repetition finds the same changes; complete ones are left as they are, so a change
    is neither lost nor told twice.
    """
    spark = reports.sparkSession
    checkpoint_root(spark)
    stored = _stored_stretches(spark, root)
    merged = join_stretches(stored.unionByName(stretches_of(reports, hours)), hours).checkpoint()
    changes = f"{root}/changes/batch_id={batch_id}"
    if not is_complete(spark, changes):
        (alarm_changes(alarms_of(stored, hours), alarms_of(merged, hours))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(changes))
    write_unpartitioned(merged, _stretches_path(root), ["user_id", "heard_from"])


def start_silence_watch(reports: DataFrame, root: str, hours: int = SILENT_HOURS, available_now: bool = False,
                        processing_time: str | None = None, after_batch: AfterBatch | None = None) -> StreamingQuery:
    """Watch a stream of reports (user_id, produced_at) for silent vessels.

    ``root`` holds all that belongs to the watch: ``changes`` (one folder per batch, to be
    read as a stream by whoever sends the alarms), the stretches, and the checkpoint.
    """
    writer = each_batch(reports.select("user_id", "produced_at"), lambda batch, batch_id: watch_batch(batch, batch_id, root, hours), after_batch)
    return start(writer, f"{root}/checkpoint", available_now, processing_time)


# --------------------------------------------------------------------------------------
# The alarms over a whole table as SQL (DuckDB dialect), used to check the stream.

SILENCE_ALARMS_SQL = """
WITH times AS (SELECT DISTINCT user_id, produced_at FROM position_reports),
steps AS (SELECT user_id, produced_at AS silent_from, lead(produced_at) OVER (PARTITION BY user_id ORDER BY produced_at) AS heard_again_at FROM times)
SELECT * FROM steps
WHERE coalesce(heard_again_at, (SELECT max(produced_at) FROM times)) > silent_from + INTERVAL 6 HOURS"""
