"""Feed and fleet monitoring: rejected input per hour, vessels that went silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.timekeys import hour_start, to_ts
from wakeline.plans.last_position import VALUE_COLUMNS, last_position, last_position_sql
from wakeline.plans.staging import staged_sql, staged_values
from wakeline.sources.feed import classify_envelopes, read_envelopes
from wakeline.sources.tables import read_raw
from wakeline.sources.topic import classify_records, read_records

REASONS = ("malformed", "incomplete", "mistyped")


def reject_counts(classified: DataFrame, source: str, time_col: str, reason_col: str) -> DataFrame:
    """Per hour of ``time_col``: records seen and records rejected for each reason."""
    reason = F.col(reason_col)
    return (classified.groupBy(F.lit(source).alias("source"), hour_start(time_col).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 *[F.count_if(reason == r).cast("bigint").alias(r) for r in REASONS]))


def reject_reasons_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine volume per source (topic, feed) and hour, split by reason.

    Topic records are counted by broker time, feed envelopes (position
    reports and unparseable lines; other message types are not input) by
    capture time.  A sudden share of 'malformed' points at the transport, of
    'mistyped' or 'incomplete' at a producer change.
    """
    topic_part = reject_counts(classify_records(read_records(spark, tables_dir)),
                               "topic", "msg_ts", "reject_reason")
    feed_part = reject_counts(classify_envelopes(read_envelopes(spark, tables_dir)),
                              "feed", "captured_at", "reason")
    return topic_part.unionByName(feed_part)


def silent_vessels(last: DataFrame, as_of: str | None = None, hours: int = 6) -> DataFrame:
    """Vessels whose last report is more than ``hours`` before ``as_of``, with how long they are silent."""
    now = to_ts(as_of)
    silent_for = (F.unix_micros(now) - F.unix_micros(F.col("last_seen_at"))) / F.lit(3_600_000_000)
    return (last.where(F.col("last_seen_at") < now - F.expr(f"INTERVAL {hours} HOURS"))
            .select("user_id", "last_seen_at", "latitude", "longitude",
                    silent_for.cast("double").alias("silent_hours")))


def stale_vessels(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-04 18:00:00",
                  hours: int = 6) -> DataFrame:
    """Vessels silent for more than ``hours`` at ``as_of``, from the full last-position build."""
    return silent_vessels(last_position(staged_values(read_raw(spark, tables_dir), *VALUE_COLUMNS)), as_of, hours)


# The same results as SQL (DuckDB dialect), used to check the jobs.

STALE_VESSELS_SQL = f"""
SELECT user_id, last_seen_at, latitude, longitude,
       (epoch_us(TIMESTAMPTZ '2024-03-04 18:00:00+00') - epoch_us(last_seen_at)) / 3600000000.0 AS silent_hours
FROM ({last_position_sql(staged_sql(columns=VALUE_COLUMNS))})
WHERE last_seen_at < TIMESTAMPTZ '2024-03-04 12:00:00+00'"""
