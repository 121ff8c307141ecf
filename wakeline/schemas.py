"""Explicit schemas of every layer: one StructType per table, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw position reports as landed from the topic (no column may be NULL).
RAW_SCHEMA = T.StructType([
    T.StructField("produced_at", T.TimestampType()),
    T.StructField("consumed_at", T.TimestampType()),
    T.StructField("message_id", T.ShortType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("position_accuracy", T.BooleanType()),
    T.StructField("raim", T.BooleanType()),
    T.StructField("timestamp", T.ShortType()),
    T.StructField("cog", T.FloatType()),
    T.StructField("sog", T.FloatType()),
    T.StructField("true_heading", T.IntegerType()),
    T.StructField("rate_of_turn", T.ShortType()),
    T.StructField("navigational_status", T.ShortType()),
    T.StructField("special_manoeuvre_indicator", T.ShortType()),
])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# The 13 report fields carried by a topic message besides produced_at.
REPORT_FIELDS = [c for c in RAW_COLUMNS if c not in ("produced_at", "consumed_at")]
# Columns of a report without the ingest clock: what a topic message holds.
WIRE_COLUMNS = ["produced_at"] + REPORT_FIELDS

REPORT_KEY = ["user_id", "produced_at"]

# Staged reports: one row per report key, sentinels as NULL, lag added.
STAGED_SCHEMA = T.StructType([
    T.StructField("produced_at", T.TimestampType()),
    T.StructField("consumed_at", T.TimestampType()),
    T.StructField("pipeline_lag_ms", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("position_accuracy", T.BooleanType()),
    T.StructField("raim", T.BooleanType()),
    T.StructField("utc_second", T.ShortType()),
    T.StructField("message_id", T.ShortType()),
    T.StructField("navigational_status", T.ShortType()),
    T.StructField("special_manoeuvre_indicator", T.ShortType()),
    T.StructField("cog", T.FloatType()),
    T.StructField("sog", T.FloatType()),
    T.StructField("true_heading", T.IntegerType()),
    T.StructField("rate_of_turn", T.ShortType()),
])
STAGED_COLUMNS = [f.name for f in STAGED_SCHEMA.fields]

# Hourly activity per vessel.
ACTIVITY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("messages_count", T.LongType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("min_speed", T.FloatType()),
    T.StructField("max_speed", T.FloatType()),
    T.StructField("is_complete", T.BooleanType()),
])
ACTIVITY_COLUMNS = [f.name for f in ACTIVITY_SCHEMA.fields]
ACTIVITY_KEY = ["user_id", "hour"]

# Last known position per vessel.
LAST_POSITION_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("sog", T.FloatType()),
    T.StructField("cog", T.FloatType()),
    T.StructField("navigational_status", T.ShortType()),
    T.StructField("true_heading", T.IntegerType()),
    T.StructField("last_seen_at", T.TimestampType()),
    T.StructField("total_messages", T.LongType()),
])
LAST_POSITION_COLUMNS = [f.name for f in LAST_POSITION_SCHEMA.fields]
LAST_POSITION_KEY = ["user_id"]

# Topic records as a consumer reads them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]

# Captured feed lines.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# Areas of interest: two opposite [lat, lon] corners in either order.
BOX_SCHEMA = T.StructType([
    T.StructField("box_id", T.IntegerType()),
    T.StructField("box_set", T.StringType()),
    T.StructField("box_name", T.StringType()),
    T.StructField("corner_a_lat", T.DoubleType()),
    T.StructField("corner_a_lon", T.DoubleType()),
    T.StructField("corner_b_lat", T.DoubleType()),
    T.StructField("corner_b_lon", T.DoubleType()),
])

# Wire format of produced_at in topic messages.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
