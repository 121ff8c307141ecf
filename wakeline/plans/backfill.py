"""Filling holes of the raw table from what the topic still holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.dedup import dedup_latest
from wakeline.operators.upsert import anti_join
from wakeline.plans.maintenance import append_raw, read_raw_table
from wakeline.schemas import RAW_COLUMNS, REPORT_KEY, WIRE_COLUMNS
from wakeline.session import checkpoint_root
from wakeline.sources.tables import table_exists
from wakeline.sources.topic import decode_records, stamp_consumed


def backfill_raw(spark: SparkSession, records: DataFrame, raw_path: str) -> DataFrame:
    """Append the reports that ``records`` of the topic hold and the raw table lacks; returns the appended rows.

    Nobody needs to know which period was lost.  A report is there if any copy of it is.
    Of several records with a missing report the last one delivered is taken.  A second
    run appends nothing.  Rejected records are left out, as in the ingest.

    The topic keeps days and the raw table years, so only months from the oldest
    report of the topic on are read, and of these only the key columns.
    """
    checkpoint_root(spark)
    reports = decode_records(records)[0].select("msg_ts", *WIRE_COLUMNS).checkpoint()
    oldest = reports.agg(F.min("produced_at").cast("string")).first()[0]
    missing = reports
    if oldest is not None and table_exists(spark, raw_path):
        missing = anti_join(reports, read_raw_table(spark, raw_path, since=oldest).select(*REPORT_KEY), REPORT_KEY)
    latest = dedup_latest(missing, REPORT_KEY, ["msg_ts"]).drop("msg_ts")
    # Written down first: the rows returned are those appended, with the same clock.
    found = stamp_consumed(latest).select(*RAW_COLUMNS).checkpoint()
    if not found.isEmpty():
        append_raw(found, raw_path)
    return found
