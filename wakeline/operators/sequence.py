"""Each report beside the one before it, without gathering a vessel in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(reports: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``reports`` with ``day`` and ``before``: ``fields`` of the vessel's report before, or NULL.

    ``produced_at`` must be the first field and give a vessel's reports one order.  Rows
    are ordered within a vessel's days; the first of a day finds the one before among one
    row per day, so a vessel with many reports is spread over many tasks.
    """
    report = F.struct(*fields)
    days = reports.withColumn("day", F.to_date("produced_at"))
    before_day = (
        days.groupBy("user_id", "day").agg(F.max(report).alias("_last"))
        .withColumn("_before_day", F.lag("_last").over(Window.partitionBy("user_id").orderBy("day"))).drop("_last")
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("produced_at")
    return (
        days.withColumn("before", F.lag(report).over(in_day)).join(before_day, ["user_id", "day"])
        .withColumn("before", F.coalesce("before", "_before_day")).drop("_before_day")
    )
