"""Latest-value aggregation: the value at the greatest time, skipping NULL values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest_value(value: str | Column, time: str | Column) -> Column:
    """The value of ``value`` at the greatest ``time`` among rows where it is not NULL.

    ``max_by`` alone would return a NULL when the newest row has one; masking
    the ordering with ``when(value IS NOT NULL, time)`` makes those rows
    invisible to it, so each column takes its own latest known value and one
    output row may combine several reports.  The buffer is fixed-width for
    numeric values, so this stays a partial + final hash aggregate.
    """
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(time) if isinstance(time, str) else time
    return F.max_by(v, F.when(v.isNotNull(), t))
