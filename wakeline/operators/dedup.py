"""Top-one-per-key: keep the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_latest(df: DataFrame, keys: Sequence[str], version: Sequence[str | Column],
                 tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version`` (descending order).

    Ties on the version are broken on ``tie_break`` columns (default: every
    other column), so the chosen row is whole and the same on every run; exact
    copies collapse to one row.  ``row_number() = 1`` is planned as a
    WindowGroupLimit on both sides of the shuffle, so duplicates are dropped
    map-side before they are exchanged.  The exchange hashes the full key, so a
    vessel holding a large share of the rows still spreads over all tasks.
    """
    version_cols = [F.col(v) if isinstance(v, str) else v for v in version]
    if tie_break is None:
        used = set(keys) | {v for v in version if isinstance(v, str)}
        tie_break = [c for c in df.columns if c not in used]
    order = [c.desc() for c in version_cols] + [F.col(c).desc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))
