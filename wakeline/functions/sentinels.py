"""'Not available' sentinels of AIS position reports.

The sentinel literal is cast to the column's own type before comparing, so the
speed sentinel 102.3 matches a 32-bit float speed (as a double it never would).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column -> (sentinel value, Spark type of the column): values that mean "not available".
SENTINELS = {
    "cog": (360, "float"),
    "sog": (102.3, "float"),
    "true_heading": (511, "int"),
    "rate_of_turn": (-128, "smallint"),
}


def sentinel_to_null(column: str) -> Column:
    """NULL where ``column`` holds its sentinel, else the value unchanged."""
    value, type_name = SENTINELS[column]
    return F.expr(f"nullif({column}, CAST({value}D AS {type_name}))")


def null_to_sentinel(column: str) -> Column:
    """The sentinel of ``column`` where it is NULL: the reverse of ``sentinel_to_null``."""
    value, type_name = SENTINELS[column]
    return F.coalesce(F.col(column), F.lit(value).cast(type_name))


def null_sentinels(df: DataFrame) -> DataFrame:
    """Replace the four sentinels with NULL; every other value stays as it is."""
    return df.withColumns({c: sentinel_to_null(c).alias(c) for c in SENTINELS if c in df.columns})
