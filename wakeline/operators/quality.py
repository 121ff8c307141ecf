"""Declarative data-quality checks: not-null and accepted values.

Each check is one aggregation pass over the table (``count_if`` per column),
so checking 18 rules costs one scan, not 18.  A failing check never raises:
it is reported as a row, and the job goes on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accepted codes of the raw table's code columns.
ACCEPTED_VALUES = {
    "message_id": [1, 2, 3],
    "navigational_status": list(range(0, 16)),
    "special_manoeuvre_indicator": [0, 1, 2],
}


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: (column_name, failures = rows where it is NULL), zero counts included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "failures")


def check_accepted_values(df: DataFrame, rules: Mapping[str, Sequence[int]]) -> DataFrame:
    """One row per (column, offending non-NULL value) with its row count; NULL passes.

    One scan: each row yields its offending (column, value) pairs through a
    filtered array and ``explode``; a partial aggregation on the pair runs
    before the shuffle, so a heavily repeated bad value costs one row per task.
    """
    pairs = F.array(*[
        F.when(F.col(column).isNotNull() & ~F.col(column).isin(*accepted),
               F.struct(F.lit(column).alias("column_name"), F.col(column).cast("int").alias("value")))
        for column, accepted in rules.items()])
    offenders = df.select(F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p"))
    return (offenders.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("failures")))


def source_tests(df: DataFrame, not_null: Sequence[str], rules: Mapping[str, Sequence[int]]) -> DataFrame:
    """All declared tests in one scan: (test_name, failures, status 'pass' / 'fail')."""
    aggs = [F.count_if(F.col(c).isNull()).cast("bigint").alias(f"not_null_{c}") for c in not_null]
    for column, accepted in rules.items():
        c = F.col(column)
        aggs.append(F.count_if(c.isNotNull() & ~c.isin(*accepted)).cast("bigint")
                    .alias(f"accepted_values_{column}"))
    names = [f"not_null_{c}" for c in not_null] + [f"accepted_values_{c}" for c in rules]
    counts = df.agg(*aggs).unpivot([], names, "test_name", "failures")
    return counts.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
