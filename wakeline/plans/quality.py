"""The raw table's declared tests: not-null on every column, accepted values on three codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.quality import (
    ACCEPTED_VALUES, check_accepted_values, check_not_null, source_tests,
)
from wakeline.schemas import RAW_COLUMNS
from wakeline.sources.tables import read_raw


def not_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_not_null(read_raw(spark, tables_dir), RAW_COLUMNS)


def accepted_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_accepted_values(read_raw(spark, tables_dir), ACCEPTED_VALUES)


def source_quality_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_tests(read_raw(spark, tables_dir), RAW_COLUMNS, ACCEPTED_VALUES)


# The same results as SQL (DuckDB dialect), used to check the jobs.

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS failures FROM position_reports"
    for c in RAW_COLUMNS)

CHECK_ACCEPTED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS INTEGER) AS value, count(*) AS failures FROM position_reports "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(map(str, vals))}) GROUP BY {c}"
    for c, vals in ACCEPTED_VALUES.items())

SOURCE_QUALITY_TESTS_SQL = " UNION ALL ".join(
    [f"SELECT 'not_null_{c}' AS test_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS failures FROM position_reports"
     for c in RAW_COLUMNS]
    + [f"SELECT 'accepted_values_{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN "
       f"({', '.join(map(str, vals))})) FROM position_reports" for c, vals in ACCEPTED_VALUES.items()])
SOURCE_QUALITY_TESTS_SQL = (f"SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status "
                            f"FROM ({SOURCE_QUALITY_TESTS_SQL})")
