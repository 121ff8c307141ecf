"""History of the delay from producer to intake, kept as small sketches that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.timekeys import hour_start, to_ts
from wakeline.plans.staging import staged_lags
from wakeline.session import new_work_dir
from wakeline.sources.tables import read_raw, visible_at, write_partitioned

# Size of a sketch: quantiles are off by at most about 0.7% of the rows at 400, however many sketches merge.
SKETCH_SIZE = 400
QUANTILES = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}


def hourly_sketches(lags: DataFrame) -> DataFrame:
    """Per hour of event time: reports, the greatest lag, and a sketch of all lags of a few kilobytes."""
    return lags.groupBy(hour_start("produced_at").alias("hour")).agg(
        F.count("*").alias("reports"), F.max("pipeline_lag_ms").alias("lag_max"), F.kll_sketch_agg_bigint("pipeline_lag_ms", F.lit(SKETCH_SIZE)).alias("sketch"))


def write_sketches(lags: DataFrame, path: str, since: str | None = None) -> None:
    """Store the sketches of the days from ``since`` on (all if None) in place of those days' old ones."""
    rows = lags if since is None else lags.where(F.col("produced_at") >= F.date_trunc("day", to_ts(since)))
    write_partitioned(hourly_sketches(rows), path, "hour", ("month", "day"), ["hour"], dynamic=since is not None)


def lag_trend(sketches: DataFrame, *periods: str) -> DataFrame:
    """Percentiles per period ('day', 'week', ...) out of hourly sketches; the reports are not read again."""
    spans = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour").alias("starts_at")) for p in periods])).alias("span")
    merged = sketches.select("*", spans).groupBy("span.period", "span.starts_at").agg(
        F.sum("reports").alias("reports"), F.max("lag_max").alias("lag_max"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("period", "starts_at", "reports", *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(n) for n, q in QUANTILES.items()], "lag_max")


def lag_history(spark: SparkSession, tables_dir: str, built_at: str = "2024-03-01 00:00:00", late: str = "2024-02-20 00:00:00") -> DataFrame:
    """Daily and weekly lag percentiles, to see whether intake slows down over months.

    Sketches of what had arrived at ``built_at`` are stored first; a later run renews
    the days from ``late`` on, which still received reports, and leaves older days as they are.
    """
    path = f"{new_work_dir(spark, 'lags')}/hourly"
    raw = read_raw(spark, tables_dir)
    write_sketches(staged_lags(visible_at(raw, built_at)), path)
    write_sketches(staged_lags(raw), path, late)
    return lag_trend(spark.read.parquet(path), "day", "week")
