"""Table reads and writes: explicit schemas, partition pruning, keyed partition rewrites."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.functions.timekeys import day_key, month_key, to_ts
from wakeline.session import apply_job_conf
from wakeline.schemas import (
    BOX_SCHEMA, ENVELOPE_SCHEMA, RAW_SCHEMA, TOPIC_SCHEMA,
)

# An unpartitioned table is two folders that are written in turn, so readers of one are not disturbed by a write.
SLOTS = ("slot-a", "slot-b")

# Schemas of the input tables a deployment provides, by table name.
INPUT_SCHEMAS = {
    "position_reports": RAW_SCHEMA,
    "topic_messages": TOPIC_SCHEMA,
    "feed_envelopes": ENVELOPE_SCHEMA,
    "bounding_boxes": BOX_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of a tables folder (``<dir>/<name>.parquet``) with its fixed schema.

    Every job starts here, so this also pins the session settings the jobs
    rely on: a UTC clock (report times are UTC), microsecond Parquet
    timestamps and adaptive execution.
    """
    apply_job_conf(spark)
    schema = INPUT_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "position_reports")


def visible_at(raw: DataFrame, as_of: str | None) -> DataFrame:
    """The raw table as it stood at ``as_of``: rows consumed strictly before it.

    Rows are append-only and carry their ingest clock, so this is an exact
    time-travel read; a scheduled run at ``as_of`` sees precisely these rows.
    """
    if as_of is None:
        return raw
    return raw.where(F.col("consumed_at") < to_ts(as_of))


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    text = str(value)
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def partition_value_text(col: str, value) -> str:
    """How a partition value appears in its directory name."""
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               since: str | dt.datetime | None = None, time_col: str = "produced_at",
               partition_cols: Sequence[str] | None = None) -> DataFrame:
    """Scan a derived table, optionally only from ``since`` on.

    With ``partition_cols`` (month, then UTC day of ``time_col``) only the
    partition directories at or after ``since`` are listed and read; the
    timestamp bound then skips Parquet row groups inside them.  Without, the
    whole table is listed and the bound is applied as a filter.  ``since`` is
    UTC.  A table without rows gives an empty frame.
    """
    if since is None:
        return read_current(spark, path, schema).select(schema.fieldNames())
    bound = _as_datetime(since)
    if partition_cols:
        keep = [p for p, _ in partition_dirs(spark, path, partition_cols, from_time(partition_cols, bound))]
        df = read_partitions(spark, path, keep, schema)
        if df is None:
            return spark.createDataFrame([], schema)
    else:
        df = read_current(spark, path, schema)
    return df.where(F.col(time_col) >= to_ts(bound)).select(schema.fieldNames())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def from_time(partition_cols: Sequence[str], bound: dt.datetime) -> Callable[[str, str], bool]:
    """Whether a partition, given its column and value, may hold rows at or after ``bound``."""
    lower = dict(zip(partition_cols, partition_values(partition_cols, bound)))
    return lambda col, value: int(value) >= int(lower[col]) if col == "month" else value >= lower[col]


def partition_values(partition_cols: Sequence[str], time: dt.datetime) -> tuple[str, ...]:
    """The directory values (month key, UTC day) of the partition that holds ``time``."""
    values = {"month": str(time.year * 100 + time.month), "day": time.date().isoformat()}
    return tuple(values[c] for c in partition_cols)


def partition_dirs(spark: SparkSession, path: str, partition_cols: Sequence[str],
                   wanted: Callable[[str, str], bool] = lambda col, value: True) -> list[tuple[str, tuple]]:
    """List a table's partition directories that hold files as (path, values), without a Spark job.

    Directories whose column and value are not ``wanted`` are not looked into, so the
    cost grows with the number of wanted partitions.  Folders that retention has
    emptied do not count.
    """
    fs, root = _fs(spark, path)
    level = [(root, ())]
    for col in partition_cols:
        nxt = []
        for p, vals in level:
            if not fs.exists(p):
                continue
            for st in fs.listStatus(p):
                name = st.getPath().getName()
                if name.startswith(col + "=") and wanted(col, name.split("=", 1)[1]) and st.isDirectory():
                    nxt.append((st.getPath(), vals + (name.split("=", 1)[1],)))
        level = nxt
    return [(p.toString(), vals) for p, vals in level if fs.listStatus(p)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True once a write of the whole folder ``path`` has succeeded."""
    fs, mark = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(mark)


def current_slot(spark: SparkSession, path: str) -> str | None:
    """The folder of an unpartitioned table that holds its newest complete contents, if any.

    A write clears its folder first and marks it at the end, so a folder that a
    broken-off write left behind, with any number of files, never counts.
    """
    marks = []
    for slot in SLOTS:
        fs, mark = _fs(spark, f"{path}/{slot}/_SUCCESS")
        if fs.exists(mark):
            marks.append((fs.getFileStatus(mark).getModificationTime(), slot))
    return max(marks)[1] if marks else None


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A partitioned table, or the newest complete contents of an unpartitioned one."""
    slot = current_slot(spark, path)
    return spark.read.schema(schema).parquet(f"{path}/{slot}" if slot else path)


def read_partitions(spark: SparkSession, path: str, partition_paths: Sequence[str],
                    schema: T.StructType) -> DataFrame | None:
    """Read only the given partition directories of a table (partition columns kept)."""
    if not partition_paths:
        return None
    return spark.read.schema(schema).option("basePath", path).parquet(*partition_paths)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once a write committed into ``path``.

    A static write leaves ``_SUCCESS``; a dynamic partition overwrite commits
    only partition folders, so any visible entry also counts.  An unpartitioned
    table exists once one of its two folders is complete.
    """
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if name == "_SUCCESS" or not name.startswith(("_", ".", *SLOTS)):
            return True
    return current_slot(spark, path) is not None


def with_partition_keys(df: DataFrame, time_col: str, partition_cols: Sequence[str]) -> DataFrame:
    """Add the partition columns derived from ``time_col`` (month key, UTC day)."""
    derive = {"month": month_key(time_col), "day": day_key(time_col)}
    return df.withColumns({c: derive[c] for c in partition_cols})


def write_partitioned(df: DataFrame, path: str, time_col: str, partition_cols: Sequence[str],
                      cluster_cols: Sequence[str], mode: str = "overwrite",
                      dynamic: bool = True, layout: str = "rebalance") -> None:
    """Write ``df`` partitioned by keys of ``time_col``, rows clustered within each partition.

    The default ``layout='rebalance'`` shuffles on the partition keys with an
    AQE REBALANCE: a partition far larger than the advisory size (a busy day,
    a hot vessel) is split over several tasks, so files stay near the advisory
    size and no task carries a skewed key alone.  Rows are sorted by cluster
    keys and time within each file, so Parquet row groups have tight vessel
    and time ranges for skipping.  No sampling pass runs, so the upstream plan
    is computed once.  ``layout='range'`` range-partitions on (partition keys,
    cluster keys, time) instead: files with disjoint vessel ranges, at the
    cost of a sampling pass over the input.  ``mode='overwrite'`` with dynamic
    partition overwrite replaces only the partitions that receive rows;
    ``dynamic=False`` replaces the whole table (a full build).
    """
    df = with_partition_keys(df, time_col, partition_cols)
    order = list(partition_cols) + list(cluster_cols) + [time_col]
    if layout == "rebalance":
        df = df.hint("rebalance", *partition_cols)
    else:
        df = df.repartitionByRange(*order)
    (df.sortWithinPartitions(*order)
       .write.mode(mode)
       .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
       .partitionBy(*partition_cols)
       .parquet(path))


def write_unpartitioned(df: DataFrame, path: str, cluster_cols: Sequence[str],
                        layout: str = "rebalance") -> None:
    """Replace an unpartitioned table by the rows, clustered by ``cluster_cols``.

    The rows go to the folder that is not current and count once the write has
    succeeded, so ``df`` may read the table, a failed write leaves it as it was, and
    a reader that started before the write can finish.  The next write clears what
    a failed one left, whichever process runs it, and a table never takes more room
    than twice its rows.
    """
    spark = df.sparkSession
    slot = SLOTS[1] if current_slot(spark, path) == SLOTS[0] else SLOTS[0]
    df = df.hint("rebalance") if layout == "rebalance" else df.repartitionByRange(*cluster_cols)
    df.sortWithinPartitions(*cluster_cols).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{slot}")
