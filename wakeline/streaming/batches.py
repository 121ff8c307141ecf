"""What streaming jobs share: how a micro-batch is processed and how a query is started."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Called with the id of a micro-batch after its tables are written and before its offsets are committed,
# e.g. for metrics.  An error that it raises stops the query, and the batch runs again after a restart.
AfterBatch = Callable[[int], None]


def each_batch(rows: DataFrame, process: Callable[[DataFrame, int], None], after_batch: AfterBatch | None = None) -> DataStreamWriter:
    """A writer that hands every micro-batch of ``rows`` and its id to ``process``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        process(batch, batch_id)
        if after_batch:
            after_batch(batch_id)

    return rows.writeStream.foreachBatch(run)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = False, processing_time: str | None = None,
          spark: SparkSession | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; ``state_partitions`` fixes the number of state-store partitions.

    A stateful query takes its state partition count from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in its
    checkpoint for good, so it is set here only around ``start()`` (the query
    runs on a clone of the session) and restored afterwards.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if spark is None or not state_partitions:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
