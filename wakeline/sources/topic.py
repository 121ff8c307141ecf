"""Topic messages: flat JSON reports on the wire, in both directions.

Decoding is strict: a record is accepted only when its value is a JSON object
holding all 14 report keys, none null, each of the right JSON kind (``user_id``
may be a number, taken as its digits), integers fitting their column type and
``produced_at`` in the wire timestamp format.  Extra keys are ignored.  Every
record lands on exactly one side: decoded reports or rejects, so ingest keeps
running on bad input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.jsonfields import FieldSpec, decode_fields
from wakeline.functions.timekeys import to_ts
from wakeline.operators.dedup import dedup_latest
from wakeline.schemas import REPORT_FIELDS, TOPIC_COLUMNS, WIRE_COLUMNS, WIRE_TIMESTAMP_FORMAT
from wakeline.sources.tables import read_input, read_raw

# Topic message keys and their kinds, in wire order.
TOPIC_FIELDS = [
    FieldSpec("message_id", "message_id", "int16"),
    FieldSpec("user_id", "user_id", "id"),
    FieldSpec("longitude", "longitude", "double"),
    FieldSpec("latitude", "latitude", "double"),
    FieldSpec("position_accuracy", "position_accuracy", "bool"),
    FieldSpec("raim", "raim", "bool"),
    FieldSpec("timestamp", "timestamp", "int16"),
    FieldSpec("cog", "cog", "float"),
    FieldSpec("sog", "sog", "float"),
    FieldSpec("true_heading", "true_heading", "int32"),
    FieldSpec("rate_of_turn", "rate_of_turn", "int16"),
    FieldSpec("navigational_status", "navigational_status", "int16"),
    FieldSpec("special_manoeuvre_indicator", "special_manoeuvre_indicator", "int16"),
    FieldSpec("produced_at", "produced_at", "wire_ts"),
]


def classify_records(records: DataFrame) -> DataFrame:
    """Topic records with the decoded report columns and a ``reject_reason`` (NULL if accepted).

    Reasons: ``malformed`` (not UTF-8 text of one JSON object), ``incomplete``
    (a key missing or null), ``mistyped`` (wrong kind, integer out of range, bad timestamp).
    """
    text = F.col("value").cast("string")
    text = records.withColumn("_text", F.when(F.is_valid_utf8(text), text))
    decoded = decode_fields(text, "_text", TOPIC_FIELDS)
    return decoded.drop("_text")


def decode_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split topic records into (decoded reports, rejected records).

    Reports keep the record coordinates (partition, offset, broker time) and
    the 14 values unchanged; rejects keep the record byte for byte.
    """
    return split_records(classify_records(records))


def split_records(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded reports, rejected records) of already classified topic records."""
    keep = [c for c in TOPIC_COLUMNS if c != "value"]
    accepted = (classified.where(F.col("reject_reason").isNull())
                .select(*keep, *WIRE_COLUMNS))
    rejected = (classified.where(F.col("reject_reason").isNotNull())
                .select(*TOPIC_COLUMNS, "reject_reason"))
    return accepted, rejected


def encode_reports(reports: DataFrame) -> DataFrame:
    """Flat UTF-8 JSON topic values: the 13 report fields plus a microsecond ``produced_at``.

    Floats are written in their shortest round-tripping form, so decoding the
    value gives back the same 32-bit ``cog``/``sog`` and 64-bit coordinates;
    ``consumed_at`` is not part of the message.
    """
    payload = F.struct(*[F.col(c) for c in REPORT_FIELDS], F.col("produced_at"))
    return reports.select(F.to_json(payload, {"timestampFormat": WIRE_TIMESTAMP_FORMAT,
                                              "ignoreNullFields": "false"}).alias("value"))


def stamp_consumed(reports: DataFrame, clock: str | None = None) -> DataFrame:
    """Add the ingest clock as ``consumed_at`` (the batch's clock unless one is given)."""
    return reports.withColumn("consumed_at", to_ts(clock))


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
               min_partitions: int | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of (msg_partition, msg_offset, msg_ts, value).

    ``min_partitions`` splits large topic partitions over more tasks so the
    JSON decoding is not bound to the topic's partition count;
    ``max_offsets_per_trigger`` caps a micro-batch.  Needs the Spark Kafka
    connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return (reader.load()
            .select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                    F.col("timestamp").alias("msg_ts"), F.col("value")))


def write_topic_batch(values: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of values to a Kafka topic, unkeyed (the connector flushes on completion)."""
    (values.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("topic", topic).save())


# --------------------------------------------------------------------------------------
# Jobs over a tables folder.

def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records of a tables folder."""
    return read_input(spark, tables_dir, "topic_messages")


def decode_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted, _ = decode_records(read_records(spark, tables_dir))
    return accepted


def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejected = decode_records(read_records(spark, tables_dir))
    return rejected.select(*TOPIC_COLUMNS)


def encode_reports_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_reports(read_raw(spark, tables_dir))


def wire_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every raw report and decode it back; the result equals the input without consumed_at."""
    raw = read_raw(spark, tables_dir)
    values = encode_reports(raw).select(F.lit(0).alias("msg_partition"), F.lit(0).cast("bigint").alias("msg_offset"),
                                        F.lit(None).cast("timestamp").alias("msg_ts"),
                                        F.col("value").cast("binary").alias("value"))
    accepted, _ = decode_records(values)
    return accepted.select(*WIRE_COLUMNS)


def dedup_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-delivered decoded record per report key (broker time, then partition, then offset)."""
    accepted, _ = decode_records(read_records(spark, tables_dir))
    latest = dedup_latest(accepted, ["user_id", "produced_at"], ["msg_ts", "msg_partition", "msg_offset"], [])
    return latest.select("msg_partition", "msg_offset", *WIRE_COLUMNS)


def topic_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once with byte-identical values, per partition."""
    records = read_input(spark, tables_dir, "topic_messages")
    return (records.groupBy("msg_partition", "value")
            .agg(F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("msg_partition", "first_offset", "last_offset", "copies"))


# --------------------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect), used to check the jobs.

TOPIC_REDELIVERIES_SQL = """
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS copies
FROM topic_messages GROUP BY msg_partition, value HAVING count(*) >= 2"""
