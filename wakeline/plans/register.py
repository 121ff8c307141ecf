"""A register of vessels: names, types, sizes and destinations that the captured feed states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.jsonfields import fence
from wakeline.operators.latest import latest_value
from wakeline.sources.feed import POSITION_REPORT, read_envelopes

STATIC_DATA = "ShipStaticData"
NAMING_TYPES = (POSITION_REPORT, "StandardClassBPositionReport", STATIC_DATA)
# Register column -> key of the static data and type.
STATIC_TEXTS = {"call_sign": "CallSign", "destination": "Destination"}
STATIC_NUMBERS = {"ship_type": ("Type", "int"), "imo_number": ("ImoNumber", "bigint")}


def _integer(path: str) -> Column:
    """The JSON integer at ``path``, or NULL for anything else, 70.0 and "70" included."""
    value = F.variant_get("_json", path, "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get("_json", path, "bigint"))


def _text(path: str) -> Column:
    """The JSON string at ``path`` without padding (spaces and '@'), or NULL if nothing is left or it is no string."""
    value = F.variant_get("_json", path, "variant")
    text = F.when(F.schema_of_variant(value) == "STRING", F.btrim(F.try_variant_get("_json", path, "string"), F.lit(" @")))
    return F.when(text != "", text)


def stated_facts(envelopes: DataFrame) -> DataFrame:
    """What each envelope states about its vessel: one row per usable envelope, NULL where it states nothing.

    The payload is read as one VARIANT, so a value of the wrong kind is unknown by itself
    and leaves the others of its envelope valid.
    """
    # The object stands inside another whose last key must be reached, so that text after it is noticed.
    whole = F.try_parse_json(F.concat(F.lit('{"value":'), "payload", F.lit(',"end":1}')))
    parsed = fence(envelopes.select("capture_id", whole.alias("_json"))).where("_json IS NOT NULL")
    static = f"$.value.Message.{STATIC_DATA}"
    of_static = lambda value: F.when(F.col("_type") == STATIC_DATA, value)
    length = _integer(f"{static}.Dimension.A") + _integer(f"{static}.Dimension.B")
    kind = F.variant_get("_json", "$.value.MessageType", "variant")
    return (
        parsed.where(F.try_variant_get("_json", "$.end", "int") == 1)
        .withColumn("_type", F.when(F.schema_of_variant(kind) == "STRING", F.try_variant_get("_json", "$.value.MessageType", "string")))
        .where(F.col("_type").isin(*NAMING_TYPES))
        .select(
            "capture_id", _integer("$.value.MetaData.MMSI").cast("string").alias("user_id"), _text("$.value.MetaData.ShipName").alias("ship_name"),
            *[of_static(_text(f"{static}.{key}")).alias(c) for c, key in STATIC_TEXTS.items()],
            *[of_static(_integer(f"{static}.{key}").try_cast(kind)).alias(c) for c, (key, kind) in STATIC_NUMBERS.items()],
            of_static(length.try_cast("int")).alias("length_m"))
        .where("user_id IS NOT NULL")
    )


def register_of(envelopes: DataFrame) -> DataFrame:
    """One row per vessel with the latest known value of each column, by ``capture_id``."""
    facts = stated_facts(envelopes)
    return facts.groupBy("user_id").agg(*[latest_value(c, "capture_id").alias(c) for c in facts.columns if c not in ("capture_id", "user_id")])


def vessel_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_of(read_envelopes(spark, tables_dir))
