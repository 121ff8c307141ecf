"""Strict typing of JSON object fields, JVM-side, in one parse per record.

Every record is parsed once with ``from_json`` against a typed schema: the
JSON parser itself enforces integer, number and boolean kinds and integer
ranges (anything else marks the record corrupt).  Two gaps are closed
afterwards:

* string-typed fields (ids, the message type) accept any JSON token, so a
  value that is not plainly digits or a name is checked exactly on Spark's
  VARIANT type -- lazily, only for those rare rows;
* floating fields accept quoted "NaN" or overflow to infinity, so values must
  be finite.

The reason of a rejected record (malformed / incomplete / mistyped) is also
computed lazily, only for rejected rows, from a second, all-string parse that
tells a missing or null key from a mistyped one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.schemas import WIRE_TIMESTAMP_FORMAT

# Field kinds -> the type the parser reads them as.
PARSE_TYPES = {
    "int16": "smallint",
    "int32": "int",
    "double": "double",
    "float": "float",
    "bool": "boolean",
    "id": "string",       # a JSON string, or a JSON integer taken as its digits
    "wire_ts": "string",  # a JSON string in the wire timestamp format
}
# Field kinds -> the type of the output column.
KIND_TYPES = {**PARSE_TYPES, "wire_ts": "timestamp"}

_DIGITS = "^-?[0-9]+$"
_NAME = "^[A-Za-z][A-Za-z0-9_]*$"


@dataclass(frozen=True)
class FieldSpec:
    json_key: str
    column: str
    kind: str


def _struct_ddl(fields: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}`: {dtype}" for name, dtype in fields)


def _schema(specs: Sequence[FieldSpec], body_path: Sequence[str], all_strings: bool = False) -> str:
    inner = _struct_ddl([(s.json_key, "string" if all_strings else PARSE_TYPES[s.kind]) for s in specs])
    body = f"struct<{inner}>"
    for key in reversed(body_path[1:]):
        body = f"struct<`{key}`: {body}>"
    return f"struct<`{body_path[0]}`: {body}>" if body_path else body


def parse_whole(text: Column, value_type: str) -> Column:
    """``text`` read as one JSON value of ``value_type``, or NULL if it is anything else.

    ``from_json`` alone ignores what follows the first value and accepts single
    quotes.  Here the text stands inside an object whose last key must be reached.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"end":1}'))
    parsed = F.from_json(wrapped, f"value {value_type}, end int, _corrupt string",
                         {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"})
    return F.when(parsed["_corrupt"].isNull() & (parsed["end"] == 1), parsed["value"])


def _body(root: Column, body_path: Sequence[str]) -> Column:
    for key in body_path:
        root = root.getField(key)
    return root


def _json_path(body_path: Sequence[str], key: str) -> str:
    return "$." + ".".join(list(body_path) + [key])


def string_kind_is_string(text: Column, path: str) -> Column:
    """Exact check that the JSON value at ``path`` is a string (parses ``text`` again)."""
    v = F.variant_get(F.try_parse_json(text), path, "variant")
    return F.schema_of_variant(v) == "STRING"


def fence(df: DataFrame) -> DataFrame:
    """Materialize ``df``'s projection once per row before later filters.

    Catalyst pushes a filter below a projection by inlining the projected
    expressions into the predicate, which would parse each record again.
    Passing the row through a one-element ``inline`` generator stops that: a
    filter on generated columns stays above it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def decode_fields(df: DataFrame, text_col: str, specs: Sequence[FieldSpec],
                  body_path: Sequence[str] = (), reason_col: str = "reject_reason") -> DataFrame:
    """Add the typed field columns and ``reason_col`` (NULL when the record is accepted).

    Reasons, first that applies: ``malformed`` (not a JSON object),
    ``incomplete`` (a key missing or null, or no object at ``body_path``),
    ``mistyped`` (wrong JSON kind, integer out of range or not an integer,
    non-finite number, timestamp that does not parse).
    """
    text = F.col(text_col)
    parsed = fence(df.withColumn("_p", parse_whole(text, _schema(specs, body_path))))
    p = F.col("_p")
    body = _body(p, body_path)
    ok = p.isNotNull()
    values = {}
    for s in specs:
        raw = body.getField(s.json_key)
        if s.kind == "wire_ts":
            value = F.try_to_timestamp(raw, F.lit(WIRE_TIMESTAMP_FORMAT))
            good = value.isNotNull()
        elif s.kind in ("double", "float"):
            value = raw
            good = raw.isNotNull() & ~F.isnan(raw) & (F.abs(raw) != F.lit(float("inf")))
        elif s.kind == "id":
            value = raw
            exact = string_kind_is_string(text, _json_path(body_path, s.json_key))
            good = raw.isNotNull() & F.when(raw.rlike(_DIGITS), F.lit(True)).otherwise(exact)
        else:
            value = raw
            good = raw.isNotNull()
        values[s.column] = value.cast(KIND_TYPES[s.kind])
        ok = ok & F.coalesce(good, F.lit(False))
    presence = parse_whole(text, _schema(specs, body_path, all_strings=True))
    present_body = _body(presence, body_path)
    all_present = F.lit(True)
    for s in specs:
        all_present = all_present & present_body.getField(s.json_key).isNotNull()
    is_object = parse_whole(text, "map<string,string>").isNotNull()
    reason = (F.when(ok, F.lit(None).cast("string"))
               .when(~F.coalesce(is_object, F.lit(False)), F.lit("malformed"))
               .when(~F.coalesce(all_present, F.lit(False)), F.lit("incomplete"))
               .otherwise(F.lit("mistyped")))
    return parsed.withColumns(values).withColumn(reason_col, reason).drop("_p")


def top_level_string(df: DataFrame, text_col: str, key: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the top-level ``key`` when it is a JSON string, else NULL (one cheap parse).

    Plain names are strings for sure (numbers, objects and arrays never look
    like one); anything else is checked exactly, lazily.
    """
    text = F.col(text_col)
    raw = parse_whole(text, f"struct<`{key}`: string>").getField(key)
    plain = raw.rlike(_NAME) & ~raw.isin("true", "false")
    exact = string_kind_is_string(text, f"$.{key}")
    return df.withColumn(out_col, F.when(raw.isNotNull() & F.when(plain, F.lit(True)).otherwise(exact), raw))
