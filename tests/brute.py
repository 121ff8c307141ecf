"""Brute-force, row-at-a-time decoders written with the json module.

They state the wire rules directly and are used only to check the Spark jobs
on small tables.
"""

from __future__ import annotations

import datetime as dt
import json

TOPIC_KEYS = [
    ("message_id", "int16"), ("user_id", "id"), ("longitude", "double"), ("latitude", "double"),
    ("position_accuracy", "bool"), ("raim", "bool"), ("timestamp", "int16"), ("cog", "float"),
    ("sog", "float"), ("true_heading", "int32"), ("rate_of_turn", "int16"),
    ("navigational_status", "int16"), ("special_manoeuvre_indicator", "int16"), ("produced_at", "ts"),
]
BODY_KEYS = [
    ("MessageID", "int16"), ("UserID", "id"), ("Longitude", "double"), ("Latitude", "double"),
    ("PositionAccuracy", "bool"), ("Raim", "bool"), ("Timestamp", "int16"), ("Cog", "float"),
    ("Sog", "float"), ("TrueHeading", "int32"), ("RateOfTurn", "int16"),
    ("NavigationalStatus", "int16"), ("SpecialManoeuvreIndicator", "int16"),
]
_RANGES = {"int16": (-32768, 32767), "int32": (-2**31, 2**31 - 1)}


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def typed(v, kind):
    """(ok, value) for a present, non-null JSON value."""
    if kind == "bool":
        return isinstance(v, bool), v
    if kind in ("double", "float"):
        return _number(v), (float(v) if _number(v) else None)
    if kind in _RANGES:
        if not isinstance(v, int) or isinstance(v, bool):
            return False, None
        lo, hi = _RANGES[kind]
        return lo <= int(v) <= hi, int(v)
    if kind == "id":
        if isinstance(v, str):
            return True, v
        if isinstance(v, int) and not isinstance(v, bool):
            return True, str(v)
        return False, None
    if kind == "ts":
        if not isinstance(v, str):
            return False, None
        try:
            if len(v) != 26:
                raise ValueError(v)
            return True, dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S.%f")
        except ValueError:
            return False, None
    raise ValueError(kind)


def decode_value(raw: bytes | None):
    """(reason or None, values dict) for a topic record value."""
    try:
        obj = json.loads(raw.decode("utf-8"))
    except Exception:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    values = {}
    for key, kind in TOPIC_KEYS:
        if obj.get(key) is None:
            return "incomplete", None
    for key, kind in TOPIC_KEYS:
        ok, val = typed(obj[key], kind)
        if not ok:
            return "mistyped", None
        values[key] = val
    return None, values


def classify_envelope(payload: str):
    """('drop' | reason | None, message_type, values) for a captured envelope."""
    try:
        obj = json.loads(payload)
    except Exception:
        return "malformed", None, None
    if not isinstance(obj, dict) or not isinstance(obj.get("MessageType"), str):
        return "malformed", None, None
    mtype = obj["MessageType"]
    if mtype != "PositionReport":
        return "drop", mtype, None
    msg = obj.get("Message")
    body = msg.get("PositionReport") if isinstance(msg, dict) else None
    if not isinstance(body, dict):
        return "incomplete", mtype, None
    for key, _ in BODY_KEYS:
        if body.get(key) is None:
            return "incomplete", mtype, None
    values = {}
    for key, kind in BODY_KEYS:
        ok, val = typed(body[key], kind)
        if not ok:
            return "mistyped", mtype, None
        values[key] = val
    return None, mtype, values
