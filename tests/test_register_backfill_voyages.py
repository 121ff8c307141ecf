"""Voyages against SQL, the vessel register against plain Python, and backfills of the raw table."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_root
from wakeline.plans import backfill, register, voyages
from wakeline.plans.maintenance import append_raw, read_raw_table
from wakeline.schemas import REPORT_KEY, WIRE_COLUMNS
from wakeline.sources.topic import decode_records, read_records, stamp_consumed


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return f"{data_root()}/{request.param}"


def test_voyages(spark, tables):
    assert_same_rows(voyages.voyages(spark, tables), tables, voyages.VOYAGES_SQL)


def brute_register(envelopes):
    """The register by reading every payload with Python's own JSON parser."""
    found = defaultdict(dict)
    number = lambda v, bits: v if type(v) is int and -2 ** (bits - 1) <= v < 2 ** (bits - 1) else None
    text = lambda v: (v.strip(" @") or None) if isinstance(v, str) else None
    get = lambda v, *keys: v if not keys else get(v.get(keys[0]), *keys[1:]) if isinstance(v, dict) else None
    for _, payload in sorted(envelopes):
        try:
            message = json.loads(payload)
        except ValueError:
            continue
        mmsi = get(message, "MetaData", "MMSI")
        if type(mmsi) is not int or get(message, "MessageType") not in register.NAMING_TYPES:
            continue
        row = found[str(mmsi)]
        facts = {"ship_name": text(get(message, "MetaData", "ShipName"))}
        if message["MessageType"] == "ShipStaticData":
            body = get(message, "Message", "ShipStaticData")
            bow, stern = (number(get(body, "Dimension", side), 64) for side in "AB")
            facts |= {"call_sign": text(get(body, "CallSign")), "destination": text(get(body, "Destination")), "ship_type": number(get(body, "Type"), 32),
                      "imo_number": number(get(body, "ImoNumber"), 64), "length_m": None if bow is None or stern is None else number(bow + stern, 32)}
        row.update({k: v for k, v in facts.items() if v is not None})
    columns = ("ship_name", "call_sign", "destination", "ship_type", "imo_number", "length_m")
    return {(user, *(row.get(c) for c in columns)) for user, row in found.items()}


def test_register_takes_each_value_by_itself(spark):
    """Made-up envelopes: padding, wrong kinds, text after the object, and values that only an older envelope knows."""
    static = lambda **body: json.dumps({"MessageType": "ShipStaticData", "MetaData": {"MMSI": 7, "ShipName": "  "}, "Message": {"ShipStaticData": body}}, indent=1)
    payloads = [
        static(CallSign="TC@@A @", Type=70, ImoNumber=9, Dimension={"A": 10, "B": 5}, Destination="İzmir"),
        static(CallSign=5, Type=70.0, ImoNumber="9", Dimension={"A": 10}, Destination="@@@"),
        static(Type=2**40, ImoNumber=2**40, Dimension={"A": 2**31, "B": 1}, Destination=None),
        static(CallSign="LOST") + " x",
        '{"MessageType": "PositionReport", "MetaData": {"MMSI": 7, "ShipName": "\\u0041da  B@"}}',
        '{"MessageType": "PositionReport", "MetaData": {"MMSI": "8"}}', "[]", "", None,
    ]
    envelopes = spark.createDataFrame(list(enumerate(payloads)), "capture_id long, payload string")
    assert list(map(tuple, register.register_of(envelopes).collect())) == [("7", "Ada  B", "TC@@A", "İzmir", 70, 2**40, 15)]


def test_backfill(spark, tables, tmp_path):
    """Reports lost from the raw table come back once, each as its last delivery; others keep their files."""
    records, path = read_records(spark, tables), str(tmp_path / "raw")
    accepted = decode_records(records)[0]
    lost = F.pmod(F.hash("user_id", "produced_at"), F.lit(3)) == 0
    append_raw(stamp_consumed(accepted.where(~lost)), path)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "raw").rglob("*.parquet")}
    got = backfill.backfill_raw(spark, records, path)
    want = {}
    for row in sorted(accepted.where(lost).select(*REPORT_KEY, "msg_ts").collect()):
        want[row[:2]] = row.msg_ts
    deliveries = {tuple(r) for r in accepted.select("msg_ts", *WIRE_COLUMNS).collect()}
    rows = got.select(*WIRE_COLUMNS).collect()
    assert want and len(rows) == len(want)
    assert all((want[r.user_id, r.produced_at], *r) in deliveries for r in rows)
    assert all(f.stat().st_mtime_ns == t for f, t in before.items())
    keys = lambda df: set(map(tuple, df.select(*REPORT_KEY).collect()))
    assert keys(read_raw_table(spark, path)) == keys(accepted)
    assert backfill.backfill_raw(spark, records, path).count() == 0
    assert backfill.backfill_raw(spark, records.limit(0), path).count() == 0
