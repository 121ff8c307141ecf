"""The live chain from feed envelopes to the vessel map, whatever breaks off, against one batch over all envelopes."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from wakeline.plans.last_position import last_position, read_last_position
from wakeline.plans.maintenance import read_raw_table
from wakeline.plans.staging import stage_reports
from wakeline.streaming import live
from wakeline.streaming.live import LiveTables


def rows(df, columns=None):
    norm = lambda v: float(f"{v:.9g}") if isinstance(v, float) else v
    return Counter(tuple(norm(v) for v in r) for r in df.select(*(columns or df.columns)).collect())


def test_a_withdrawn_value_gives_way_to_an_older_one(spark, tmp_path):
    """A later capture of the same report without a heading hides the one before; the vessel's older heading counts again."""
    body = ('{{"MessageType": "PositionReport", "Message": {{"PositionReport": {{"MessageID": 1, "UserID": 7, "Longitude": 28.9, '
            '"Latitude": 41.0, "PositionAccuracy": true, "Raim": false, "Timestamp": 5, "Cog": 10.0, "Sog": {sog}, "TrueHeading": {heading}, '
            '"RateOfTurn": 0, "NavigationalStatus": 0, "SpecialManoeuvreIndicator": 0}}}}}}')
    # Made-up envelopes: (capture id, time, speed, heading); 511 means that the heading is not available.
    batches = [[(1, "2024-03-03 08:00:00", 1, 80), (2, "2024-03-03 10:00:00", 2, 100)], [(3, "2024-03-03 10:00:00", 3, 511)],
               [(4, "2024-03-03 09:00:00", 4, 90)]]
    tables, found = LiveTables(str(tmp_path)), []
    for batch_id, batch in enumerate(batches):
        frame = spark.createDataFrame([(i, at, body.format(sog=sog, heading=heading)) for i, at, sog, heading in batch],
                                      "capture_id long, captured_at string, payload string").withColumn("captured_at", F.col("captured_at").cast("timestamp"))
        for _ in range(2):  # every batch is repeated
            live.live_batch(frame, "test", batch_id, [((40.0, 28.0), (42.0, 30.0))], tables)
        found.append(read_last_position(spark, tables.last_position).select("true_heading", "sog", "total_messages").first()[:])
    assert found == [(100, 2.0, 2), (80, 3.0, 2), (90, 3.0, 3)]
