"""The watch for silent vessels against SQL over the whole table, and the changes that it tells."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows
from conftest import data_root
from wakeline.streaming import replay, silence


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alarms_of_a_stopped_and_resumed_stream(spark, folder):
    tables_dir = f"{data_root()}/{folder}"
    assert_same_rows(replay.silence_alarms(spark, tables_dir), tables_dir, silence.SILENCE_ALARMS_SQL)


def at(hour: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def test_changes_are_told_once(spark, tmp_path, monkeypatch):
    """Made-up reports of two vessels; every batch breaks off before its stretches are written, or runs twice."""
    batches = [
        [("a", 0), ("b", 0), ("b", 6)],                 # exactly six hours are no silence
        [("b", 6.5)],                                   # a is due although the batch does not mention it
        [("a", 20), ("b", 12), ("b", 18), ("b", 20)],   # a returns
        [("a", 10), ("a", 10)],                         # late: splits the silence of a
        [("a", 5), ("a", 15)],                          # late: no silence of a is left
    ]
    want = [
        set(),
        {("a", 0, None, "raised")},
        {("a", 0, 20, "closed")},
        {("a", 0, 10, "corrected"), ("a", 10, 20, "raised")},
        {("a", 0, None, "withdrawn"), ("a", 10, None, "withdrawn")},
    ]
    write, hour = silence.write_unpartitioned, lambda t: None if t is None else (t - at(0).replace(tzinfo=None)).total_seconds() / 3600
    for number, batch in enumerate(batches):
        reports = spark.createDataFrame([(v, at(h)) for v, h in batch], "user_id string, produced_at timestamp")

        def broken(*args):
            raise RuntimeError("broken off")

        if number % 2:
            monkeypatch.setattr(silence, "write_unpartitioned", broken)
            with pytest.raises(RuntimeError):
                silence.watch_batch(reports, number, str(tmp_path))
            monkeypatch.setattr(silence, "write_unpartitioned", write)
        else:
            silence.watch_batch(reports, number, str(tmp_path))
        silence.watch_batch(reports, number, str(tmp_path))
        told = spark.read.parquet(f"{tmp_path}/changes/batch_id={number}").collect()
        assert {(r.user_id, hour(r.silent_from), hour(r.heard_again_at), r.change) for r in told} == want[number]
    assert silence.read_alarms(spark, str(tmp_path)).count() == 0
