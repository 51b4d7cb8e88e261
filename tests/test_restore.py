"""Rebuilding lakes from a log. All messages are made up for these tests."""

from __future__ import annotations

import json

import pytest
from test_landing import TOPIC, log, snapshot

from chronolake.plans import restore
from chronolake.settings import ACCELERATIONS_SCHEMA as SCHEMA
from chronolake.sources import lake


@pytest.mark.parametrize("order", [1, -1])
def test_rows_come_before_snapshots_and_newer_messages_before_older(spark, tmp_path, order):
    root, bad = str(tmp_path / "lake"), str(tmp_path / "bad")
    values = [
        (1, {"reading_id": 1, "t": "50", "x": 1.0}), (2, {"reading_id": 1, "t": "51.0", "x": 2.0}),
        (3, json.dumps(snapshot("052.0", 1, 2, 3))), (4, json.dumps(snapshot("053.0", 3, 3))),
        (5, "{"), (6, "[1]"), (7, '"no document"'), (8, {"t": "050.0"}), (2, {"reading_id": 1, "t": "51.0", "x": 2.0}),
    ]
    for _ in range(2):  # restoring again changes nothing
        restore.restore_feed(log(spark, *values[::order]), root, SCHEMA, bad)
        rows = lake.scan_lake(spark, root, restore.restored_schema(SCHEMA)).collect()
        assert sorted((r["reading_id"], r["t"], r["x"], r["origin"]) for r in rows) == [
            (1, "051.0", 2.0, "row"), (2, "052.0", None, "snapshot"), (3, "053.0", None, "snapshot")]
        aside = sorted((r["topic"], r["partition"], r["offset"], r["reason"]) for r in spark.read.parquet(bad).collect())
        assert aside == [(TOPIC, 0, 5, "invalid_json"), (TOPIC, 0, 6, "not_a_row"), (TOPIC, 0, 7, "invalid_snapshot")]


def test_a_log_without_messages_gives_an_empty_lake(spark, tmp_path):
    root = str(tmp_path / "lake")
    restore.restore_feed(log(spark, "{}").limit(0), root, SCHEMA, str(tmp_path / "bad"))
    assert lake.scan_lake(spark, root, restore.restored_schema(SCHEMA)).count() == 0
