"""Snapshots in parts land only when whole. All rows are made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from chronolake.operators.positions import position_within
from chronolake.plans import snapshot_parts
from chronolake.settings import ACCELERATIONS_SCHEMA as SCHEMA
from chronolake.sources.lake import scan_lake
from chronolake.sources.topics import publish_messages, read_topics


def messages_of(spark, tmp_path, name, ids):
    """Messages of one snapshot of partition 001.0, three rows each, in mixed order."""
    rows = spark.createDataFrame([(i, "r", "1.0", None, 1.0, None, None) for i in ids], SCHEMA)
    publish_messages(snapshot_parts.part_messages(rows, SCHEMA, "a", max_rows=3), str(tmp_path / name))
    found = read_topics(spark, str(tmp_path / name)).collect()
    random.Random(3).shuffle(found)
    return [spark.createDataFrame([m], read_topics(spark, str(tmp_path / name)).schema) for m in found]


def test_parts_in_any_order_land_once_all_are_there(spark, tmp_path):
    root, arrived = str(tmp_path / "replica"), str(tmp_path / "arrived")

    def land(*parts):
        for part in parts:
            snapshot_parts.land_parts(part, root, arrived, SCHEMA)
        if not (tmp_path / "replica").exists():
            return []
        rows = scan_lake(spark, root, snapshot_parts.replica_schema(SCHEMA)).collect()
        assert all(r["part"] == r["idx"] // 3 and r["t"] == "001.0" for r in rows)
        return [r["reading_id"] for r in sorted(rows, key=lambda r: r["idx"])]

    old = messages_of(spark, tmp_path, "old", [4, 2, 2, 9, 7])
    new = messages_of(spark, tmp_path, "new", range(10, 17))
    assert len(old) == 2 and len(new) == 3
    assert land(old[0], old[0]) == []
    assert land(new[0], old[1]) == [2, 2, 4, 7, 9]  # copies stay
    assert land(new[1], new[0]) == [2, 2, 4, 7, 9]
    assert land(new[2]) == list(range(10, 17))
    assert land(old[0], old[1], new[1]) == list(range(10, 17))


def test_rows_are_numbered_within_keys_of_any_size(spark):
    df = spark.range(3000).select((F.col("id") * 7919 % 3001).alias("v"), F.when(F.col("id") % 10 > 0, "hot").otherwise(F.lit(None)).alias("k"))
    found = {}
    for r in position_within(df, "k", "v").collect():
        found.setdefault(r["k"], []).append((r["v"], r["idx"]))
    assert all([i for _, i in sorted(rows)] == list(range(len(rows))) for rows in found.values()) and len(found) == 2
