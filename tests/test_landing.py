"""Landing rules over small message logs made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chronolake.functions.messages import encode_row_json
from chronolake.operators.positions import row_position
from chronolake.plans import messages, routes
from chronolake.settings import ACCELERATIONS_SCHEMA, MESSAGE_SCHEMA
from chronolake.sources import lake

TOPIC = "rides-accelerations"


def log(spark, *values):
    """Messages with offsets and minutes 1, 2, ... unless a pair gives its own number."""
    rows = []
    for n, value in enumerate(values, 1):
        n, value = value if isinstance(value, tuple) else (n, value)
        text = value if isinstance(value, str) else json.dumps(value)
        rows.append((TOPIC, 0, n, None, text.encode(), dt.datetime(2024, 5, 6, 9, n)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def snapshot(t, *ids):
    return json.dumps({"reading_id": {str(i): r for i, r in enumerate(ids)}, "t": {str(i): t for i in range(len(ids))}})


def test_a_reading_that_moves_leaves_no_old_copy(spark, tmp_path):
    root, bad = str(tmp_path / "replica"), str(tmp_path / "bad")
    old, new = {"reading_id": 7, "t": "050.0", "x": 1.0}, {"reading_id": 7, "t": "051.0", "x": 2.0}
    for value in ((1, old), (2, new), (2, new), (1, old)):
        messages.land_messages(log(spark, value), root, ACCELERATIONS_SCHEMA, bad)
    rows = messages.read_replica(spark, root, ACCELERATIONS_SCHEMA).collect()
    assert [(r["reading_id"], r["t"], r["x"]) for r in rows] == [(7, "051.0", 2.0)]
    assert spark.read.parquet(root).count() == 1  # any reader of the replica sees one row


@pytest.mark.parametrize("order", [(1, 2), (2, 1), (1, 2, 1, 2)])
def test_the_newest_snapshot_wins_in_any_order(spark, tmp_path, order):
    root, bad = str(tmp_path / "replica"), str(tmp_path / "bad")
    values = {1: snapshot("052.0", 1, 2, 3), 2: snapshot("52.0", 4, 4)}
    for n in order:
        messages.land_snapshots(log(spark, (n, json.dumps(values[n]))), root, bad, ACCELERATIONS_SCHEMA)
    rows = lake.scan_lake(spark, root, messages.snapshot_replica_schema(ACCELERATIONS_SCHEMA)).collect()
    assert sorted((r["idx"], r["reading_id"], r["t"]) for r in rows) == [(0, 4, "52.0"), (1, 4, "52.0")]


def test_only_broken_values_are_undecodable_but_landing_sets_aside_all_it_cannot_use(spark, tmp_path):
    values = log(spark, "42", "[1]", "true", " null ", "{", '{"t": "050.0"}', '{"reading_id": 1, "t": "050.0"}')
    bad = messages.quarantine_rows(messages.classified(values)).collect()
    assert [(r["offset"], r["reason"]) for r in bad] == [(5, "invalid_json")]
    messages.land_messages(values, str(tmp_path / "replica"), ACCELERATIONS_SCHEMA, str(tmp_path / "bad"))
    aside = {r["offset"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert aside == {**dict.fromkeys((1, 2, 3, 4), "not_a_row"), 5: "invalid_json", 6: "missing_key"}


def test_times_without_a_zone_are_sent_as_they_are(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS recorded_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = df.select(encode_row_json([(f.name, f.dataType) for f in df.schema.fields])).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert json.loads(text) == {"recorded_at": "2024-03-10T02:30:00.000001"}


def test_positions_do_not_depend_on_the_number_of_ranges(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("key"))
    want = {k: i for i, k in enumerate(sorted(r["key"] for r in df.collect()))}
    for n in (1, 40):
        assert {r["key"]: r["pos"] for r in row_position(df, "key", n_ranges=n).collect()} == want


def test_refreshing_a_lake_without_its_columns_fails(spark, tmp_path):
    root = str(tmp_path / "lake")
    spark.sql("SELECT 'a' AS airline_alias, '000.1' AS t").write.partitionBy("t").parquet(root)
    with pytest.raises(ValueError, match="airline_name"):
        routes.refresh_route_partitions(spark, root)


def test_objects_that_repeat_a_name_are_rows_and_huge_values_are_set_aside(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("chronolake.functions.messages.PARSEABLE_BYTES", 60)
    values = log(spark, '{"reading_id":1,"reading_id":2,"t":"050.0"}', json.dumps({"reading_id": 3, "t": "050.0", "x": "1" * 60}))
    found = sorted((r["offset"], r["status"], r["reading_id"]) for r in messages.decode_rows(values).collect())
    assert found == [(1, "row", 2), (2, "too_large", None)]
    assert [(r["offset"], r["reason"]) for r in messages.quarantine_rows(messages.classified(values)).collect()] == [(2, "too_large")]
    messages.land_messages(values, str(tmp_path / "replica"), ACCELERATIONS_SCHEMA, str(tmp_path / "bad"))
    assert [r["reading_id"] for r in spark.read.parquet(str(tmp_path / "replica")).collect()] == [2]


def test_landing_reads_only_the_partitions_and_index_parts_that_it_touches(spark, tmp_path):
    root, bad = tmp_path / "replica", str(tmp_path / "bad")
    far = 1 << 30
    messages.land_messages(log(spark, *[{"reading_id": i * far, "t": f"05{i}.0"} for i in range(4)]), str(root), ACCELERATIONS_SCHEMA, bad)
    for file in [*root.glob("t=05[03].0/*.parquet"), *root.glob("_index/ids/part=0/*.parquet")]:
        file.write_bytes(b"not to be read")
        file.with_name(f".{file.name}.crc").unlink()
    messages.land_messages(log(spark, (9, {"reading_id": far, "t": "052.0"})), str(root), ACCELERATIONS_SCHEMA, bad)
    rows = spark.read.parquet(*[str(root / f"t=05{i}.0") for i in (1, 2)]).select("reading_id").collect()
    assert sorted(r[0] for r in rows) == [far, 2 * far]


def test_a_landing_that_failed_halfway_finds_older_copies_when_it_runs_again(spark, tmp_path, monkeypatch):
    root, bad = str(tmp_path / "replica"), str(tmp_path / "bad")
    messages.land_messages(log(spark, {"reading_id": 7, "t": "050.0"}), root, ACCELERATIONS_SCHEMA, bad)
    replace, moved = lake.replace_partitions, log(spark, (5, {"reading_id": 7, "t": "051.0"}))

    def broken(df, path, **options):
        if path == root:
            raise OSError("disk full")
        replace(df, path, **options)

    with monkeypatch.context() as patch:
        patch.setattr(lake, "replace_partitions", broken)
        with pytest.raises(OSError):
            messages.land_messages(moved, root, ACCELERATIONS_SCHEMA, bad)
    messages.land_messages(moved, root, ACCELERATIONS_SCHEMA, bad)
    assert [(r["reading_id"], r["t"]) for r in messages.read_replica(spark, root, ACCELERATIONS_SCHEMA).collect()] == [(7, "051.0")]


def test_snapshots_are_taken_apart_once(spark, tmp_path, monkeypatch):
    written = []
    replace = lake.replace_partitions
    monkeypatch.setattr(lake, "replace_partitions", lambda df, *a, **k: (written.append(df), replace(df, *a, **k)))
    root = str(tmp_path / "replica")
    messages.land_snapshots(log(spark, json.dumps(snapshot("050.0", 1, 2))), root, str(tmp_path / "bad"), ACCELERATIONS_SCHEMA)
    (rows,) = written
    assert "from_json" not in rows._jdf.queryExecution().optimizedPlan().toString().lower()
    assert sorted(r["reading_id"] for r in spark.read.parquet(root).collect()) == [1, 2]
