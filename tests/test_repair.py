"""Repairing replicas that have gone wrong. All rows are made up for these tests."""

from __future__ import annotations

from chronolake.plans import messages, repair
from chronolake.plans.publish import row_messages
from chronolake.settings import ACCELERATIONS_SCHEMA as SCHEMA
from chronolake.sources.topics import publish_messages, read_topics

TOPIC = "rides-accelerations"


def rows(spark, *found):
    return spark.createDataFrame([(i, "r", t, None, x, None, None) for i, t, x in found], SCHEMA)


def test_only_what_is_wrong_is_sent_and_a_second_repair_sends_nothing(spark, tmp_path):
    log, table, root, bad = (str(tmp_path / n) for n in ("log", "table", "replica", "bad"))
    landed = rows(spark, (1, "1.0", 1.0), (2, "001.0", 5.0), (4, "003.0", 4.0), (5, "002.0", 5.0), (9, "003.0", 9.0))
    publish_messages(row_messages(landed, SCHEMA, TOPIC, canonical_t=False), log)
    messages.land_messages(read_topics(spark, log), root, SCHEMA, bad)
    nan = float("nan")
    source = rows(spark, (1, "001.0", 1.0), (1, "001.0", 1.0), (2, "001.0", 2.0), (3, "2.0", nan), (4, "004.0", 4.0), (5, "2.0", 5.0))
    found = repair.repair_replica(source, root, SCHEMA, TOPIC, table, bad)
    assert sorted(map(tuple, found.collect())) == [(2, "different"), (3, "missing"), (4, "different"), (9, "extra")]
    assert sorted(bytes(r["key"]) for r in read_topics(spark, table).collect()) == [b"2", b"3", b"4"]
    for _ in range(2):
        replica = messages.read_replica(spark, root, SCHEMA).collect()
        assert sorted((r["reading_id"], float(r["t"]), r["x"]) for r in replica) == [
            (1, 1.0, 1.0), (2, 1.0, 2.0), (3, 2.0, None), (4, 4.0, 4.0), (5, 2.0, 5.0), (9, 3.0, 9.0)]
        again = repair.repair_replica(source, root, SCHEMA, TOPIC, table, bad)
        assert [tuple(r) for r in again.collect()] == [(9, "extra")] and read_topics(spark, table).count() == 3


def test_equal_partitions_are_not_compared_row_by_row(spark):
    a = rows(spark, (1, "001.0", 1.0), (2, "001.0", 2.0), (3, "002.0", 3.0))
    b = rows(spark, (2, "001.0", 2.0), (1, "001.0", 1.0), (3, "002.0", 4.0), (4, "003.0", 4.0))
    assert sorted(r["t"] for r in repair.differing_partitions(a, b).collect()) == ["002.0", "003.0"]
