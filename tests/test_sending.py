"""Offsets of the message table and sending again after failures. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chronolake.plans import retry
from chronolake.settings import ACCELERATIONS_SCHEMA, SEND_SCHEMA
from chronolake.sources.topics import end_offsets, publish_messages, read_topics


def outgoing(spark, first, n, topic="a"):
    return spark.range(first, first + n, 1, 4).select(F.lit(topic).alias("topic"), F.col("id").cast("string").alias("key"), F.lit("1").alias("value"))


def test_offsets_have_no_gaps_over_many_sends(spark, tmp_path):
    table = str(tmp_path / "messages")
    for i, topic in enumerate("aabab"):
        publish_messages(outgoing(spark, 100 * i, 30 + i, topic), table)
    for r in read_topics(spark, table).groupBy("topic", "partition").agg(F.sort_array(F.collect_list("offset"))).collect():
        assert r[2] == list(range(len(r[2])))


def test_a_send_does_not_read_earlier_messages(spark, tmp_path):
    table = str(tmp_path / "messages")
    publish_messages(outgoing(spark, 0, 50), table)
    before = {(r[0], r[1]): r[2] for r in end_offsets(read_topics(spark, table)).collect()}
    for part in (tmp_path / "messages").glob("topic=a/*.parquet"):
        part.write_bytes(b"not to be read")
    publish_messages(outgoing(spark, 50, 50, "b"), table)
    publish_messages(outgoing(spark, 0, 50), table)
    kept = spark.read.parquet(*[str(tmp_path / "messages" / "_end_offsets" / i) for i in "01"]).where("sends = 3 and topic = 'a'")
    assert {(r[0], r[1]): r[2] for r in kept.collect()} == {k: 2 * n for k, n in before.items()}


def test_messages_sent_before_offsets_were_kept_are_counted(spark, tmp_path):
    table = str(tmp_path / "messages")
    old = outgoing(spark, 0, 3).select("topic", F.lit(1).alias("partition"), F.col("key").cast("bigint").alias("offset"),
                                       F.col("key").cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"), F.current_timestamp().alias("timestamp"))
    old.write.partitionBy("topic").parquet(table)
    publish_messages(outgoing(spark, 0, 40), table)
    assert read_topics(spark, table).where("partition = 1").groupBy("offset").count().where("count > 1").isEmpty()


@pytest.fixture
def sends(spark):
    """Reading 1 failed twice, 2 was acknowledged between failures, 3 is in no feed, 4 was acknowledged."""
    def row(i, reading, error):
        return i, "rides-accelerations", reading, dt.datetime(2024, 5, 6, 9, 0, i % 7), None, None, error

    rows = [row(1, "1", "late"), row(9, "1", "last"), row(2, "2", "x"), row(3, "2", None), row(4, "2", "y"), row(5, "3", "gone"), row(6, "4", None)]
    return spark.createDataFrame([*rows, rows[0]], SEND_SCHEMA)


def readings(spark):
    rows = [(i, "r", "52.5", None, 1.0, None, None) for i in (1, 1, 2, 4)]
    return {"accelerations": spark.createDataFrame(rows, ACCELERATIONS_SCHEMA)}


def test_only_readings_that_never_arrived_are_sent_again_and_only_once(spark, sends, tmp_path):
    table, ledger = str(tmp_path / "messages"), str(tmp_path / "ledger")
    found = sorted(map(tuple, retry.retry_sends(sends, readings(spark), table, ledger).collect()))
    assert found == [("rides-accelerations", "1", 2, "last", "052.5", True), ("rides-accelerations", "3", 1, "gone", None, False)]
    (message,) = read_topics(spark, table).collect()
    assert bytes(message["key"]) == b"1" and json.loads(bytes(message["value"]))["t"] == "052.5"
    again = retry.retry_sends(sends, readings(spark), table, ledger).collect()
    assert [r["reading"] for r in again] == ["3"] and read_topics(spark, table).count() == 1


def test_a_failed_retry_is_not_recorded(spark, sends, tmp_path, monkeypatch):
    table, ledger = str(tmp_path / "messages"), tmp_path / "ledger"

    def broken(*args):
        raise OSError("no connection")

    with monkeypatch.context() as patch:
        patch.setattr(retry, "publish_messages", broken)
        with pytest.raises(OSError):
            retry.retry_sends(sends, readings(spark), table, str(ledger))
    assert not ledger.exists()
    assert {r["reading"] for r in retry.retry_sends(sends, readings(spark), table, str(ledger)).where("resent").collect()} == {"1"}
