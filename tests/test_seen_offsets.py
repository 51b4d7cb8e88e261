"""Topic streams see each message once and keep little state. All messages are made up for these tests."""

from __future__ import annotations

import datetime as dt

from chronolake.settings import MESSAGE_SCHEMA
from chronolake.sources.lake import stream_parquet
from chronolake.streaming.seen_offsets import merged
from chronolake.streaming.topic_streams import follow_topics, keep_delivery_report


def test_repeats_are_dropped_after_restarts_and_the_state_stays_flat(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("incoming", "out", "checkpoint"))
    table = str(tmp_path / "receipts")
    arrivals = [range(0, 50), range(40, 9000), [9000, 9000, 3], range(0, 9001), [9500]]
    for offsets in arrivals:
        rows = [("a", p, o, None, b"1", dt.datetime(2024, 5, 6, 9)) for o in offsets for p in (0, 1)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(source)
        follow_topics(stream_parquet(spark, source, MESSAGE_SCHEMA, 2), out, checkpoint)
        keep_delivery_report(stream_parquet(spark, source, MESSAGE_SCHEMA, 3), table, f"{checkpoint}-2")
        listed = spark.read.parquet(out)
        expected = len(set().union(*arrivals[: arrivals.index(offsets) + 1]))
        assert listed.count() == listed.select("partition", "offset").distinct().count() == 2 * expected
        assert {(r["partition"], r["n_messages"]) for r in spark.read.parquet(table).collect()} == {(0, expected), (1, expected)}
    kept = [spark.read.parquet(str(f)).where("kept") for f in (tmp_path / "checkpoint-seen").iterdir()]
    assert max(df.count() for df in kept) == 4 and len(kept) == 2  # one gap in each partition


def test_touching_intervals_merge(spark):
    rows = [(1, 0, 4), (1, 5, 5), (1, 7, 9), (1, 2, 3), (1, 8, 8), (2, 6, 6), (1, 11, 12), (1, 10, 10)]
    df = spark.createDataFrame(rows, "k int, first long, last long")
    assert sorted(map(tuple, merged(df, ["k"]).select("k", "first", "last").collect())) == [(1, 0, 5), (1, 7, 12), (2, 6, 6)]
