"""Queries whose result is not a fixed table: round trips, bounds and brute force.

Each test runs the Spark job over the small tables (and the odd tables where
the case is sensitive to nulls and repeats) and checks it against a direct
computation of the same thing.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from decimal import Decimal

import pytest
from conftest import data_dir
from frames import assert_same

from chronolake.plans import feeds, messages, publish, routes
from chronolake.sources import lake

TABLES = ["sf0.001", "odd"]


@pytest.mark.parametrize("tables", TABLES)
def test_route_tsv_reads_back_exactly(spark, duck_for, tables):
    tables_dir = data_dir(tables)
    assert_same(routes.export_route_tsv(spark, tables_dir), duck_for(tables_dir), routes.ROUTE_EXPORT_SQL)


@pytest.mark.parametrize("tables", TABLES)
def test_snapshot_documents_carry_every_row(spark, duck_for, tables):
    tables_dir = data_dir(tables)
    got = {r["t"]: (r["n_rows"], json.loads(r["doc"])) for r in publish.encode_partition_snapshots(spark, tables_dir).collect()}
    rows = duck_for(tables_dir).execute(
        f"SELECT * FROM ({feeds.FEED_LAKE_SQL}) WHERE CAST(t AS DECIMAL(18,1)) BETWEEN 52.0 AND 52.5"
    ).fetchall()
    by_key: dict[str, list] = {}
    for r in rows:
        by_key.setdefault(r[2], []).append(r)
    assert set(got) == set(by_key)
    for t, want in by_key.items():
        n_rows, doc = got[t]
        assert n_rows == len(want)
        ids = [doc["reading_id"][str(i)] for i in range(n_rows)]
        assert ids == sorted(r[0] for r in want)
        assert set(doc["t"].values()) == {t}
        assert Counter(doc["ride_id"].values()) == Counter(r[1] for r in want)


@pytest.mark.parametrize("tables", TABLES)
def test_row_values_parse_back_to_rows(spark, duck_for, tables):
    tables_dir = data_dir(tables)
    want = Counter()
    for r in duck_for(tables_dir).execute(feeds.SCAN_FEED_SQL).fetchall():
        want[(r[0], r[1], r[2], r[3].isoformat(timespec="microseconds") if r[3] else None)] += 1
    got = Counter()
    for r in publish.encode_row_values(spark, tables_dir).collect():
        value = json.loads(bytes(r["value"]).decode("utf-8"))
        assert json.loads(bytes(r["wrapped"]).decode("utf-8")) == bytes(r["value"]).decode("utf-8")
        assert value["reading_id"] == r["reading_id"]
        assert set(value) == {"reading_id", "ride_id", "t", "recorded_at", "x", "y", "z"}
        got[(value["reading_id"], value["ride_id"], value["t"], value["recorded_at"])] += 1
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_approximate_key_counts_within_five_percent(spark, duck_for, tables):
    tables_dir = data_dir(tables)
    exact = dict(duck_for(tables_dir).execute(
        "SELECT topic, count(DISTINCT key) FROM messages WHERE key IS NOT NULL GROUP BY topic").fetchall())
    positions = dict(duck_for(tables_dir).execute(
        'SELECT topic, count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM messages) GROUP BY topic'
    ).fetchall())
    rows = messages.approx_distinct_keys_per_topic(spark, tables_dir).collect()
    assert {r["topic"] for r in rows} == set(positions)
    for r in rows:
        assert r["n_messages"] == positions[r["topic"]]
        assert abs(r["approx_keys"] - exact.get(r["topic"], 0)) <= 0.05 * exact.get(r["topic"], 0)


@pytest.mark.parametrize("tables", TABLES)
def test_lateness_quantiles_bounded_by_exact_counts(spark, duck_for, tables):
    tables_dir = data_dir(tables)
    exact = {r[0]: r[1:] for r in duck_for(tables_dir).execute(feeds.LATENESS_COUNTS_SQL).fetchall()}
    for r in feeds.lateness_quantiles(spark, tables_dir).collect():
        n_late, max_lateness = exact[r["feed"]]
        assert r["n_late"] == n_late
        assert r["max_lateness"] == pytest.approx(float(max_lateness))
        assert r["p50"] <= r["p90"] <= r["p99"] <= r["max_lateness"]


@pytest.mark.parametrize("tables", TABLES)
def test_published_messages_are_the_due_rows(spark, duck_for, tables):
    tables_dir = data_dir(tables)
    due = f"CAST({feeds._canon()} AS DECIMAL(18,1)) <= 52.5"
    want = Counter(
        (topic, str(rid), t)
        for topic, rid, t in duck_for(tables_dir).execute(
            f"SELECT 'rides-accelerations', reading_id, {feeds._canon()} FROM accelerations WHERE {due} "
            f"UNION ALL SELECT 'rides-locations', reading_id, {feeds._canon()} FROM locations WHERE {due}"
        ).fetchall()
    )
    got = Counter()
    for r in publish.publish_due_partitions(spark, tables_dir).collect():
        value = json.loads(r["value"])
        assert r["key"] == str(value["reading_id"])
        if value["recorded_at"] is not None:
            assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}", value["recorded_at"])
        assert Decimal(value["t"]) <= Decimal("52.5")
        got[(r["topic"], r["key"], value["t"])] += 1
    assert got == want


@pytest.mark.parametrize("tables", TABLES)
def test_generated_keys_only_where_missing(spark, duck_for, tables):
    tables_dir = data_dir(tables)
    original = {
        (t, p, o): k
        for t, p, o, k in duck_for(tables_dir).execute(
            'SELECT DISTINCT topic, "partition", "offset", key FROM messages').fetchall()
    }
    rows = messages.assign_message_keys(spark, tables_dir).collect()
    assert len(rows) == len(original)
    generated = []
    for r in rows:
        key = original[(r["topic"], r["partition"], r["offset"])]
        assert r["generated"] == (key is None)
        if key is None:
            assert re.fullmatch(r"[0-9a-f]{32}", r["key_text"])
            generated.append(r["key_text"])
        else:
            assert r["key_text"] == bytes(key).decode("utf-8", "replace")
    assert len(set(generated)) == len(generated)


def test_tsv_keeps_empty_text_apart_from_null(spark, tmp_path):
    from pyspark.sql import types as T


    schema = T.StructType([T.StructField("pos", T.LongType()), T.StructField("a", T.StringType()),
                           T.StructField("b", T.StringType())])
    # Made-up rows for the test: empty text, null, tabs, quotes, line breaks, outer spaces, markers.
    rows = [(0, "", None), (1, " x ", "a\tb"), (2, 'q"u', "l1\nl2"), (3, "\\N", "nan"), (4, None, ""),
            (5, "ünï", "日本")]
    path = str(tmp_path / "export")
    lake.export_tsv(spark.createDataFrame(rows, schema), path, index_col="pos", single_file=True)
    import csv

    text = next(p for p in (tmp_path / "export").iterdir() if p.name.startswith("part-")).read_text(encoding="utf-8")
    assert next(csv.reader(text.splitlines(), delimiter="\t")) == ["", "a", "b"]
    assert sorted(tuple(r) for r in lake.read_tsv(spark, path, schema).collect()) == sorted(rows)


@pytest.mark.parametrize("tables", TABLES)
def test_delivery_delay_quantiles_within_rank_error(spark, duck_for, tables):
    import bisect
    import math

    tables_dir = data_dir(tables)
    delays: dict[str, list[float]] = {}
    sql = f"""
    SELECT topic, epoch("timestamp") - (epoch(TIMESTAMPTZ '2024-05-06 09:00:00+00') + tnum) AS delay
    FROM (SELECT *, TRY_CAST(json_extract_string(text, '$.t') AS DOUBLE) AS tnum
          FROM ({messages.CLASSIFIED_SQL}) WHERE status = 'row')
    WHERE tnum IS NOT NULL
    """
    for topic, delay in duck_for(tables_dir).execute(sql).fetchall():
        delays.setdefault(topic, []).append(float(delay))
    rows = messages.delivery_delay_quantiles(spark, tables_dir).collect()
    assert {r["topic"] for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[r["topic"]])
        n = len(values)
        assert r["n"] == n
        assert r["max_delay"] == pytest.approx(values[-1], abs=1e-6)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = bisect.bisect_left(values, r[name] - 1e-6)
            hi = bisect.bisect_right(values, r[name] + 1e-6)
            assert hi > lo, f"{name} is not the delay of any message"
            slack = 0.001 * n + 1
            assert lo <= math.ceil(q * n + slack) and hi >= math.floor(q * n - slack), name


@pytest.mark.parametrize("tables", TABLES)
def test_streaming_publish_sends_what_batch_publish_sends(spark, tables):
    from chronolake.streaming import topic_streams

    tables_dir = data_dir(tables)

    def messages_of(df):
        return {(r["topic"], r["key"], json.dumps(json.loads(r["value"]), sort_keys=True)) for r in df.collect()}

    streamed = topic_streams.publish_due_partitions_stream(spark, tables_dir)
    assert streamed.count() == streamed.distinct().count()
    assert messages_of(streamed) == messages_of(publish.publish_due_partitions(spark, tables_dir))


@pytest.mark.parametrize("tables", TABLES)
def test_snapshot_publish_carries_the_partition(spark, duck_for, tables):
    tables_dir = data_dir(tables)
    rows = publish.publish_snapshots_at(spark, tables_dir).collect()
    con = duck_for(tables_dir)
    want = {}
    for feed in ("accelerations", "locations"):
        ids = sorted(r[0] for r in con.execute(
            f"SELECT reading_id FROM {feed} WHERE {feeds._tick()} = 525").fetchall())
        if ids:
            want[f"rides-{feed}"] = ids
    assert {r["topic"] for r in rows} == set(want)
    for r in rows:
        assert re.fullmatch(r"[0-9a-f]{32}", r["key"])
        doc = json.loads(json.loads(r["value"]))
        n = r["n_rows"]
        assert n == len(want[r["topic"]])
        assert [doc["reading_id"][str(i)] for i in range(n)] == want[r["topic"]]
        assert set(doc["t"].values()) == {"052.5"}


@pytest.mark.parametrize("tables", TABLES)
def test_every_sent_message_has_one_receipt(spark, duck_for, tables):
    tables_dir = data_dir(tables)
    receipts = publish.send_receipts(spark, tables_dir).collect()
    positions = [(r["topic"], r["partition"], r["offset"]) for r in receipts]
    assert len(positions) == len(set(positions))
    due = f"{feeds._tick()} <= 525"
    want = Counter(
        (topic, str(rid)) for topic, rid in duck_for(tables_dir).execute(
            f"SELECT 'rides-accelerations', reading_id FROM accelerations WHERE {due} "
            f"UNION ALL SELECT 'rides-locations', reading_id FROM locations WHERE {due}").fetchall()
    )
    assert Counter((r["topic"], r["key"]) for r in receipts) == want


def test_route_compaction_merges_small_files_and_keeps_rows(spark, tmp_path):
    from chronolake.sources import lake
    from chronolake.sources.tables import read_routes

    rows = routes.clean_keyed_routes(read_routes(spark, data_dir("sf0.001")))
    root = str(tmp_path / "lake")
    lake.write_partitioned(rows.select(*routes.LAKE_COLUMNS), root, max_rows_per_file=8)
    before = {r["t"]: (r["n_rows"], r["n_files"])
              for r in lake.partition_catalog(lake.scan_lake(spark, root, routes.LAKE_SCHEMA)).collect()}
    assert any(files > 1 for _, files in before.values())
    routes.compact_route_partitions(spark, root)
    after = {r["t"]: (r["n_rows"], r["n_files"])
             for r in lake.partition_catalog(lake.scan_lake(spark, root, routes.LAKE_SCHEMA)).collect()}
    assert {t: n for t, (n, _) in after.items()} == {t: n for t, (n, _) in before.items()}
    assert all(files == 1 for _, files in after.values())


@pytest.mark.parametrize("single_file", [True, False])
def test_tsv_quotes_only_what_would_not_read_back_bare(spark, tmp_path, single_file):
    values = [" x ", "a\tb", 'say "hi"', "two\nlines", "", None, "plain", "in side", "\\N"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v string").repartition(3)
    path = tmp_path / "export"
    lake.export_tsv(df, str(path), index_col="id", single_file=single_file)
    files = [f.read_text() for f in path.glob("*.txt")]
    text = "".join(files)
    assert all(f.startswith("\tv\n") for f in files) and (len(files) == 1) == single_file
    for line in ('0\t" x "\n', '1\t"a\tb"\n', '2\t"say ""hi"""\n', '3\t"two\nlines"\n', '4\t""\n', "5\t\n", "6\tplain\n", "7\tin side\n"):
        assert line in text
    assert sorted(map(tuple, lake.read_tsv(spark, str(path), df.schema).collect())) == list(enumerate(values))
    lake.export_tsv(df.where("id < 0"), str(path), index_col="id", single_file=single_file)
    assert "".join(f.read_text() for f in path.glob("*.txt")) == "\tv\n"
