"""The streamed route lake equals the one built from all routes at once, however they arrive."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from frames import norm

from chronolake.plans.routes import clean_routes, keyed_routes, read_refreshed, stamp_routes
from chronolake.settings import STAMPED_ROUTE_SCHEMA
from chronolake.sources.lake import partition_catalog, scan_lake
from chronolake.streaming.route_stream import stream_refresh_routes

ROWS_PER_SECOND = 25


def rows_of(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("order", ["ascending", "descending", "mixed"])
def test_any_files_in_any_order_give_the_lake_of_all_routes(spark, tmp_path, order):
    table = pq.read_table(f"{data_dir('odd')}/routes.parquet")
    ids = sorted(range(table.num_rows), key=lambda i: table["route_id"][i].as_py())[:260]
    if order == "mixed":
        random.Random(1).shuffle(ids)
    files = [ids[a : a + n] for a, n in ((0, 100), (100, 7), (107, 93), (200, 60))]
    files = files[::-1] if order == "descending" else files
    source = tmp_path / "incoming"
    source.mkdir()
    root, arrived, checkpoint = (str(tmp_path / n) for n in ("lake", "arrived", "checkpoint"))
    for i, rows in enumerate([*files, []]):  # the last run finds nothing new
        if rows:
            pq.write_table(table.take(rows), source / f"arrival-{i}.parquet")
        stream_refresh_routes(spark, str(source), root, arrived, checkpoint, rows_per_second=ROWS_PER_SECOND, ids_per_range=50)
        together = spark.read.parquet(str(source))
        want = stamp_routes(clean_routes(keyed_routes(together, rows_per_second=ROWS_PER_SECOND)))
        assert rows_of(read_refreshed(spark, root)) == rows_of(want)
    catalog = partition_catalog(scan_lake(spark, root, STAMPED_ROUTE_SCHEMA)).collect()
    assert {r["n_files"] for r in catalog} == {1} and {r["t"] for r in catalog} == {r["t"] for r in want.select("t").distinct().collect()}


def test_a_source_without_a_stored_name_fails(spark, tmp_path):
    spark.sql("SELECT 1L AS route_id, struct('a' AS alias) AS airline").write.parquet(str(tmp_path / "incoming"))
    with pytest.raises(Exception, match="callsign"):
        stream_refresh_routes(spark, *(str(tmp_path / n) for n in ("incoming", "lake", "arrived", "checkpoint")))
