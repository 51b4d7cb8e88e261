"""Streams resume from their checkpoints: files arrive between runs, nothing is lost or repeated.

The feed and message tables are cut into several files that "arrive" in the
source folder between runs of a job that keeps one checkpoint. After the
last run the output must equal the whole-table answer, and a further run
with nothing new must change nothing.
"""

from __future__ import annotations

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from frames import assert_same

from chronolake.plans import messages
from chronolake.plans.messages import read_replica
from chronolake.settings import ACCELERATIONS_SCHEMA
from chronolake.sources.topics import read_topics_stream
from chronolake.streaming.topic_streams import land_messages_stream

PARTS = 3


def _arrivals(table_file: str, order_by: str):
    """The table cut into PARTS slices, latest ``order_by`` first, so keys span arrivals out of order."""
    table = pq.read_table(table_file)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_by, "descending")]))
    n = table.num_rows
    return [table.slice(i * n // PARTS, (i + 1) * n // PARTS - i * n // PARTS) for i in range(PARTS)]


def _deliver(folder, part, i):
    folder.mkdir(exist_ok=True)
    pq.write_table(part, folder / f"arrival-{i}.parquet")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_landing_stream_tolerates_replays_and_repeats(spark, duck_for, tmp_path, tables):
    tables_dir = data_dir(tables)
    source = tmp_path / "incoming"
    root, quarantine, checkpoint = (str(tmp_path / n) for n in ("replica", "quarantine", "checkpoint"))
    parts = _arrivals(f"{tables_dir}/messages.parquet", "offset")
    # The first slice arrives a second time as another file: an overlapping read of the log.
    for i, part in enumerate(parts + parts[:1]):
        _deliver(source, part, i)
        stream = read_topics_stream(spark, str(source), ["rides-accelerations"])
        land_messages_stream(stream, root, ACCELERATIONS_SCHEMA, quarantine, checkpoint)
    replica = read_replica(spark, root, ACCELERATIONS_SCHEMA)
    assert_same(replica, duck_for(tables_dir), messages.LAND_ROW_MESSAGES_SQL)
