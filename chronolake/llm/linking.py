"""Links between similar items that share a key, and the groups that links make.

Items that share a key are compared inside tasks, which return at most one row
for each item: how many others it links to, and the smallest item that it can reach
there. Pairs themselves are never rows. A key that many items share is dealt out
in blocks, and each task compares two blocks, so no key has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.worker_store import drop_kept
from chronolake.sources.workspace import new_job_dir

# Items of one key that a task holds on either side.
BLOCK_ITEMS = 512

# Positions of similar items: in the first list, and in the second or, if that is None, in the first again.
Pairs = tuple[np.ndarray, np.ndarray]
Compare = Callable[[pa.Array, pa.Array | None], Pairs]


def dealt_in_blocks(items: DataFrame) -> DataFrame:
    """Brings items with the same ``key`` together, two blocks at a time, for ``tasks_in`` to read.

    ``items`` has ``key``, ``item`` (both long, an item once for each key) and ``data`` (binary).
    Keys with one item are left out.
    """
    sizes = items.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ITEMS).cast("int")
    dealt = items.join(sizes, "key").select("key", "item", "data", blocks.alias("blocks"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = [F.col("key"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    dealt = dealt.select(*task, (F.col("own") < F.col("other")).alias("first"), "item", "data")
    return dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")


def tasks_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole comparisons, and where in a table each comparison begins and the last ends."""
    drop_kept()
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        task = np.stack([table[c].to_numpy() for c in ("key", "low", "high")])
        edges = np.flatnonzero(np.append(True, (task[:, 1:] != task[:, :-1]).any(0)))
        if len(edges) > 1:
            yield table.slice(0, int(edges[-1])).combine_chunks(), edges
        rest = table.slice(int(edges[-1]))
    if rest is not None and len(rest):
        yield rest.combine_chunks(), np.array([0, len(rest)])


def compare_within(items: DataFrame, compare: Compare) -> DataFrame:
    """Compares all items that share a key, as ``dealt_in_blocks`` takes them.

    Returns ``item``, ``links`` and ``smallest`` for items with links; an item has a
    row for each key and block in which it has any.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in tasks_in(batches):
            yield from found(table, edges)

    def found(table: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        item, first = table["item"].to_numpy(), table["first"].to_numpy()
        data, same = table["data"].chunk(0), table["low"].to_numpy() == table["high"].to_numpy()
        out = [np.zeros((3, 0), np.int64)]
        for a, b in zip(edges.tolist(), edges[1:].tolist()):
            if b - a < 2:
                continue
            if same[a]:
                left = right = np.arange(a, b)
                x, y = compare(data.slice(a, b - a), None)
            else:
                left, right = a + np.flatnonzero(first[a:b]), a + np.flatnonzero(~first[a:b])
                if not len(left) or not len(right):
                    continue
                x, y = compare(data.take(pa.array(left)), data.take(pa.array(right)))
            if len(x):
                out.append(_summary(item[left[x]], item[right[y]]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, 1)], ["item", "links", "smallest"])

    return dealt_in_blocks(items).mapInArrow(links, "item bigint, links bigint, smallest bigint")


def _summary(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each linked item: itself, its number of links, the smallest item it reaches through them."""
    items, at, links = np.unique(np.concatenate([x, y]), return_inverse=True, return_counts=True)
    x, y = np.split(at, 2)
    reach = np.arange(len(items))
    while True:
        low = np.minimum(reach[x], reach[y])
        now = reach.copy()
        np.minimum.at(now, x, low)
        np.minimum.at(now, y, low)
        now = now[now]
        if (now == reach).all():
            return np.stack([items, links, items[reach]])
        reach = now


def groups_of(edges: DataFrame) -> DataFrame:
    """Connected groups of the links in ``item`` and ``smallest``: each ``item`` with its ``group``, the smallest member.

    Every round passes the smallest known member on along the links and then
    lets each item take over what that member itself has found, so long chains
    need few rounds. Rounds are written to the shared job folder.
    """
    spark = edges.sparkSession
    folder = new_job_dir(spark, "groups")
    both = edges.select(F.col("item").alias("a"), F.col("smallest").alias("b"))
    both = both.unionAll(both.select("b", "a")).where("a != b").distinct()
    both.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    known = links.groupBy(F.col("a").alias("item")).agg(F.min("b").alias("low"))
    known = known.select("item", F.least("item", "low").alias("group"))
    known.write.parquet(f"{folder}/0")
    rounds = 0
    while True:
        known = spark.read.parquet(f"{folder}/{rounds}")
        near = links.join(known, F.col("b") == F.col("item")).groupBy("a").agg(F.min("group").alias("near"))
        passed = known.join(near, F.col("item") == F.col("a")).select(
            "item", F.col("group").alias("before"), F.least("group", "near").alias("group")
        )
        far = known.select(F.col("item").alias("group"), F.col("group").alias("far"))
        rounds += 1
        passed.join(far, "group").select("item", "before", F.least("group", "far").alias("group")).write.parquet(
            f"{folder}/{rounds}"
        )
        if spark.read.parquet(f"{folder}/{rounds}").where("group != before").isEmpty():
            return spark.read.parquet(f"{folder}/{rounds}").select("item", "group")


def similar_items(candidates: DataFrame, sketches: DataFrame, likely: Compare, data: DataFrame, alike: Compare) -> DataFrame:
    """Exact links among candidates: ``item``, ``links`` and ``group`` for every item with links.

    ``candidates`` has ``key`` and ``item``. Items that share a key and whose
    ``sketches`` (``item``, ``data``) are ``likely`` similar form preliminary groups. In
    these, ``data`` (``item``, ``data``) decides for every pair whether it is ``alike``.
    """
    spark = candidates.sparkSession
    folder = new_job_dir(spark, "links")
    full = candidates.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    shared = candidates.join(full, "key").join(sketches, "item")
    likely_groups = groups_of(compare_within(shared, likely))
    together = data.join(likely_groups, "item").select(F.col("group").alias("key"), "item", "data")
    compare_within(together, alike).write.parquet(folder)
    links = spark.read.parquet(folder)
    counted = links.groupBy("item").agg(F.sum("links").alias("links"))
    return counted.join(groups_of(links), "item")
