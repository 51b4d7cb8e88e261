"""What a chain of document filters removes, in every order of the filters.

Filters interact: what one removes, the next need not. How many documents outlast a
set of filters does not depend on their order, so the report of all orders follows
from one number for each set. The sets are walked in Gray-code order, in which each
differs from the last by one filter. Documents that fail the same filters form a
cell, whose counter says how many of the filters now switched on it fails; only cells
whose counter leaves or reaches zero change the number of survivors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.sources.workspace import new_job_dir

WORD_GAP = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKUP = "[#$%&*|]"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on one text alone: too short, too repetitive, too many capitals, marks of markup. True means failed."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_GAP), "")
    n_words = F.size(words)
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": n_words < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * n_words,
        "C": 100 * capitals > MOST_CAPITALS_PERCENT * F.char_length(text),
        "D": text.rlike(MARKUP),
    }


def judged(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Each document's id as ``id``, its ``part`` (null: empty) and filters A to E as boolean columns, true if it fails.

    E fails a text that a document with a smaller id has too. Null texts are empty
    ones; rows with the same id do not count as copies of each other, and one
    without an id neither fails E nor makes others fail it.
    """
    spark = documents.sparkSession
    text = F.col(text_col)
    rows = documents.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        *[failed.alias(name) for name, failed in text_failures(text).items()],
        F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"),
    )
    folder = new_job_dir(spark, "judged")
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    # Joined by text and id together, so that the copies of one text do not meet in one task.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).dropna().withColumn("first", F.lit(True))
    found = rows.join(first, ["digest", "id"], "left")
    return found.withColumn("E", F.col("id").isNotNull() & F.col("first").isNull()).drop("digest", "first")


def survivors(cells: np.ndarray) -> np.ndarray:
    """For each set of filters, how much of the cells outlasts it; row k of both is for the filters in the bits of k."""
    masks = np.arange(len(cells))
    failures = np.zeros(len(cells), np.int64)
    running, states = cells.sum(0), np.zeros_like(cells)
    states[0] = running
    for step in range(1, len(cells)):
        bit = step & -step
        switched = step ^ (step >> 1)
        fails = masks & bit > 0
        if switched & bit:
            running = running - cells[fails & (failures == 0)].sum(0)
            failures[fails] += 1
        else:
            failures[fails] -= 1
            running = running + cells[fails & (failures == 0)].sum(0)
        states[switched] = running
    return states


def order_report(rows: DataFrame, filters: Sequence[str], *, part_col: str = "part", losses: Sequence[str] = ()) -> DataFrame:
    """What each filter removes at each step of every order of the filters, for each part of the rows.

    ``filters`` names boolean columns (true: fails; null counts as false), ``losses``
    columns that are 1 for rows to watch. Returns one row for each part,
    ``filter_order`` and ``step`` (from 1): ``kept``, ``removed``, ``redundant`` (fails the
    filter, but was removed earlier), ``unique_fails`` (fails this filter only), one
    ``<name>_lost`` for each of ``losses``, and ``shapley``, all that the step's filter removes over
    all orders. Parts without rows are not reported.
    """
    n = len(filters)
    mask = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    counts = [F.count(F.lit(1)).alias("rows"), *[F.count(F.when(F.col(x) == 1, 1)).alias(f"lost_{i}") for i, x in enumerate(losses)]]
    cells = rows.groupBy(F.col(part_col).alias("part"), mask.alias("mask")).agg(*counts)
    fields = [c for c in cells.columns if c != "part"]
    # At most one entry for each set of filters.
    parts = cells.groupBy("part").agg(F.collect_list(F.array(*[F.col(c).cast("long") for c in fields])).alias("cells"))

    orders = list(permutations(range(n)))
    bits = np.array(orders).reshape(-1)
    after = np.array([np.bitwise_or.accumulate([1 << i for i in order]) for order in orders]).reshape(-1)
    before = after ^ (1 << bits)
    texts = ["".join(filters[i] for i in order) for order in orders for _ in order]
    steps = np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))
    names = ["kept", "removed", "redundant", "unique_fails", *[f"{x}_lost" for x in losses], "shapley"]
    schema = T.StructType(
        [T.StructField(part_col, rows.schema[part_col].dataType), T.StructField("filter_order", T.StringType())]
        + [T.StructField("step", T.IntegerType())]
        + [T.StructField(name, T.LongType()) for name in names]
    )

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, found in enumerate(batch["cells"].to_pylist()):
                table = np.zeros((1 << n, len(found[0]) - 1), np.int64)
                for at, *values in found:
                    table[at] = values
                states = survivors(table)
                lost = states[before] - states[after]
                removed = lost[:, 0]
                fails = np.array([table[np.arange(1 << n) & (1 << k) > 0, 0].sum() for k in range(n)])
                alone = np.array([states[(1 << n) - 1 - (1 << k), 0] - states[-1, 0] for k in range(n)])
                shapley = np.array([removed[bits == k].sum() for k in range(n)])
                columns = [states[after, 0], removed, fails[bits] - removed, alone[bits], *lost[:, 1:].T, shapley[bits]]
                part = batch["part"][i : i + 1].take(pa.array(np.zeros(len(bits), np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part, pa.array(texts), pa.array(steps), *[pa.array(np.ascontiguousarray(c)) for c in columns]],
                    names=schema.names,
                )

    return parts.mapInArrow(report, schema)
