"""Online packing of token ids into sequences, in one pass and bounded space.

Each task keeps a fixed number of sequences open. A document goes where it leaves
the smallest gap. If it fits nowhere, its head fills up the fullest open sequence,
which is then complete, and the rest is placed anew. What is still open when a task
ends is merged over all tasks: laid end to end and cut at the sequence length. The
very last ids become sequences of falling powers of two, which need no padding.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.llm.token_files import with_end_id
from chronolake.llm.word_encoder import WordEncoder
from chronolake.sources.workspace import new_job_dir

SEQUENCE_TOKENS = 4096
OPEN_WINDOWS = 64
# Complete sequences that a task hands on together.
WINDOWS_PER_BATCH = 256

# A piece in a window: its document and that document's tokens, its start there, its ids and its offset in the window.
Piece = tuple[Any, int, int, bytes, int]


class OpenWindows:
    """Sequences that are still filling, at most ``most`` at a time."""

    def __init__(self, capacity: int, most: int):
        self._capacity, self._most, self._next = capacity, most, 0
        self._gaps: list[tuple[int, int]] = []  # free tokens and number of each open window, the fullest first
        self._pieces: dict[int, list[Piece]] = {}

    def add(self, document: Any, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Places a document's token ids and gives the windows that this completes."""
        start, size = 0, len(ids)
        while start < size:
            rest = size - start
            at = bisect_left(self._gaps, (rest, -1))
            if at < len(self._gaps):
                gap, number = self._gaps.pop(at)
            elif rest >= self._capacity or len(self._gaps) < self._most:
                gap, number, self._next = self._capacity, self._next, self._next + 1
            else:
                gap, number = self._gaps.pop(0)
            length = min(rest, gap)
            piece = (document, size, start, ids[start : start + length].tobytes(), self._capacity - gap)
            self._pieces.setdefault(number, []).append(piece)
            start += length
            if length < gap:
                insort(self._gaps, (gap - length, number))
            else:
                yield self._pieces.pop(number)

    def left(self) -> list[list[Piece]]:
        """The windows that are still open."""
        return list(self._pieces.values())


def tail_starts(n: int) -> list[int]:
    """Where sequences of falling powers of two start that hold ``n`` tokens together, and ``n`` itself."""
    starts = [0]
    while starts[-1] < n:
        starts.append(starts[-1] + (1 << ((n - starts[-1]).bit_length() - 1)))
    return starts


def _merged(left: DataFrame, capacity: int) -> DataFrame:
    """Lays the tasks' open windows end to end and cuts them into full sequences and a tail without padding."""
    # One row for each task, so one task can order them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = left.groupBy("part").agg(F.sum("length").alias("n"))
    total = tasks.agg(F.sum("n")).first()[0] or 0
    tasks = tasks.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    full, tail = total // capacity, F.array(*[F.lit(x).cast("long") for x in tail_starts(total % capacity)])
    end = F.lit(full * capacity)

    def sequence_at(position: Column) -> Column:
        in_tail = F.size(F.filter(tail, lambda start: start <= position - end)) - 1
        return F.when(position < end, F.floor(position / capacity)).otherwise(full + in_tail).cast("long")

    def start_of(sequence: Column) -> Column:
        return F.when(sequence < full, sequence * capacity).otherwise(end + F.get(tail, (sequence - full).cast("int")))

    at = F.col("before") + F.col("offset")
    rows = left.join(tasks, "part").withColumn("at", at)
    rows = rows.withColumn("new", F.explode(F.sequence(sequence_at(F.col("at")), sequence_at(F.col("at") + F.col("length") - 1))))
    rows = rows.withColumn("from", F.greatest("at", start_of(F.col("new"))) - F.col("at"))
    rows = rows.withColumn("to", F.least(F.col("at") + F.col("length"), start_of(F.col("new") + 1)) - F.col("at"))
    ids = F.substring("ids", (4 * F.col("from") + 1).cast("int"), (4 * (F.col("to") - F.col("from"))).cast("int"))
    return rows.select(
        "key",
        (F.col("start") + F.col("from")).alias("start"),
        (F.col("to") - F.col("from")).alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        (-1 - F.col("new")).alias("sequence_id"),
        (F.col("at") + F.col("from") - start_of(F.col("new"))).alias("offset"),
    )


def pack_online(
    documents: DataFrame,
    encoder: Callable[[], WordEncoder],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    capacity: int = SEQUENCE_TOKENS,
    windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Token ids of every text with the end id, cut where needed and packed without padding.

    Returns one row for each piece: the id column, ``start`` (ids of the same
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` (below 0 for what was merged at the end) and ``offset``.
    Every sequence holds ``capacity`` ids, but for the last ones, whose lengths are
    different powers of two. A null text has just the end id; rows with the same
    or a null id stay documents of their own; other columns are not read.
    The pieces are staged once in the shared job folder, so that a lost executor
    cannot change which ids went where.
    """
    spark = documents.sparkSession
    kind = documents.schema[id_col].dataType
    longs = ("start", "length", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType(
        [T.StructField("key", kind), T.StructField("ids", T.BinaryType())]
        + [T.StructField(name, T.LongType()) for name in longs]
        + [T.StructField("part", T.IntegerType()), T.StructField("open", T.BooleanType())]
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder().encode, TaskContext.get().partitionId()
        space, done, n_done, key_type = OpenWindows(capacity, windows), [], 0, None

        def rows(found: list[tuple[int, list[Piece]]], still_open: bool) -> pa.RecordBatch:
            pieces = [(number, *piece) for number, window in found for piece in window]
            numbers, keys, sizes, starts, ids, offsets = zip(*pieces)
            columns = [starts, [len(own) // 4 for own in ids], sizes, numbers, offsets]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, key_type),
                    pa.array(ids, pa.binary()),
                    *[pa.array(column, pa.int64()) for column in columns],
                    pa.array(np.full(len(pieces), part, np.int32)),
                    pa.array(np.full(len(pieces), still_open)),
                ],
                names=schema.names,
            )

        for batch in batches:
            key_type, keys = batch["key"].type, iter(batch["key"].to_pylist())
            for ids, offsets in encode(batch["text"]):
                ids, offsets = with_end_id(ids, offsets, end_id)
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    for window in space.add(next(keys), ids[a:b]):
                        done.append(((part << 32) + n_done, window))
                        n_done += 1
                        if len(done) == WINDOWS_PER_BATCH:
                            yield rows(done, False)
                            done = []
        if done:
            yield rows(done, False)
        at, left = 0, []
        for window in space.left():  # from here on, offsets count over all open windows of the task
            left.append((0, [(*piece[:-1], at + piece[-1]) for piece in window]))
            at += window[-1][-1] + len(window[-1][-2]) // 4
        if left:
            yield rows(left, True)

    folder = new_job_dir(spark, "open-windows")
    placed = documents.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).mapInArrow(place, schema)
    placed.write.option("compression", "zstd").partitionBy("open").parquet(folder)
    staged = spark.read.schema(schema).parquet(folder)
    columns = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    complete = staged.where(~F.col("open")).select(*columns)
    return complete.unionByName(_merged(staged.where("open"), capacity)).withColumnRenamed("key", id_col)
