"""Packing of pieces into sequences of a fixed length, by their lengths alone.

How many pieces there are of each length decides which lengths share a
sequence. That table has at most as many rows as a sequence has tokens, however
many pieces there are, so the plan is made from it on its own: lengths that fill a
gap exactly, alone or as a pair or triple, are used up together, and only what
fits nowhere exactly is placed by best fit. Spark then numbers the pieces of each
length and looks their places up in the plan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.llm.hashing import within
from chronolake.llm.part_encoder import PartEncoder
from chronolake.llm.token_files import with_end_id
from chronolake.sources.workspace import new_job_dir

SEQUENCE_TOKENS = 2048

# The task that a piece comes from, and its place among that task's pieces of the same length.
NUMBERS = ("piece_task", "piece_nth")
_NUMBER_FIELDS = [T.StructField(NUMBERS[0], T.IntegerType()), T.StructField(NUMBERS[1], T.LongType())]


class GapSums:
    """Which one, two or three of the lengths still available fill a gap exactly.

    Lengths only ever get fewer, so a combination once used up never comes back
    and the search for each sum goes on from where it last ended.
    """

    def __init__(self, available: list[int]):
        self.available = available
        self._pair_from = list(range(-1, len(available) - 1))
        self._triple_from = list(range(-2, len(available) - 2))

    def fill(self, gap: int) -> tuple[int, ...]:
        """Lengths that add up to the gap, the largest first; empty if there are none."""
        if self.available[gap]:
            return (gap,)
        return self._pair(gap) or self._triple(gap)

    def _pair(self, gap: int) -> tuple[int, ...]:
        available, a = self.available, self._pair_from[gap]
        while 2 * a >= gap:
            if available[a] and available[gap - a] > (2 * a == gap):
                self._pair_from[gap] = a
                return a, gap - a
            a -= 1
        self._pair_from[gap] = a
        return ()

    def _triple(self, gap: int) -> tuple[int, ...]:
        available, a = self.available, self._triple_from[gap]
        while 3 * a >= gap:
            pair = self._pair(gap - a) if available[a] else ()
            if pair and available[a] > pair.count(a):
                self._triple_from[gap] = a
                return a, *pair
            a -= 1
        self._triple_from[gap] = a
        return ()


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How often to fill a sequence with which lengths: (times, lengths) that use every count up."""
    available = [0] * (capacity + 1)
    for size, n in counts.items():
        available[size] = n
    sums, plan, size = GapSums(available), [], capacity
    while size:
        if not available[size]:
            size -= 1
            continue
        lengths, gap = [size], capacity - size
        available[size] -= 1
        while gap:
            more = sums.fill(gap)
            if not more:  # best fit: the longest that still goes in
                longest = next((n for n in range(min(gap, size), 0, -1) if available[n]), 0)
                if not longest:
                    break
                more = (longest,)
            for n in more:
                available[n] -= 1
                gap -= n
            lengths += more
        used = {n: lengths.count(n) for n in lengths}
        again = min(available[n] // k for n, k in used.items())
        for n, k in used.items():
            available[n] -= k * again
        plan.append((1 + again, tuple(lengths)))
    return plan


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """The plan as runs of pieces: those of one length from ``rank`` on go to sequences from ``sequence`` on."""
    runs, next_rank, sequence = [], {}, 0
    for times, lengths in plan:
        offset = 0
        for size in dict.fromkeys(lengths):
            each = lengths.count(size)
            runs.append((size, next_rank.get(size, 0), sequence, each, offset))
            next_rank[size] = next_rank.get(size, 0) + times * each
            offset += size * each
        sequence += times
    runs.sort()
    return dict(zip(("size", "rank", "sequence", "each", "offset"), np.array(runs, np.int64).reshape(-1, 5).T))


def number_by_length(batches: Iterator[pa.RecordBatch], size_col: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """Adds the task and each row's place, from 0, among the task's rows of the same length."""
    seen = np.zeros(capacity + 1, np.int64)
    task = TaskContext.get().partitionId()
    for batch in batches:
        size = pc.fill_null(batch[size_col].cast(pa.int64()), 0).to_numpy(zero_copy_only=False)
        size = np.where((size > 0) & (size <= capacity), size, 0)
        order, found = np.argsort(size, kind="stable"), np.bincount(size, minlength=capacity + 1)
        nth = np.empty(len(size), np.int64)
        nth[order] = seen[size[order]] + within(np.zeros(capacity + 1, np.int64), found)
        seen += found
        columns = [*batch.columns, pa.array(np.full(len(size), task, np.int32)), pa.array(nth)]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *NUMBERS])


def pack(pieces: DataFrame, size_col: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``: each piece's sequence and its place there, without gaps from 0.

    Every row is one piece of 1 to ``capacity`` tokens; other sizes raise
    ValueError. All columns are kept, but for earlier ones named like the two
    new ones. The rows are first written to the shared job folder, so that a
    lost executor cannot change which piece has which number. Pieces from
    :func:`cut_pieces` are numbered already; all of them must be packed.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    if not set(NUMBERS) <= set(pieces.columns):
        schema = T.StructType([*pieces.schema.fields, *_NUMBER_FIELDS])
        pieces = pieces.mapInArrow(lambda batches: number_by_length(batches, size_col, capacity), schema)
    columns = [c for c in pieces.columns if c not in NUMBERS]
    before, place = free_name(pieces, "before"), free_name(pieces, "place")
    folder = new_job_dir(spark, "pieces")
    pieces.write.option("compression", "zstd").parquet(f"{folder}/rows")  # token ids shrink well
    staged = spark.read.schema(pieces.schema).parquet(f"{folder}/rows")

    task, nth = NUMBERS
    split = staged.groupBy(size_col, task).agg(F.count(F.lit(1)).alias("n"), (F.max(nth) + 1).alias("numbered"))
    earlier = Window.partitionBy(size_col).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    split.withColumn(before, F.coalesce(F.sum("n").over(earlier), F.lit(0))).write.parquet(f"{folder}/split")
    # A table of known size: Spark sends it to every task if it is small, and shuffles otherwise.
    split = spark.read.parquet(f"{folder}/split")
    counts = {r[0]: r[1] for r in split.groupBy(size_col).agg(F.sum("n")).collect()}
    if any(size is None or not 1 <= size <= capacity for size in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    if split.where("n <> numbered").limit(1).count():
        raise ValueError("some of the pieces that were cut together are missing")
    runs = _places(plan_sequences(counts, capacity))
    run_keys = (runs["size"] << 48) + runs["rank"]

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def placed(size: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = size.to_numpy(zero_copy_only=False).astype(np.int64), rank.to_numpy(zero_copy_only=False)
        run = np.searchsorted(run_keys, (size << 48) + rank, "right") - 1
        nth, slot = np.divmod(rank - runs["rank"][run], runs["each"][run])
        out = [runs["sequence"][run] + nth, runs["offset"][run] + slot * size]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in out], ["sequence_id", "offset"])

    ranked = staged.join(split.select(size_col, task, before), [size_col, task])
    found = ranked.withColumn(place, placed(F.col(size_col), F.col(before) + F.col(nth)))
    return found.select(*columns, f"{place}.sequence_id", f"{place}.offset")


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table does not have."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def cut_pieces(
    documents: DataFrame,
    encoder: Callable[[], PartEncoder],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    longest: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Token ids of every text with the end id, cut only where a document is longer than ``longest``.

    All pieces of a cut document have ``longest`` ids, but for the first, which
    has what is left over. Returns the id column, ``piece`` (from 0), ``start``,
    ``length`` and ``ids`` (little-endian unsigned 32-bit), and the numbers that
    :func:`pack` needs. A null text has just the end id.
    """
    schema = T.StructType(
        [
            T.StructField(id_col, documents.schema[id_col].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    names = schema.names

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder().encode
        for batch in batches:
            row = 0
            for ids, offsets in encode(batch["text"]):
                ids, offsets = with_end_id(ids, offsets, end_id)
                sizes = np.diff(offsets)
                each = -(-sizes // longest)
                owner = np.repeat(np.arange(len(sizes)), each)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
                end = sizes[owner] - (each[owner] - 1 - piece) * longest
                start = np.maximum(end - longest, 0)
                edges = np.append(0, offsets[:-1][owner] + end)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"][row : row + len(sizes)].take(pa.array(owner)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(end - start, pa.int64()),
                        pa.Array.from_buffers(
                            pa.binary(), len(owner), [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(ids)]
                        ),
                    ],
                    names=names,
                )
                row += len(sizes)

    texts = documents.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        lambda batches: number_by_length(pieces(batches), "length", longest), T.StructType([*schema.fields, *_NUMBER_FIELDS])
    )
