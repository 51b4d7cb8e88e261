"""Token files: ids of whole documents, stored as compressed byte planes.

A file set is a Parquet folder. Each row is a segment, which holds whole
documents in ascending order of their id:

* ``part``, ``segment``: order of the segments; parts follow each other.
* ``first``: ids of the same part before this segment.
* ``keys``, ``sizes``: the documents' own ids and their numbers of token ids.
* ``chunks``: the chunk index. A chunk is a block of ``CHUNK_IDS`` token ids (the
  last of a segment may be shorter); the index has its number of ids, where it
  starts in ``payload`` and how long each of its four compressed planes is.
* ``payload``: the planes. Plane k has byte k of each little-endian unsigned
  32-bit id of the chunk, compressed with zstandard. The high bytes of ids are
  alike, so apart from the low ones they compress well.

A reader of one document needs only the chunks that its ids lie in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.llm.part_encoder import PartEncoder

CHUNK_IDS = 65_536
# A segment ends with the document that takes it to this many ids.
SEGMENT_IDS = 262_144

_CHUNKS = T.ArrayType(
    T.StructType(
        [
            T.StructField("n_ids", T.IntegerType()),
            T.StructField("at", T.LongType()),
            T.StructField("plane_bytes", T.ArrayType(T.IntegerType())),
        ]
    )
)
_ARROW_CHUNKS = pa.list_(
    pa.struct([("n_ids", pa.int32()), ("at", pa.int64()), ("plane_bytes", pa.list_(pa.int32()))])
)


def with_end_id(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts' ids, each text followed by the end id."""
    ends = offsets[1:] + np.arange(len(offsets) - 1)
    out = np.full(len(ids) + len(ends), end_id, np.uint32)
    inside = np.ones(len(out), bool)
    inside[ends] = False
    out[inside] = ids
    return out, np.append(0, ends + 1)


def compress_planes(ids: np.ndarray) -> tuple[list[dict], bytes]:
    """The chunk index and the payload of one segment."""
    import zstandard

    squeeze = zstandard.ZstdCompressor(level=3).compress
    chunks, planes, at = [], [], 0
    for i in range(0, len(ids), CHUNK_IDS):
        block = np.ascontiguousarray(ids[i : i + CHUNK_IDS], "<u4")
        own = [squeeze(plane.tobytes()) for plane in block.view(np.uint8).reshape(-1, 4).T]
        chunks.append({"n_ids": len(block), "at": at, "plane_bytes": [len(p) for p in own]})
        planes += own
        at += sum(map(len, own))
    return chunks, b"".join(planes)


def restore_ids(chunks: list[dict], payload: bytes) -> np.ndarray:
    """The token ids of a segment, or of those chunks of it that are given."""
    import zstandard

    expand = zstandard.ZstdDecompressor().decompress
    out = [np.zeros(0, "<u4")]
    for chunk in chunks:
        block, at = np.empty((chunk["n_ids"], 4), np.uint8), chunk["at"]
        for k, size in enumerate(chunk["plane_bytes"]):
            block[:, k] = np.frombuffer(expand(payload[at : at + size]), np.uint8)
            at += size
        out.append(block.reshape(-1).view("<u4"))
    return np.concatenate(out)


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: Callable[[], PartEncoder],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
) -> None:
    """Encodes every text, adds ``end_id`` to each and writes them in ascending order of ``id_col``.

    Null ids come first. Rows with the same id stay separate documents, in an
    order that depends on their texts only. A null text has just the end id.
    Other columns are not read. ``path`` must be new.
    """
    key, text = F.col(id_col).alias("key"), F.col(text_col).alias("text")
    ordered = documents.select(key, text).withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")
    kind = documents.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("segment", T.IntegerType()),
            T.StructField("first", T.LongType()),
            T.StructField("keys", T.ArrayType(kind)),
            T.StructField("sizes", T.ArrayType(T.LongType())),
            T.StructField("chunks", _CHUNKS),
            T.StructField("payload", T.BinaryType()),
        ]
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder().encode, TaskContext.get().partitionId()
        number, first = 0, 0
        keys: list[pa.Array] = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            chunks, payload = compress_planes(np.concatenate(ids))
            own = pa.concat_arrays(keys)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([number], pa.int32()),
                    pa.array([first], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                    pa.array([np.concatenate(sizes)], pa.list_(pa.int64())),
                    pa.array([chunks], _ARROW_CHUNKS),
                    pa.array([payload], pa.binary()),
                ],
                names=schema.names,
            )

        for batch in batches:
            row = 0
            for some, offsets in encode(batch["text"]):
                some, offsets = with_end_id(some, offsets, end_id)
                keys.append(batch["key"][row : row + len(offsets) - 1])
                row += len(offsets) - 1
                sizes.append(np.diff(offsets))
                ids.append(some)
                if sum(map(len, ids)) >= SEGMENT_IDS:
                    yield segment()
                    number, first = number + 1, first + sum(map(len, ids))
                    keys, sizes, ids = [], [], []
        if ids:
            yield segment()

    ordered.select("key", "text").mapInArrow(segments, schema).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Each document's id, ``start`` (token ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    kind = files.schema["keys"].dataType.elementType
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField(id_col, kind),
            T.StructField("first", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = restore_ids(batch["chunks"][i].as_py(), batch["payload"][i].as_py())
                sizes = batch["sizes"][i].values.to_numpy()
                ends = np.cumsum(sizes)
                edges = pa.py_buffer(np.append(0, 4 * ends).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sizes), batch["part"][i].as_py(), np.int32)),
                        batch["keys"][i].values,
                        pa.array(batch["first"][i].as_py() + ends - sizes),
                        pa.array(sizes),
                        pa.Array.from_buffers(pa.binary(), len(sizes), [None, edges, pa.py_buffer(ids)]),
                    ],
                    names=schema.names,
                )

    # One row for each part, so one task can order them.
    parts = files.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = parts.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return files.mapInArrow(documents, schema).join(parts, "part").select(
        id_col, (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids"
    )
