"""Near-duplicate embeddings by binary codes from iterative quantisation.

A rotation is learned that brings vectors close to the corners of a cube; the
signs of a rotated vector are its code. Several rotations, each from its own
start, give several codes. Close vectors differ in few bits, so they agree in at
least one of the codes' segments almost surely, and each segment is a lookup
table of its own. What the tables bring together is told apart by the distance
of all codes, and the original vectors decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.llm.hashing import U64, mix
from chronolake.llm.linking import Pairs, similar_items
from chronolake.sources.workspace import new_job_dir

LEAST_COSINE = 0.93
# Vectors that the rotations are learned from, at most.
SAMPLE = 10_000
ROTATIONS = 4
QUANTISER_STEPS = 30
SEGMENT_BITS = 10


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix_of(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by their largest part first, so that squares stay finite."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_rotations(sample: np.ndarray, rotations: int = ROTATIONS) -> np.ndarray:
    """Rotations that make codes of the sample balanced and close to it, one after the other in columns."""
    random = np.random.default_rng(7)
    found = []
    for _ in range(rotations):
        turn = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0]
        for _ in range(QUANTISER_STEPS):
            left, _, right = np.linalg.svd(sample.T @ np.where(sample @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        found.append(turn)
    return np.concatenate(found, 1)


def near_vectors(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", within_col: str = "label"
) -> DataFrame:
    """Links vectors of the same ``within_col`` whose cosine is at least ``LEAST_COSINE``.

    Returns one row for each input row: the id, ``n_links``, ``component_id`` (the smallest
    id that links reach, itself included) and ``kept`` (whether that is its own).
    Vectors without direction, with a null ``within_col`` or of another length than
    most link with nothing. Rows with the same id are separate vectors. Null ids
    count as larger than all others.
    """
    spark = vectors.sparkSession
    folder = new_job_dir(spark, "vectors")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(within_col).alias("within"))
    rows = rows.withColumn("good", usable("vector") & F.col("within").isNotNull())
    # Numbered in the order of ids, so that the smallest number is the smallest id.
    rows = rows.repartitionByRange(F.col("id").asc_nulls_last()).sortWithinPartitions(F.col("id").asc_nulls_last())
    rows.withColumn("item", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    lengths = rows.where("good").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    found = None
    if lengths:
        good = rows.where(F.col("good") & (F.size("vector") == lengths["n"]))
        found = _links(good)
    ids = rows.select("id", "item")
    if found is None:
        joined = ids.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), "item", F.col("item").alias("group"))
    else:
        first = ids.select(F.col("item").alias("group"), F.col("id").alias("first_id"))
        joined = ids.join(found.join(first, "group"), "item", "left").select(
            "id",
            F.coalesce("links", F.lit(0)).alias("n_links"),
            F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("first_id")).alias("component_id"),
            "item",
            F.coalesce("group", "item").alias("group"),
        )
    return joined.select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("item") == F.col("group")).alias("kept")
    )


def _links(good: DataFrame) -> DataFrame:
    sample = good.orderBy(F.xxhash64("item"), "item").limit(SAMPLE).select("vector").toArrow()
    turns = learn_rotations(unit(matrix_of(sample["vector"].combine_chunks())))
    bits = turns.shape[1] // ROTATIONS
    # A pair at the least cosine differs in this share of bits; five deviations more are let through.
    share = np.arccos(LEAST_COSINE) / np.pi
    most_bits = int(np.ceil(turns.shape[1] * share + 5 * np.sqrt(turns.shape[1] * share) + 1))
    segments = [slice(r * bits + k, min(r * bits + k + SEGMENT_BITS, (r + 1) * bits)) for r in range(ROTATIONS) for k in range(0, max(bits - SEGMENT_BITS // 2, 1), SEGMENT_BITS)]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit(matrix_of(batch["vector"]))
            signs = rows @ turns >= 0
            within = mix(batch["within"].to_numpy(zero_copy_only=False).astype(np.int64).view(U64))
            keys = np.empty((len(rows), len(segments)), U64)
            for k, s in enumerate(segments):
                part = signs[:, s] @ (1 << np.arange(s.stop - s.start, dtype=np.int64))
                keys[:, k] = mix(within + U64(k << 32) + part.astype(U64))
            codes = np.packbits(signs, axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["item"],
                    pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(segments), keys.view(np.int64).reshape(-1)),
                    pa.array([c.tobytes() for c in codes], pa.binary()),
                    pa.array([r.tobytes() for r in rows], pa.binary()),
                ],
                names=["item", "keys", "code", "unit"],
            )

    folder = new_job_dir(good.sparkSession, "codes")
    within = F.xxhash64("within").alias("within")
    good.select("item", "vector", within).mapInArrow(
        coded, "item bigint, keys array<bigint>, code binary, unit binary"
    ).write.parquet(folder)
    staged = good.sparkSession.read.parquet(folder)

    def likely(a: pa.Array, b: pa.Array | None) -> Pairs:
        x = _stacked(a, np.uint8)
        y = x if b is None else _stacked(b, np.uint8)
        apart = np.zeros((len(x), len(y)), np.int16)
        for k in range(x.shape[1]):
            apart += np.bitwise_count(x[:, k, None] ^ y[:, k])
        return _upper(apart <= most_bits, b is None)

    def alike(a: pa.Array, b: pa.Array | None) -> Pairs:
        x = _stacked(a, np.float64)
        return _upper(x @ (x if b is None else _stacked(b, np.float64)).T >= LEAST_COSINE, b is None)

    return similar_items(
        staged.select(F.explode("keys").alias("key"), "item"),
        staged.select("item", F.col("code").alias("data")),
        likely,
        staged.select("item", F.col("unit").alias("data")),
        alike,
    )


def _stacked(values: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(len(values), -1)


def _upper(found: np.ndarray, same: bool) -> Pairs:
    """Positions of true cells; of a list with itself, each pair once."""
    return np.nonzero(np.triu(found, 1) if same else found)
