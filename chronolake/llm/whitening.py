"""Whitening of embeddings: their principal components at unit variance.

Vectors are rounded down to a grid first, and every different rounded vector counts
once, so that copies do not bend the directions. Spark finds the distinct vectors, their
sums and the covariance; only those sums, whose size depends on the vectors' length
alone, reach the Spark driver, where the components are extracted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.llm.eigenpairs import largest
from chronolake.sources.workspace import new_job_dir

GRID = 256
COMPONENTS = 4


def gridded(vector: str) -> Column:
    """Each component times ``GRID``, rounded down; null if the vector or any component is null or not finite."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(whole, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def rows_of(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def covariance(points: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors ``x`` with divisor ``n``, centred before they are multiplied.

    Each task adds up its own matrix. Equal rows of these then meet in one task, so no
    task holds more than one matrix however many there are.
    """
    size = len(mean)
    schema = "at int, sums array<double>"

    def rows(total: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(list(total[at]), pa.list_(pa.float64()))], names=["at", "sums"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = rows_of(batch["x"], size) - mean
            total += centred.T @ centred
        yield rows(total, np.arange(size))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((size, size)), np.zeros(size, bool)
        for batch in batches:
            at = batch["at"].to_numpy()
            np.add.at(total, at, rows_of(batch["sums"], size))
            seen[at] = True
        yield rows(total, np.flatnonzero(seen))

    found = points.select("x").mapInArrow(multiply, schema).repartition("at").mapInArrow(add, schema)
    out = np.zeros((size, size))
    for at, sums in found.collect():  # one row for each component of a vector
        out[at] = sums
    return (out + out.T) / (2 * n)


def whiten(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector, the one with the largest variance first.

    Returns one row for each usable vector and component: the id column, ``component``
    (from 1), ``n`` (distinct rounded vectors), ``deviation`` (squared distance of ``n``
    times the rounded vector from the sum of all distinct ones, exact; null if it does
    not fit), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest entry of the whitened vectors' covariance minus the identity).
    Vectors that are null or empty, hold null or non-finite components or have another
    length than most distinct ones (of two lengths as frequent, the greater) are left out,
    and so are components without variance. Rows with the same id are separate vectors.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType
    rounded = vectors.select(F.col(id_col).alias("key"), gridded(vector_col).alias("x")).where(F.size("x") > 0)
    folder = new_job_dir(spark, "distinct-vectors")
    rounded.select("x").distinct().write.parquet(folder)
    points = spark.read.parquet(folder)
    common = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = T.StructType(
        [
            T.StructField(id_col, kind),
            T.StructField("component", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("deviation", T.LongType()),
            T.StructField("whitened", T.DoubleType()),
            T.StructField("explained", T.DoubleType()),
            T.StructField("identity_error", T.DoubleType()),
        ]
    )
    if common is None:
        return spark.createDataFrame([], schema)
    size, n = common
    points = points.where(F.size("x") == size)
    sums = points.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum("value"))
    sums = np.array([total for _, total in sorted(sums.collect())], np.int64)
    spread = covariance(points, sums / n, n)
    values, directions = largest(spread, components)
    turn = directions / np.sqrt(values)
    error = float(np.abs(turn.T @ spread @ turn - np.eye(len(values))).max(initial=0))
    explained = values / np.trace(spread) if len(values) else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = rows_of(batch["x"], size)
            apart = n * x - sums
            fits = np.square(n * x.astype(float) - sums).sum(1) < 2.0**63
            row = np.repeat(np.arange(len(x)), len(values))
            columns = [
                batch["key"].take(pa.array(row)),
                pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), n)),
                pa.array(np.square(apart).sum(1)[row], mask=~fits[row]),
                pa.array(((x - sums / n) @ turn).reshape(-1)),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rounded.where(F.size("x") == size).mapInArrow(project, schema)
