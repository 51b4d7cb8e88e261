"""Nearest neighbours by largest inner product, found along space-filling curves.

Vectors are projected to a few dimensions and put in order along a Hilbert curve,
on which neighbours in space are mostly near each other. Several projections give
several orderings. Each ordering is cut into stretches of about equal size; a query
is compared with its own stretch and those around it, and what all orderings
find is merged by the exact inner products of the original vectors. How many of the
nearest are found depends on the share of an ordering that a query sees, so this
share stays the same however many vectors there are. A table that is small enough for a
query to see whole needs one ordering only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolake.llm.near_vectors import matrix_of, usable
from chronolake.sources.workspace import new_job_dir

ORDERINGS = 16
# The share of each ordering that a query sees at least. A sixteenth finds over 0.9 of the nearest even without clusters.
SEEN_SHARE = 1 / 16
# Vectors in a stretch of an ordering, at least and at most. A task holds one stretch.
STRETCH, LARGEST_STRETCH = 16_384, 65_536
# Stretches of a table that every query sees whole, so that several tasks share it.
WHOLE_STRETCHES = 8
# Scores that a task holds at once.
SCORES_AT_ONCE = 1 << 22
PROJECTED, STEPS_LOG2 = 8, 6


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of cells given by their coordinates, each of ``bits`` bits."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns of each finer level
        step, below = 1 << level, (1 << level) - 1
        for i in range(n):
            high = (x[i] & step) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> level & 1)
    return key


def layout(total: int) -> tuple[int, int, int]:
    """For so many vectors: the orderings to use, the stretches of each, and how many a query sees on either side of its own."""
    cuts = max(1, round(total / min(max(STRETCH, total * SEEN_SHARE / 3), LARGEST_STRETCH)))
    reach = max(1, math.ceil((cuts * SEEN_SHARE - 1) / 2))
    if cuts <= 2 * reach + 1:  # more orderings would only find the same again
        return 1, WHOLE_STRETCHES, WHOLE_STRETCHES
    return ORDERINGS, cuts, reach


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, *, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``; equal scores go to
    smaller ids. A row is never its own neighbour. Vectors without direction, with a
    null id or of another length than most take no part. Repeated rows count once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(usable("vector") & F.col("id").isNotNull()).withColumn("digest", F.xxhash64("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kind = vectors.schema[id_col].dataType.simpleString()
    out = f"query_id {kind}, {id_col} {kind}, score double"
    if not length:
        return spark.createDataFrame([], out.replace(f", {id_col}", f", rank int, {id_col}"))
    rows = rows.where(F.size("vector") == length["n"]).dropDuplicates(["id", "digest"])

    # Of equal vectors, only the k + 1 smallest ids can ever be among the nearest; found in two steps, as there may be many.
    few = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
    for keys in (["digest", "part"], ["digest"]):
        order = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
        few = few.withColumn("nth", order).where(F.col("nth") <= k + 1)
    few = few.select("id", "vector", F.lit(False).alias("asks"))
    both = few.unionAll(rows.where("asks").select("id", "vector", "asks"))

    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest = float(np.sqrt(few.agg(F.max(squares)).first()[0]))
    random = np.random.default_rng(5)
    views = [np.linalg.qr(random.standard_normal((length["n"] + 1, min(PROJECTED, length["n"] + 1))))[0] for _ in range(ORDERINGS)]
    views = np.concatenate(views, 1)

    @F.arrow_udf("array<bigint>")
    def keys(ids: pa.Array, vectors: pa.Array, asks: pa.Array) -> pa.Array:
        """A key in each ordering. One more component makes all candidates equally long, so that the nearest have the largest inner product."""
        x = matrix_of(vectors) / longest
        size = np.linalg.norm(x, axis=1)
        asks = asks.to_numpy(zero_copy_only=False)
        x[asks] /= size[asks, None]
        x = np.column_stack([x, np.where(asks, 0, np.sqrt(np.maximum(1 - size**2, 0)))])
        spread = 3 / np.sqrt(x.shape[1])
        cells = np.clip((x @ views / spread + 1) / 2 * (1 << STEPS_LOG2), 0, (1 << STEPS_LOG2) - 1).astype(np.int64)
        cells = cells.reshape(len(x), ORDERINGS, -1)
        found = np.stack([hilbert_keys(cells[:, o], STEPS_LOG2) for o in range(ORDERINGS)], 1)
        # The lowest bits tell equal cells apart, so that even many of them can be cut.
        found = found << 15 | (ids.to_numpy() & 0x7FFF)[:, None]
        edges = pa.array(np.arange(len(x) + 1, dtype=np.int32) * ORDERINGS)
        return pa.ListArray.from_arrays(edges, pa.array(found.reshape(-1)))

    folder = new_job_dir(spark, "curves")
    both.withColumn("keys", keys(F.xxhash64("id"), "vector", "asks")).write.parquet(folder)
    both = spark.read.parquet(folder)
    orderings, cuts, reach = layout(both.where("not asks").count())
    placed = both.select("id", "vector", "asks", F.posexplode(F.slice("keys", 1, orderings)).alias("ordering", "key"))
    shares = [i / cuts for i in range(1, cuts)]
    edges = placed.where("not asks").groupBy("ordering").agg(F.percentile_approx("key", shares, 100 * cuts).alias("edges"))
    placed = placed.join(F.broadcast(edges), "ordering")  # one row for each ordering
    stretch = F.aggregate("edges", F.lit(0), lambda n, e: n + (F.col("key") > e).cast("int"))
    placed = placed.withColumn("stretch", stretch)
    # Near an end of the ordering, a query sees more on the other side.
    low = F.greatest(F.least(F.col("stretch") - reach, F.lit(cuts - 1 - 2 * reach)), F.lit(0))
    seen = F.when(F.col("asks"), F.sequence(low, F.least(low + 2 * reach, F.lit(cuts - 1))))
    placed = placed.withColumn("stretch", F.explode(F.coalesce(seen, F.array("stretch"))))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table["asks"].to_numpy()
        ids, x = table["id"].to_numpy(), matrix_of(table["vector"].combine_chunks())
        own, own_ids, x, ids = x[asks], ids[asks], x[~asks], ids[~asks]
        found = [(own_ids[:0], ids[:0], np.zeros(0))]
        step = max(1, SCORES_AT_ONCE // max(len(x), 1))
        for i in range(0, len(own) if len(x) else 0, step):
            scores = own[i : i + step] @ x.T
            scores[own_ids[i : i + step, None] == ids] = -np.inf
            least = np.partition(scores, -min(k, len(x)), 1)[:, -min(k, len(x))]
            query, at = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            order = np.lexsort((ids[at], -scores[query, at], query))
            query, at = query[order], at[order]
            first = np.searchsorted(query, query)
            best = np.arange(len(query)) - first < k
            query, at = query[best], at[best]
            found.append((own_ids[i + query], ids[at], scores[query, at]))
        return pa.table(dict(zip(["query_id", id_col, "score"], map(np.concatenate, zip(*found)))))

    found = placed.select("ordering", "stretch", "id", "vector", "asks").groupBy("ordering", "stretch").applyInArrow(compare, out)
    # The same pair can differ in its last bit between stretches.
    found = found.groupBy("query_id", id_col).agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", id_col, "score")
