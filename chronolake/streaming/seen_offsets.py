"""Which message positions a stream has seen, as intervals of offsets.

Reads of a log may overlap, and each message is to count once. Remembering every
message would make the state grow with the log; the offsets of a topic partition
follow each other, so they merge into few intervals, one if there are no gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake.sources import small_state

WHERE = ["topic", "partition"]
COLUMNS = "topic string, partition int, first bigint, last bigint"
# Offsets are looked up in blocks, so that a message is compared with few intervals.
BLOCK = 4096


def merged(intervals: DataFrame, by: list[str]) -> DataFrame:
    """Intervals ``first`` to ``last`` of each ``by``, joined where they touch or overlap."""
    order = Window.partitionBy(*by).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1))
    runs = intervals.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*by, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def _block(c: str):
    return F.floor(F.col(c) / F.lit(BLOCK))


def unseen(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The messages of a batch whose position no earlier batch had, each once."""
    seen, _ = small_state.read_before(batch.sparkSession, path, batch_id, COLUMNS)
    fresh = batch.dropDuplicates([*WHERE, "offset"]).withColumn("__block", _block("offset"))
    blocks = fresh.select(*WHERE, "__block").distinct()
    near = seen.join(blocks, WHERE).where(F.col("__block").between(_block("first"), _block("last")))
    near = near.select(*[F.col(c).alias(f"__{c}") for c in WHERE], F.col("__block").alias("__near"), "first", "last")
    same = (F.col("topic") == F.col("__topic")) & (F.col("partition") == F.col("__partition")) & (F.col("__block") == F.col("__near"))
    return fresh.join(near, same & F.col("offset").between(F.col("first"), F.col("last")), "left_anti").drop("__block")


def remember(batch: DataFrame, path: str, batch_id: int) -> None:
    """Adds a batch's positions; called after the batch's output is written, so that a repeated batch finds the same state."""
    seen, _ = small_state.read_before(batch.sparkSession, path, batch_id, COLUMNS)
    own = batch.select(*WHERE, _block("offset").alias("block"), F.col("offset").alias("first"), F.col("offset").alias("last"))
    # Within blocks first, so that a topic partition brings one task only a few rows of each block.
    own = merged(own, [*WHERE, "block"]).select(*WHERE, "first", "last")
    small_state.write_version(merged(own.unionByName(seen), WHERE), path, batch_id)
