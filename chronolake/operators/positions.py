"""Gap-free row positions and the route time keys derived from them.

A global ``row_number()`` over an unpartitioned window moves the whole table
into one task. :func:`row_position` instead sorts by ranges of the order key and
writes the rows once, each with the number of its range and its place there. One
count per range then turns these into positions, at the same cost per row however
many ranges there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake.functions.timekeys import format_key, hash_slot
from chronolake.sources.workspace import new_job_dir


def row_position(df: DataFrame, order_by: str, out: str = "pos", n_ranges: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... without gaps in ascending ``order_by`` order.

    Rows with equal keys take consecutive positions in an unspecified order;
    use a unique key (or one whose equal keys mark identical rows). Spark picks the
    number of ranges from the size of the data unless ``n_ranges`` is given. The
    numbered rows are staged in the shared job folder, so positions never change
    when a task runs again.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(n_ranges, order_by) if n_ranges else df.repartitionByRange(order_by)
    staging = new_job_dir(spark, "positions")
    # The upper bits of the id are the range, the lower 33 the place in it.
    ranged.sortWithinPartitions(order_by).withColumn("__id", F.monotonically_increasing_id()).write.parquet(staging)
    staged = spark.read.parquet(staging).withColumn("__range", F.shiftright("__id", 33))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so it is small enough for one task and to broadcast.
    starts = staged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    starts = starts.select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    place = F.col("__id").bitwiseAND((1 << 33) - 1)
    return (
        staged.join(F.broadcast(starts), "__range")
        .withColumn(out, (F.col("__start") + place).cast("bigint"))
        .drop("__range", "__start", "__id")
    )


def position_within(df: DataFrame, by: str, order_by: str, out: str = "idx") -> DataFrame:
    """Number the rows of each ``by`` 0, 1, 2, ... in ascending ``order_by`` order, however many there are of one."""
    numbered = row_position(df.withColumn("__order", F.struct(by, order_by)), "__order", "__pos").drop("__order")
    starts = numbered.groupBy(F.col(by).alias("__by")).agg(F.min("__pos").alias("__first"))
    found = numbered.join(starts, F.col(by).eqNullSafe(F.col("__by")))
    return found.withColumn(out, F.col("__pos") - F.col("__first")).drop("__by", "__first", "__pos")


def bucket_rows(df: DataFrame, pos: str = "pos", size: int = 600, out: str = "bucket") -> DataFrame:
    """Put each run of ``size`` consecutive positions into one bucket (second)."""
    return df.withColumn(out, F.floor(F.col(pos) / F.lit(int(size))).cast("bigint"))


def spread_slots(df: DataFrame, key: str, slots: int = 10, seed: str | None = None,
                 out: str = "slot") -> DataFrame:
    """Give each row a reproducible slot 0..slots-1 from a hash of ``key``."""
    return df.withColumn(out, hash_slot(key, slots, seed))


def route_time_keys(df: DataFrame, order_by: str = "route_id", rows_per_second: int = 600,
                    slots: int = 10, keep_parts: bool = False) -> DataFrame:
    """Add ``pos`` and the time key ``t`` = bucket second and slot tenth."""
    keyed = spread_slots(bucket_rows(row_position(df, order_by), size=rows_per_second), order_by, slots)
    keyed = keyed.withColumn("t", format_key("bucket", "slot"))
    return keyed if keep_parts else keyed.drop("bucket", "slot")
