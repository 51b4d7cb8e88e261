"""The route lake kept complete and stamped while route files arrive in any order.

A route's time key follows from how many routes have lower ids, so a late route
moves all later ones. The arrived routes are stored by ranges of ids; the number of
routes in each range gives every row its position without sorting the table again,
and only partitions from the first changed position on are rewritten.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.functions.timekeys import format_key, key_tick
from chronolake.operators.positions import bucket_rows, spread_slots
from chronolake.plans.routes import clean_routes, project_routes, read_refreshed, stamp_routes
from chronolake.settings import ORIGIN, ROUTE_NAMES, ROWS_PER_SECOND, SLOTS, STAMPED_ROUTE_SCHEMA
from chronolake.sources import lake
from chronolake.sources.tables import table_path
from chronolake.sources.workspace import new_job_dir
from chronolake.streaming.runner import run_available

# A range holds at most so many different ids, so one task can number it.
IDS_PER_RANGE = 1 << 20

ARRIVED_SCHEMA = T.StructType(
    [T.StructField("route_id", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in ROUTE_NAMES]
    + [T.StructField("batch", T.LongType()), T.StructField("range", T.LongType())]
)


def store_routes(routes: DataFrame, arrived: str, batch_id: int, ids_per_range: int) -> None:
    """Adds a batch of projected routes to the store; a batch that is stored again replaces itself."""
    spark = routes.sparkSession
    fresh = routes.withColumn("batch", F.lit(batch_id).cast("bigint"))
    fresh = fresh.withColumn("range", F.floor(F.col("route_id") / F.lit(ids_per_range))).select(*ARRIVED_SCHEMA.fieldNames())
    if lake.path_exists(spark, arrived):
        stored = lake.scan_lake(spark, arrived, ARRIVED_SCHEMA).where(F.col("batch") != batch_id)
        fresh = fresh.unionByName(lake.in_partitions(stored, fresh.select("range"), "range"))
    lake.replace_partitions(fresh, arrived, by="range", one_file_per_key=False)


def moved_routes(spark: SparkSession, arrived: str, batch_id: int, rows_per_second: int) -> tuple[int, DataFrame] | None:
    """The first second whose rows a batch changes, and all routes from there on with their position ``pos``.

    None if the batch has no rows.
    """
    stored = lake.scan_lake(spark, arrived, ARRIVED_SCHEMA)
    lowest = stored.where(F.col("batch") == batch_id).agg(F.min("range"), F.min("route_id")).first()
    if lowest[0] is None:
        return None
    # One row for each range of ids; only the number of rows in each file is read.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    lower = stored.where((F.col("range") == lowest[0]) & (F.col("route_id") < lowest[1])).count()
    first = (starts.where(F.col("range") == lowest[0]).first()["start"] + lower) // rows_per_second
    later = starts.where(F.col("start") + F.col("n") > first * rows_per_second)
    place = F.row_number().over(Window.partitionBy("range").orderBy("route_id")) - 1
    rows = stored.join(later, "range").withColumn("pos", F.col("start") + place)
    return first, rows.where(F.col("pos") >= first * rows_per_second).select("route_id", *ROUTE_NAMES, "pos")


def stream_refresh_routes(spark: SparkSession, source: str, root: str, arrived: str, checkpoint: str,
                          origin: _dt.datetime = ORIGIN, rows_per_second: int = ROWS_PER_SECOND,
                          ids_per_range: int = IDS_PER_RANGE, max_files_per_trigger: int | None = None) -> None:
    """Keep the lake at ``root`` equal to the refreshed route lake of everything that has arrived.

    ``arrived`` is the store of routes, as the lake's own rows no longer have their ids.
    Every batch leaves the lake as if all routes had come at once, and one that is
    repeated after a failure changes nothing. A source without one of the stored
    names fails. Partitions that lose their last row are left without any.
    """
    schema = spark.read.parquet(source).schema

    def refresh(batch: DataFrame, batch_id: int) -> None:
        store_routes(project_routes(batch), arrived, batch_id, ids_per_range)
        moved = moved_routes(spark, arrived, batch_id, rows_per_second)
        if moved is None:
            return
        first, rows = moved
        keyed = spread_slots(bucket_rows(clean_routes(rows), size=rows_per_second), "route_id", SLOTS)
        stamped = stamp_routes(keyed.withColumn("t", format_key("bucket", "slot")), origin)
        lake.replace_partitions(stamped, root)
        kept = lake.scan_lake(spark, root, STAMPED_ROUTE_SCHEMA).where(key_tick("t") >= first * SLOTS)
        lake.empty_partitions(kept.select("t").distinct().join(stamped.select("t"), "t", "left_anti"), root)

    stream = lake.stream_parquet(spark, source, schema, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint))


def stream_refresh_route_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the route files into a refreshed route lake; return the lake read back."""
    work = new_job_dir(spark, "stream-routes")
    stream_refresh_routes(spark, table_path(tables_dir, "routes"), f"{work}/lake", f"{work}/arrived", f"{work}/checkpoint")
    return read_refreshed(spark, f"{work}/lake")
