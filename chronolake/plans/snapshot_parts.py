"""Snapshots cut into numbered messages of limited size, landed once all parts are there.

A part's value is a snapshot document of some of the partition's rows, with their
indexes in the whole partition. Its key says which snapshot it belongs to:
``<snapshot>:<time key>:<part>:<number of parts>``. Snapshots sort by the time they were cut.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.functions.messages import wrap_json_text
from chronolake.functions.timekeys import canonical_key, key_in_range
from chronolake.operators.positions import position_within
from chronolake.operators.snapshots import encode_snapshots, explode_snapshot
from chronolake.plans.feeds import FEED_SNAPSHOTS_SQL
from chronolake.plans.messages import classified, snapshot_documents
from chronolake.plans.publish import FEEDS, topic_name
from chronolake.settings import FEED_SCHEMAS
from chronolake.sources import lake
from chronolake.sources.tables import read_feed
from chronolake.sources.topics import publish_messages, read_topics
from chronolake.sources.workspace import new_job_dir

MOST_ROWS = 10

_KEY = r"^([^:]+):([^:]+):(\d+):(\d+)$"

# Arrived parts; part -1 stands for the snapshot that the replica has.
PART_SCHEMA = T.StructType(
    [
        T.StructField("snapshot", T.StringType()),
        T.StructField("part", T.LongType()),
        T.StructField("n_parts", T.LongType()),
        T.StructField("doc", T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
        T.StructField("t", T.StringType()),
    ]
)


def part_messages(rows: DataFrame, schema: T.StructType, topic: str, max_rows: int = MOST_ROWS) -> DataFrame:
    """``topic, key, value`` of a new snapshot of every partition in ``rows``, no message with more than ``max_rows``.

    Rows are numbered by ascending ``reading_id`` without bringing a partition into one task.
    """
    indexed = position_within(rows.withColumn("t", canonical_key("t")), "t", "reading_id")
    sizes = indexed.groupBy("t").agg(F.ceil(F.count(F.lit(1)) / max_rows).alias("n_parts"))
    cut = indexed.join(sizes, "t").withColumn("message", F.struct("t", F.floor(F.col("idx") / max_rows).alias("part"), "n_parts"))
    columns = [(f.name, f.dataType) for f in schema.fields]
    docs = encode_snapshots(cut, columns, "idx", by="message", index_col="idx")
    snapshot = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    key = F.concat_ws(":", F.lit(snapshot), "message.t", F.col("message.part").cast("string"), F.col("message.n_parts").cast("string"))
    return docs.select(F.lit(topic).alias("topic"), key.alias("key"), wrap_json_text("doc").alias("value"))


def replica_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("idx", T.LongType()), T.StructField("part", T.LongType())]
                        + [f for f in schema.fields if f.name != "t"] + [schema["t"]])


def land_parts(messages: DataFrame, root: str, arrived: str, schema: T.StructType) -> None:
    """Take in parts and replace each replica partition whose newest snapshot is complete.

    Parts may come in any order, in any number of calls and more than once. Those of a
    snapshot that lacks some wait in ``arrived``, and the replica keeps its partition
    as it was. A snapshot older than the one that the replica has is dropped.
    """
    spark = messages.sparkSession
    work = new_job_dir(spark, "parts")
    key = F.col("key").cast("string")
    found = snapshot_documents(classified(messages)).where(F.col("doc").isNotNull() & key.rlike(_KEY)).select(
        F.regexp_extract(key, _KEY, 1).alias("snapshot"), F.regexp_extract(key, _KEY, 3).cast("bigint").alias("part"),
        F.regexp_extract(key, _KEY, 4).cast("bigint").alias("n_parts"), "doc", F.regexp_extract(key, _KEY, 2).alias("t"))
    found.write.parquet(f"{work}/new")
    found = spark.read.parquet(f"{work}/new")
    if lake.path_exists(spark, arrived):
        found = found.unionByName(lake.in_partitions(lake.scan_lake(spark, arrived, PART_SCHEMA), found.select("t")))
    found.dropDuplicates(["t", "snapshot", "part"]).write.parquet(f"{work}/parts")
    parts = spark.read.parquet(f"{work}/parts")

    landed = F.min("part") == -1
    snapshots = parts.groupBy("t", "snapshot").agg(landed.alias("landed"), (F.count(F.lit(1)) == F.max("n_parts")).alias("whole"))
    newest = snapshots.where("landed OR whole").groupBy("t").agg(F.max(F.struct("snapshot", "landed")).alias("newest"))
    newest.select("t", "newest.*").write.parquet(f"{work}/newest")
    newest = spark.read.parquet(f"{work}/newest")

    take = parts.join(newest.where(~F.col("landed")).drop("landed"), ["t", "snapshot"]).select("t", "part", "doc")
    rows = explode_snapshot(take.withColumnRenamed("t", "own_t"), "doc", [(f.name, f.dataType) for f in schema.fields])
    rows = rows.withColumn("t", F.col("own_t")).select(*replica_schema(schema).fieldNames())
    lake.replace_partitions(rows, root, one_file_per_key=False)

    # Newer parts wait on; the newest snapshot that the replica has leaves a mark in place of its parts.
    kept = newest.select("t", F.col("snapshot").alias("has"))
    waiting = parts.join(kept, "t", "left").where(F.col("has").isNull() | (F.col("snapshot") > F.col("has"))).drop("has")
    marks = newest.select("snapshot", F.lit(-1).cast("bigint").alias("part"), F.lit(None).cast("bigint").alias("n_parts"),
                          F.lit(None).cast(PART_SCHEMA["doc"].dataType).alias("doc"), "t")
    lake.replace_partitions(waiting.unionByName(marks), arrived, one_file_per_key=False)


def replicate_snapshots_in_parts(spark: SparkSession, tables_dir: str, until: str = "052.5", max_rows: int = MOST_ROWS) -> DataFrame:
    """Publish both feeds' due partitions as snapshots in parts and land them; return both replicas."""
    work = new_job_dir(spark, "in-parts")
    replicas = []
    for feed in FEEDS:
        schema, topic, root = FEED_SCHEMAS[feed], topic_name(feed), f"{work}/replica-{feed}"
        due = read_feed(spark, tables_dir, feed).where(key_in_range("t", None, until))
        publish_messages(part_messages(due, schema, topic, max_rows), f"{work}/messages")
        land_parts(read_topics(spark, f"{work}/messages", [topic]), root, f"{work}/arrived-{feed}", schema)
        rows = lake.scan_lake(spark, root, replica_schema(schema))
        replicas.append(rows.select(F.lit(topic).alias("topic"), "t", "idx", "part", *[n for n in schema.fieldNames() if n != "t"]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), replicas)


# ---------------------------------------------------------------- SQL stating the result (DuckDB dialect)

SNAPSHOTS_IN_PARTS_SQL = f"SELECT *, idx // 10 AS part FROM ({FEED_SNAPSHOTS_SQL})"
