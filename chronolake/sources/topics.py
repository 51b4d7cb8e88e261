"""Publishing to and reading from topics.

``transport`` names where messages go:

* ``"parquet"``: an append-only message table partitioned by ``topic``, with
  the columns of a Kafka record (topic, partition, offset, key, value,
  timestamp). It works on any shared storage and is what the tests use.
* ``"kafka"``: Spark's Kafka source and sink, with connection options such
  as ``kafka.bootstrap.servers``. Untested here: it needs the connector
  package and a broker.

Kafka assigns offsets itself. The message table numbers the messages of each
topic partition without gaps. It keeps the next offsets beside the messages, in
``_end_offsets``, so a send costs the same however much was sent before. Offsets
are reserved before the messages are appended: a send that fails in between leaves
a gap, but no offset is given twice. One job at a time may send to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolake.settings import MESSAGE_SCHEMA
from chronolake.sources.lake import path_exists, stream_parquet
from chronolake.sources.workspace import new_job_dir

DEFAULT_PARTITIONS = 3


def _as_binary(c):
    return F.col(c).cast("binary")


def end_offsets(messages: DataFrame) -> DataFrame:
    """Next offset (largest + 1) of every topic partition holding a message."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def publish_messages(messages: DataFrame, target: str, transport: str = "parquet",
                     options: dict[str, str] | None = None, n_partitions: int = DEFAULT_PARTITIONS,
                     max_value_bytes: int | None = None) -> None:
    """Send rows of ``topic, key, value`` (text or bytes); a failed write fails the job.

    The topic partition of a keyed message is a hash of its key, so one key
    always lands in one partition. ``max_value_bytes`` makes the job fail on
    an oversized value instead of sending it; for Kafka it defaults to the
    producer's own ``kafka.max.request.size``, and a message table has no limit.
    """
    spark = messages.sparkSession
    if transport == "kafka" and max_value_bytes is None and "kafka.max.request.size" in (options or {}):
        max_value_bytes = int(options["kafka.max.request.size"])
    msgs = messages.select("topic", _as_binary("key").alias("key"), _as_binary("value").alias("value"))
    if max_value_bytes is not None:
        msgs = msgs.withColumn(
            "value",
            F.when(F.octet_length("value") > F.lit(int(max_value_bytes)),
                   F.raise_error(F.lit(f"message value over {max_value_bytes} bytes")).cast("binary"))
            .otherwise(F.col("value")),
        )
    if transport == "kafka":
        msgs.write.format("kafka").options(**(options or {})).save()
        return
    if transport != "parquet":
        raise ValueError(f"unknown transport {transport!r}")
    part = F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.col("value"))), F.lit(int(n_partitions))).cast("int")
    _append_numbered(msgs.withColumn("partition", part), target)


def _reserved_offsets(spark: SparkSession, target: str) -> tuple[DataFrame, int]:
    """The next offset of every topic partition of a message table, and how many sends have reserved offsets."""
    # Two copies take turns, so one is whole while the other is written.
    copies = [c for c in (f"{target}/_end_offsets/{i}" for i in (0, 1)) if path_exists(spark, f"{c}/_SUCCESS")]
    if copies:
        ends = spark.read.parquet(*copies)
        sends = ends.agg(F.max("sends")).first()[0]
        return ends.where(F.col("sends") == sends).drop("sends"), sends
    if path_exists(spark, target):  # messages from before the offsets were kept
        return end_offsets(read_topics(spark, target)), 0
    return spark.createDataFrame([], "topic string, partition int, end_offset bigint"), 0


def _append_numbered(msgs: DataFrame, target: str) -> None:
    """Appends messages with consecutive offsets in each topic partition.

    They are staged in order of topic partition within each task, so the number of
    messages of each task and topic partition tells every message its offset,
    and no message is shuffled.
    """
    spark = msgs.sparkSession
    staging = new_job_dir(spark, "outgoing")
    where = ["topic", "partition"]
    msgs.sortWithinPartitions(*where).withColumn("id", F.monotonically_increasing_id()).write.parquet(staging)
    # The upper bits of the id are the task, the lower 33 the place in it.
    staged = spark.read.parquet(staging).withColumn("task", F.shiftright("id", 33))
    counts = staged.groupBy(*where, "task").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    earlier = Window.partitionBy(*where).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ends, sends = _reserved_offsets(spark, target)
    starts = counts.join(ends, where, "left").fillna(0, ["end_offset"])
    starts = starts.withColumn("start", F.col("end_offset") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    starts.write.parquet(f"{staging}-starts")
    starts = spark.read.parquet(f"{staging}-starts")

    reserved = ends.unionByName(starts.select(*where, (F.col("start") + F.col("n")).alias("end_offset")))
    reserved = reserved.groupBy(*where).agg(F.max("end_offset").alias("end_offset"))
    reserved = reserved.withColumn("sends", F.lit(sends + 1)).coalesce(1)
    reserved.write.mode("overwrite").parquet(f"{target}/_end_offsets/{(sends + 1) % 2}")
    # One row for each task and topic partition: Spark broadcasts it if it is small.
    out = staged.join(starts.select(*where, "task", "first", "start"), [*where, "task"]).select(
        "topic", "partition", (F.col("start") + F.col("id") - F.col("first")).alias("offset"), "key", "value",
        F.current_timestamp().alias("timestamp"))
    out.write.mode("append").partitionBy("topic").parquet(target)


def read_topics(spark: SparkSession, source: str, topics: list[str] | None = None, transport: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Every message of the topics from the earliest offset to the end at start time."""
    if transport == "kafka":
        reader = spark.read.format("kafka").options(**(options or {}))
        reader = reader.option("subscribe", ",".join(topics or [])).option("startingOffsets", "earliest")
        df = reader.option("endingOffsets", "latest").load()
        return df.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(source)
    if topics is not None:
        df = df.where(F.col("topic").isin(*topics))
    return df.select(*[f.name for f in MESSAGE_SCHEMA.fields])


def read_topics_stream(spark: SparkSession, source: str, topics: list[str] | None = None,
                       transport: str = "parquet", options: dict[str, str] | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the topics as a stream from the earliest offset."""
    if transport == "kafka":
        reader = spark.readStream.format("kafka").options(**(options or {}))
        df = reader.option("subscribe", ",".join(topics or [])).option("startingOffsets", "earliest").load()
        return df.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
    df = stream_parquet(spark, source, MESSAGE_SCHEMA, max_files_per_trigger)
    if topics is not None:
        df = df.where(F.col("topic").isin(*topics))
    return df.select(*[f.name for f in MESSAGE_SCHEMA.fields])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message position (topic, partition, offset); exact repeats collapse."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


__all__ = [
    "end_offsets",
    "publish_messages",
    "read_topics",
    "read_topics_stream",
    "distinct_messages",
]
