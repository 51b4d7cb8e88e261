"""Streaming jobs over topics: follow, decode, report and land messages as they arrive.

Every job reads its topics from the earliest offset with a checkpoint, and
is run with an availableNow trigger (see :mod:`chronolake.streaming.runner`):
a run catches up and stops, the next run with the same checkpoint resumes.

Exactly-once output comes from two mechanisms:

* intervals of the offsets that earlier batches had, kept beside the checkpoint,
  so a message repeated in a later batch (or replayed after a restart) is seen
  once, while the state stays small;
* ``foreachBatch`` writers that overwrite a folder named after the batch id,
  so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.functions.timekeys import key_in_range
from chronolake.plans.messages import (
    FEED_TOPICS,
    POSITION,
    decoded_fields,
    land_messages,
    listing,
    quarantine_rows,
    classified,
    read_replica,
)
from chronolake.plans.publish import FEEDS, row_messages, topic_name
from chronolake.settings import ACCELERATIONS_SCHEMA, FEED_SCHEMAS, TOPIC_PREFIX
from chronolake.sources import small_state
from chronolake.sources.tables import table_path
from chronolake.sources.topics import end_offsets, publish_messages, read_topics, read_topics_stream
from chronolake.sources.workspace import new_job_dir
from chronolake.streaming import seen_offsets
from chronolake.streaming.lake_streams import feed_stream
from chronolake.streaming.runner import overwrite_table, run_available


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def each_message_once(messages: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    """Hand ``write`` the messages of each batch that no earlier one had, then remember their offsets.

    The offsets lie beside the checkpoint, so a restart goes on from them.
    """
    seen = f"{checkpoint.rstrip('/')}-seen"

    def step(batch: DataFrame, batch_id: int) -> None:
        write(seen_offsets.unseen(batch, seen, batch_id), batch_id)
        seen_offsets.remember(batch, seen, batch_id)

    run_available(messages.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint))


def follow_topics(messages: DataFrame, out: str, checkpoint: str) -> None:
    """Append every new message, classified, to the listing table at ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        listing(batch).write.mode("overwrite").parquet(_batch_folder(out, batch_id))

    each_message_once(messages, checkpoint, write)


def decode_with_quarantine(messages: DataFrame, out: str, quarantine: str, checkpoint: str) -> None:
    """Decode new messages into ``out``; undecodable ones also go to ``quarantine``.

    The classified batch is cached because it feeds two writes.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        c = classified(batch).persist()
        try:
            decoded_fields(c).write.mode("overwrite").parquet(_batch_folder(out, batch_id))
            quarantine_rows(c).write.mode("overwrite").parquet(_batch_folder(quarantine, batch_id))
        finally:
            c.unpersist()

    each_message_once(messages, checkpoint, write)


def keep_end_offsets(messages: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain the next offset of every topic partition as a table (state: one row per partition)."""
    run_available(end_offsets(messages).writeStream.outputMode("complete")
                  .foreachBatch(overwrite_table(table)).option("checkpointLocation", checkpoint))


def keep_delivery_report(messages: DataFrame, table: str, checkpoint: str) -> None:
    """Maintain the read-back receipt per topic partition as a table.

    Every message position counts once, even if an exact repeat arrives in a later batch.
    Each batch adds to the receipts so far, of which there is one per topic partition.
    """
    so_far = f"{checkpoint.rstrip('/')}-receipts"

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("topic", "partition", F.lit(1).cast("bigint").alias("n_messages"), F.col("offset").alias("first_offset"),
                           F.col("offset").alias("last_offset"), F.col("timestamp").alias("last_timestamp"))
        earlier, _ = small_state.read_before(batch.sparkSession, so_far, batch_id, new.schema)
        report = new.unionByName(earlier).groupBy("topic", "partition").agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.max("last_timestamp").alias("last_timestamp"),
        )
        small_state.write_version(report, so_far, batch_id)
        small_state.read_before(batch.sparkSession, so_far, batch_id + 1, new.schema)[0].write.mode("overwrite").parquet(table)

    each_message_once(messages, checkpoint, write)


def land_messages_stream(messages: DataFrame, root: str, schema, quarantine: str, checkpoint: str,
                         key: str = "reading_id") -> None:
    """Land arriving row messages into a replica lake, merging each batch with it.

    Each batch is merged by :func:`chronolake.plans.messages.land_messages`,
    which keeps one row per ``key`` (latest append time, then highest offset)
    and replaces the touched partitions whole, so a replayed batch or a
    redelivered message leaves the replica unchanged.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        land_messages(batch, root, schema, _batch_folder(quarantine, batch_id), key=key, quarantine_mode="overwrite")

    run_available(messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def publish_stream(rows: DataFrame, schema, topic: str, until: str, table: str, checkpoint: str,
                   since: str | None = None) -> None:
    """Send each arriving row of a due partition (since < t <= until) to ``topic``.

    Delivery is at least once: a batch replayed after a failure is sent
    again with the same keys and values, which landing collapses.
    """
    due = rows.where(key_in_range("t", since, until))

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_messages(row_messages(batch, schema, topic), table)

    run_available(due.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- queries over a tables folder


def _messages_stream(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    return read_topics_stream(spark, table_path(tables_dir, "messages"), topics)


def follow_topics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feed topics followed from the earliest offset; the listing table read back."""
    work = new_job_dir(spark, "follow")
    follow_topics(_messages_stream(spark, tables_dir), f"{work}/listing", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/listing").select(*POSITION, "key_text", "value_text", "kind")


def stream_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages as they arrive, with the undecodable ones quarantined; decoded table read back."""
    work = new_job_dir(spark, "stream-decode")
    decode_with_quarantine(_messages_stream(spark, tables_dir), f"{work}/decoded", f"{work}/quarantine",
                           f"{work}/checkpoint")
    out = spark.read.parquet(f"{work}/decoded")
    return out.select(*POSITION, "status", "reading_id", "ride_id", "t", "recorded_at", "raw")


def stream_end_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset per topic partition, kept up to date by a stream; the table read back."""
    work = new_job_dir(spark, "stream-offsets")
    keep_end_offsets(_messages_stream(spark, tables_dir), f"{work}/offsets", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/offsets").select("topic", "partition", "end_offset")


def stream_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running read-back receipt per topic partition; the receipt table read back."""
    work = new_job_dir(spark, "stream-receipt")
    keep_delivery_report(_messages_stream(spark, tables_dir), f"{work}/receipt", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/receipt").select(
        "topic", "partition", "n_messages", "first_offset", "last_offset", "last_timestamp")


def land_row_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming landing of the accelerations topic into a replica lake; the replica read back."""
    work = new_job_dir(spark, "stream-land")
    msgs = _messages_stream(spark, tables_dir, [FEED_TOPICS[0]])
    land_messages_stream(msgs, f"{work}/replica", ACCELERATIONS_SCHEMA, f"{work}/quarantine", f"{work}/checkpoint")
    return read_replica(spark, f"{work}/replica", ACCELERATIONS_SCHEMA)


def publish_due_partitions_stream(spark: SparkSession, tables_dir: str, until: str = "052.5",
                                  prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Stream both feeds' files and publish every due row; distinct sent messages read back as text."""
    work = new_job_dir(spark, "stream-publish")
    table = f"{work}/messages"
    for feed in FEEDS:
        rows = feed_stream(spark, table_path(tables_dir, feed), FEED_SCHEMAS[feed])
        publish_stream(rows, FEED_SCHEMAS[feed], topic_name(feed, prefix), until, table, f"{work}/checkpoint-{feed}")
    sent = read_topics(spark, table)
    return sent.select("topic", F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value")).distinct()
