"""Delivery measures over a message log: end offsets, receipts, redelivery, key counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.sources.topics import distinct_messages, end_offsets


def delivery_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets landed, first and last offset, latest append time."""
    return messages.groupBy("topic", "partition").agg(
        F.countDistinct("offset").alias("n_messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.max("timestamp").alias("last_timestamp"),
    )


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per topic: messages, missing keys and values, and extra copies of one (key, value) pair.

    Pairs are counted in two aggregation steps, (topic, key, value) then
    topic, so no pair or topic is ever gathered in one task.
    """
    d = distinct_messages(messages)
    totals = d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("n_null_key"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_value"),
    )
    pairs = (
        d.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .groupBy("topic", "key", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            (F.sum("copies") - F.count(F.lit(1))).alias("n_extra_copies"),
            F.count(F.when(F.col("copies") > 1, 1)).alias("n_pairs_repeated"),
        )
    )
    return totals.join(pairs, "topic", "left").select(
        "topic", "n_messages", "n_null_key", "n_null_value",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_pairs", "n_extra_copies", "n_pairs_repeated")],
    )


def approx_distinct_keys(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: exact distinct messages and a HyperLogLog++ estimate of distinct non-null keys."""
    # Apart from each other: one aggregation with both would send a sketch for every message.
    counts = messages.groupBy("topic").agg(F.countDistinct("partition", "offset").alias("n_messages"))
    keys = messages.groupBy("topic").agg(F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys"))
    return counts.join(keys.withColumnRenamed("topic", "__topic"), F.col("topic").eqNullSafe(F.col("__topic"))).drop("__topic")


__all__ = ["delivery_report", "redelivery_report", "approx_distinct_keys", "end_offsets"]
