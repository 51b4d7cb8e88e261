"""Sending readings again whose sends all failed, and keeping account of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.functions.timekeys import canonical_key
from chronolake.plans.publish import FEEDS, row_messages, topic_name
from chronolake.settings import FEED_SCHEMAS
from chronolake.sources.lake import path_exists
from chronolake.sources.tables import read_feed, read_sends
from chronolake.sources.topics import publish_messages
from chronolake.sources.workspace import new_job_dir


def unacknowledged(sends: DataFrame) -> DataFrame:
    """Readings of which no attempt was acknowledged: ``topic``, ``reading``, ``n_failed`` and ``last_error``.

    Rows with the same ``send_id`` are one attempt, and the order of attempts does not matter.
    """
    attempts = sends.groupBy("send_id", "topic", "reading").agg(F.max("sent_at").alias("sent_at"), F.max("error").alias("error"))
    readings = attempts.groupBy("topic", "reading").agg(
        F.count(F.lit(1)).alias("n_failed"),
        F.count("error").alias("n_errors"),
        F.max(F.struct("sent_at", "send_id", "error")).alias("last"),
    )
    return readings.where(F.col("n_failed") == F.col("n_errors")).select(
        "topic", "reading", "n_failed", F.col("last.error").alias("last_error"))


def retry_sends(sends: DataFrame, feeds: dict[str, DataFrame], target: str, ledger: str) -> DataFrame:
    """Publish the row of every unacknowledged reading once more and record it in ``ledger``.

    ``feeds`` has the rows of each feed by name. The ledger gets one row for each
    reading: what :func:`unacknowledged` says, ``t`` and whether it was ``resent``. It is
    written after the messages are, so a send that fails is not recorded, and the next
    call tries it again; what the ledger has as resent is not sent again. A
    reading without a row in its feed is recorded as not resent. Returns the call's entries.
    """
    spark = sends.sparkSession
    failed = unacknowledged(sends)
    if path_exists(spark, ledger):
        done = spark.read.parquet(ledger).where("resent").select("topic", "reading")
        failed = failed.join(done, ["topic", "reading"], "left_anti")
    work = new_job_dir(spark, "retry")
    failed.write.parquet(f"{work}/failed")
    failed = spark.read.parquet(f"{work}/failed")

    found = None
    for feed, rows in feeds.items():
        own = failed.where(F.col("topic") == topic_name(feed)).select("reading")
        # Few sends fail for good, so the feed is reduced to their rows before copies are dropped.
        rows = rows.join(own, F.col("reading_id").cast("string") == F.col("reading"), "left_semi").dropDuplicates(["reading_id"])
        messages = row_messages(rows, FEED_SCHEMAS[feed], topic_name(feed), also={"t": canonical_key("t")})
        found = messages if found is None else found.unionByName(messages)
    found.write.parquet(f"{work}/messages")
    found = spark.read.parquet(f"{work}/messages")
    publish_messages(found, target)
    sent = found.select("topic", F.col("key").alias("reading"), "t", F.lit(True).alias("resent"))
    entries = failed.join(sent, ["topic", "reading"], "left").fillna(False, ["resent"])
    entries.write.parquet(f"{work}/entries")
    entries = spark.read.parquet(f"{work}/entries")
    entries.write.mode("append").parquet(ledger)
    return entries


def retry_failed_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send again what never reached its topic; one row for each such reading."""
    work = new_job_dir(spark, "retried")
    feeds = {feed: read_feed(spark, tables_dir, feed) for feed in FEEDS}
    return retry_sends(read_sends(spark, tables_dir), feeds, f"{work}/messages", f"{work}/ledger")


# ---------------------------------------------------------------- SQL stating the result (DuckDB dialect)

_TICK = "CAST(CAST(t AS DECIMAL(18,1)) * 10 AS BIGINT)"

FAILED_SENDS_SQL = f"""
WITH attempts AS (SELECT DISTINCT * FROM sends),
failed AS (
  SELECT topic, reading, count(*) AS n_failed, arg_max(error, (sent_at, send_id)) AS last_error
  FROM attempts GROUP BY topic, reading HAVING count(*) = count(error)),
feeds AS (
  SELECT 'rides-accelerations' AS topic, CAST(reading_id AS VARCHAR) AS reading, t FROM accelerations
  UNION SELECT 'rides-locations', CAST(reading_id AS VARCHAR), t FROM locations)
SELECT topic, reading, n_failed, last_error, printf('%03d.%d', {_TICK} // 10, {_TICK} % 10) AS t, t IS NOT NULL AS resent
FROM failed LEFT JOIN feeds USING (topic, reading)
"""
