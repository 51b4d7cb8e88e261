"""Following readings from their feed through the log of sends to their topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.functions.messages import variant_fields
from chronolake.functions.timekeys import canonical_key, key_in_range
from chronolake.plans.messages import CLASSIFIED_SQL, ROW_FIELDS, classified
from chronolake.plans.publish import FEEDS, topic_name
from chronolake.sources.tables import read_feed, read_messages, read_sends


def deliveries(readings: DataFrame, sends: DataFrame, messages: DataFrame) -> DataFrame:
    """For each reading (``topic``, ``reading_id``) its attempts, its arrival and the ``outcome``.

    The outcome is 'arrived' (a row message has the reading), 'unreadable' (an acknowledged
    attempt's message is there, but holds no such row), 'lost' (it is not there), 'failed' (no attempt was
    acknowledged) or 'unsent'. Nothing is grouped by more than one reading at a time.
    """
    reading_id = dict(zip(ROW_FIELDS.fieldNames(), variant_fields(F.col("parsed"), ROW_FIELDS)))["reading_id"]
    rows = classified(messages).where("status = 'row'").select("topic", reading_id.alias("reading_id"), "timestamp")
    arrived = rows.dropna().groupBy("topic", "reading_id").agg(F.min("timestamp").alias("arrived_at"))

    positions = messages.select("topic", "partition", "offset").distinct().withColumn("there", F.lit(True))
    attempts = sends.dropDuplicates(["send_id"]).join(positions, ["topic", "partition", "offset"], "left")
    acknowledged = F.col("error").isNull()
    attempts = attempts.groupBy("topic", "reading").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.min("sent_at").alias("first_sent_at"),
        F.max(acknowledged).alias("acknowledged"), F.max(acknowledged & F.col("there").isNotNull()).alias("there"))

    found = readings.withColumn("reading", F.col("reading_id").cast("string"))
    found = found.join(attempts, ["topic", "reading"], "left").join(arrived, ["topic", "reading_id"], "left")
    outcome = (F.when(F.col("arrived_at").isNotNull(), "arrived").when(F.col("there"), "unreadable").when(F.col("acknowledged"), "lost")
               .when(F.col("n_attempts") > 0, "failed").otherwise("unsent"))
    return found.withColumn("outcome", outcome).fillna(0, ["n_attempts"]).drop("reading", "there", "acknowledged")


def trace_deliveries(spark: SparkSession, tables_dir: str, until: str = "052.5") -> DataFrame:
    """What became of every due reading of both feeds."""
    parts = []
    for feed in FEEDS:
        due = read_feed(spark, tables_dir, feed).where(key_in_range("t", None, until)).dropDuplicates(["reading_id"])
        parts.append(due.select(F.lit(feed).alias("feed"), F.lit(topic_name(feed)).alias("topic"), "reading_id", canonical_key("t").alias("t")))
    readings = reduce(DataFrame.unionByName, parts)
    found = deliveries(readings, read_sends(spark, tables_dir), read_messages(spark, tables_dir))
    return found.select("feed", "reading_id", "t", "n_attempts", "first_sent_at", "arrived_at", "outcome")


# ---------------------------------------------------------------- SQL stating the result (DuckDB dialect)

_TICK = "CAST(CAST(t AS DECIMAL(18,1)) * 10 AS BIGINT)"

TRACED_DELIVERIES_SQL = f"""
WITH due AS (
  SELECT DISTINCT 'accelerations' AS feed, reading_id, t FROM accelerations WHERE {_TICK} <= 525
  UNION SELECT 'locations', reading_id, t FROM locations WHERE {_TICK} <= 525),
arrived AS (
  SELECT topic, TRY_CAST(json_extract_string(text, '$.reading_id') AS BIGINT) AS reading_id, min("timestamp") AS arrived_at
  FROM ({CLASSIFIED_SQL}) WHERE status = 'row' GROUP BY ALL),
attempts AS (
  SELECT topic, reading, count(*) AS n_attempts, min(sent_at) AS first_sent_at, bool_or(error IS NULL) AS acknowledged,
         bool_or(error IS NULL AND (topic, "partition", "offset") IN (SELECT (topic, "partition", "offset") FROM messages)) AS there
  FROM (SELECT DISTINCT * FROM sends) GROUP BY topic, reading)
SELECT feed, d.reading_id, printf('%03d.%d', {_TICK} // 10, {_TICK} % 10) AS t, coalesce(n_attempts, 0) AS n_attempts, first_sent_at, arrived_at,
       CASE WHEN arrived_at IS NOT NULL THEN 'arrived' WHEN there THEN 'unreadable' WHEN acknowledged THEN 'lost'
            WHEN n_attempts > 0 THEN 'failed' ELSE 'unsent' END AS outcome
FROM due d LEFT JOIN attempts s ON s.topic = 'rides-' || feed AND s.reading = CAST(d.reading_id AS VARCHAR)
LEFT JOIN arrived a ON a.topic = 'rides-' || feed AND a.reading_id = d.reading_id
"""
