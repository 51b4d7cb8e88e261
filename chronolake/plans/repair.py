"""Bringing replicas back in line with their feeds.

Both sides are compared by one digest for each time partition, which does not depend
on the order of rows. Only partitions whose digests differ are compared row by row,
and only readings that are missing or wrong there are sent and landed again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.functions.timekeys import canonical_key, key_in_range
from chronolake.plans import messages
from chronolake.plans.publish import FEEDS, row_messages, topic_name
from chronolake.settings import FEED_SCHEMAS
from chronolake.sources import lake
from chronolake.sources.tables import read_feed, read_messages
from chronolake.sources.topics import publish_messages, read_topics
from chronolake.sources.workspace import new_job_dir


def comparable(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows with canonical time keys and null for NaN, as messages carry them."""
    def value(f: T.StructField):
        if f.name == "t":
            return canonical_key("t").alias("t")
        return F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)

    return rows.select(*[value(f) for f in schema.fields])


def differing_partitions(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Time keys whose rows are not the same on both sides; of a reading's copies, one counts."""
    def digests(rows: DataFrame, name: str) -> DataFrame:
        # Copies are dropped by id and hash, so whole rows are not shuffled.
        hashes = rows.select("t", "reading_id", F.xxhash64(*rows.columns).alias("hash")).distinct()
        return hashes.groupBy("t").agg(F.struct(F.count(F.lit(1)), F.bit_xor("hash")).alias(name))

    both = digests(source, "a").join(digests(replica, "b").withColumnRenamed("t", "u"), F.col("t").eqNullSafe(F.col("u")), "full")
    return both.where(~F.col("a").eqNullSafe(F.col("b"))).select(F.coalesce("t", "u").alias("t"))


def repair_replica(source: DataFrame, root: str, schema: T.StructType, topic: str, table: str, quarantine: str) -> DataFrame:
    """Send readings that the replica at ``root`` lacks or holds wrong to the message table, and land them.

    Returns the reading ids that were not right with their ``outcome``: 'missing' or
    'different', which were sent, or 'extra', which only the replica has and keeps.
    Repairing again sends nothing.
    """
    spark = source.sparkSession
    work = new_job_dir(spark, "repair")
    source = comparable(source, schema)
    replica = comparable(messages.read_replica(spark, root, schema), schema)
    differing_partitions(source, replica).write.parquet(f"{work}/partitions")
    partitions = spark.read.schema("t string").parquet(f"{work}/partitions")

    whole = F.struct(*[F.col(f.name) for f in schema.fields])
    ours, theirs = (
        lake.in_partitions(rows, partitions).select("reading_id", whole.alias(name))
        for rows, name in ((source, "ours"), (replica, "theirs")))
    ours = ours.dropDuplicates(["reading_id"])
    outcome = (F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra")
               .when(~F.col("ours").eqNullSafe(F.col("theirs")), "different"))
    compared = ours.join(theirs, "reading_id", "full").withColumn("outcome", outcome)
    compared.where(F.col("outcome").isNotNull()).write.parquet(f"{work}/wrong")
    wrong = spark.read.parquet(f"{work}/wrong")

    again = wrong.where(F.col("outcome") != "extra").select("ours.*")
    if not again.isEmpty():
        publish_messages(row_messages(again, schema, topic), table)
        # The topic may hold much more; only what was just sent has to be landed.
        sent = read_topics(spark, table, [topic]).join(again.select(F.col("reading_id").cast("string").cast("binary").alias("key")), "key", "left_semi")
        messages.land_messages(sent, root, schema, quarantine)
    return wrong.select("reading_id", "outcome")


def repair_feed_replicas(spark: SparkSession, tables_dir: str, until: str = "052.5") -> DataFrame:
    """Repair both feeds' replicas up to a time key; return all their rows with what was found of each."""
    work = new_job_dir(spark, "repaired")
    parts = []
    for feed in FEEDS:
        root, schema = f"{work}/{feed}", FEED_SCHEMAS[feed]
        log = read_messages(spark, tables_dir).where(F.col("topic") == topic_name(feed))
        messages.land_messages(log, root, schema, f"{work}/quarantine-{feed}")
        due = read_feed(spark, tables_dir, feed).where(key_in_range("t", None, until))
        wrong = repair_replica(due, root, schema, topic_name(feed), f"{work}/messages", f"{work}/quarantine-{feed}")
        rows = comparable(messages.read_replica(spark, root, schema), schema).join(wrong, "reading_id", "left")
        parts.append(rows.fillna("kept", ["outcome"]).withColumn("feed", F.lit(feed)))
    columns = list(dict.fromkeys(f.name for feed in FEEDS for f in FEED_SCHEMAS[feed].fields))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return both.select("feed", *columns, "outcome")


# ---------------------------------------------------------------- SQL stating the result (DuckDB dialect)


def _key(c: str) -> str:
    tick = f"CAST(CAST({c} AS DECIMAL(18,1)) * 10 AS BIGINT)"
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9])?') THEN printf('%03d.%d', {tick} // 10, {tick} % 10) END"


def _repaired_sql(feed: str, landed: str) -> str:
    names = [f.name for f in FEED_SCHEMAS[feed].fields]
    every = dict.fromkeys(f.name for name in FEEDS for f in FEED_SCHEMAS[name].fields)
    measures = [f.name for f in FEED_SCHEMAS[feed].fields if isinstance(f.dataType, T.DoubleType)]
    clean = ", ".join([f"{_key('t')} AS t"] + [f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in measures])
    same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in names)
    columns = ", ".join(f"CASE WHEN s.reading_id IS NULL THEN r.{c} ELSE s.{c} END AS {c}" if c in names else f"NULL AS {c}" for c in every)
    return f"""
SELECT '{feed}' AS feed, {columns},
       CASE WHEN r.reading_id IS NULL THEN 'missing' WHEN s.reading_id IS NULL THEN 'extra'
            WHEN {same} THEN 'kept' ELSE 'different' END AS outcome
FROM (SELECT DISTINCT * REPLACE ({clean}) FROM {feed} WHERE CAST(t AS DECIMAL(18,1)) <= 52.5) s
FULL JOIN (SELECT * REPLACE ({_key('t')} AS t) FROM ({landed})) r ON s.reading_id = r.reading_id"""


REPAIRED_REPLICAS_SQL = (_repaired_sql("accelerations", messages.LAND_ROW_MESSAGES_SQL) + "\nUNION ALL"
                         + _repaired_sql("locations", messages.LAND_LOCATION_MESSAGES_SQL))
