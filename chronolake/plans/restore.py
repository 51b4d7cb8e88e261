"""Rebuilding lost feed lakes from the topic log alone.

The log holds single readings and snapshots of whole partitions. A reading is
taken from its newest row message, or from the newest snapshot that has it if it
never came alone, so the order of messages and repeated ones make no difference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.functions.messages import unwrap_json_string, variant_fields
from chronolake.functions.timekeys import canonical_key
from chronolake.operators.snapshots import explode_snapshot, parse_snapshot_doc
from chronolake.plans.messages import CLASSIFIED_SQL, POSITION, classified, snapshot_values_sql
from chronolake.plans.publish import FEEDS, topic_name
from chronolake.settings import FEED_SCHEMAS
from chronolake.sources import lake
from chronolake.sources.tables import read_messages
from chronolake.sources.workspace import new_job_dir


def restored_schema(schema: T.StructType) -> T.StructType:
    """The feed's columns and ``origin``: whether a row message or a snapshot gave the reading."""
    return T.StructType([*[f for f in schema.fields if f.name != "t"], T.StructField("origin", T.StringType()), schema["t"]])


def restore_feed(messages: DataFrame, root: str, schema: T.StructType, quarantine: str) -> None:
    """Replace the lake at ``root`` by what the messages of its topic hold, one row per ``reading_id``.

    Null values and readings without an id are left out. All other values that are neither a
    row nor a snapshot go to ``quarantine``, which is replaced as well, so restoring again
    changes nothing.
    """
    spark = messages.sparkSession
    work = new_job_dir(spark, "restore")
    text = F.when(F.col("status") == "snapshot", unwrap_json_string(F.col("parsed")))
    classified(messages).select(
        *POSITION, "timestamp", "status", F.octet_length("value").cast("bigint").alias("n_bytes"),
        F.when(F.col("status") == "row", F.struct(*variant_fields(F.col("parsed"), schema))).alias("row"),
        parse_snapshot_doc(text).alias("doc"),
    ).write.parquet(f"{work}/decoded")  # values are parsed once
    decoded = spark.read.parquet(f"{work}/decoded")
    broken = F.when(F.col("status") == "other_json", "not_a_row").when(
        F.col("status") == "snapshot", F.when(F.col("doc").isNull(), "invalid_snapshot")).when(
        ~F.col("status").isin("row", "null"), F.col("status"))
    aside = decoded.select(*POSITION, broken.alias("reason"), "n_bytes", "timestamp").where("reason IS NOT NULL")
    aside.write.mode("overwrite").parquet(quarantine)

    names = schema.fieldNames()
    rows = decoded.where("row IS NOT NULL").select(*POSITION, "timestamp", F.lit(0).cast("bigint").alias("idx"), "row.*", F.lit("row").alias("origin"))
    documents = decoded.where("doc IS NOT NULL").select(*POSITION, "timestamp", "doc")
    held = explode_snapshot(documents, "doc", [(f.name, f.dataType) for f in schema.fields])
    every = rows.unionByName(held.withColumn("origin", F.lit("snapshot"))).where(F.col("reading_id").isNotNull())
    # A snapshot may hold a reading twice; its last row counts then.
    newest = F.struct(F.col("origin") == "row", "timestamp", "offset", "partition", "idx")
    best = every.groupBy("reading_id").agg(F.max_by(F.struct(*names[1:], "origin"), newest).alias("best"))
    best = best.select("reading_id", "best.*").withColumn("t", canonical_key("t"))
    lake.write_partitioned(best.select(*restored_schema(schema).fieldNames()), root)


def restore_feeds_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild both feeds' lakes from the message log; return all their rows with the feed's name."""
    work = new_job_dir(spark, "restored")
    parts = []
    for feed in FEEDS:
        schema = FEED_SCHEMAS[feed]
        log = read_messages(spark, tables_dir).where(F.col("topic") == topic_name(feed))
        restore_feed(log, f"{work}/{feed}", schema, f"{work}/quarantine-{feed}")
        rows = lake.scan_lake(spark, f"{work}/{feed}", restored_schema(schema))
        parts.append(rows.select(F.lit(feed).alias("feed"), *schema.fieldNames(), "origin"))
    columns = dict.fromkeys(name for feed in FEEDS for name in FEED_SCHEMAS[feed].fieldNames())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select("feed", *columns, "origin")


# ---------------------------------------------------------------- SQL stating the result (DuckDB dialect)

_TICK = r"CASE WHEN regexp_full_match(t, '[0-9]+(\.[0-9])?') THEN CAST(CAST(t AS DECIMAL(18,1)) * 10 AS BIGINT) END"


def _restored_sql(feed: str) -> str:
    fields = FEED_SCHEMAS[feed].fields
    kinds = {"long": "BIGINT", "double": "DOUBLE", "timestamp_ntz": "TIMESTAMP"}
    values = ", ".join(
        f"TRY_CAST(json_extract_string(text, '$.{f.name}') AS {kinds.get(f.dataType.typeName(), 'VARCHAR')}) AS {f.name}" for f in fields)
    every = dict.fromkeys(f.name for name in FEEDS for f in FEED_SCHEMAS[name].fields)
    names = [f.name for f in fields]
    columns = ", ".join("printf('%03d.%d', tick // 10, tick % 10) AS t" if c == "t" else c if c in names else f"NULL AS {c}" for c in every)
    return f"""
SELECT '{feed}' AS feed, {columns}, origin
FROM (SELECT *, {_TICK} AS tick FROM (
  SELECT "timestamp", "offset", "partition", 0 AS idx, 'row' AS origin, {values}
  FROM ({CLASSIFIED_SQL}) WHERE status = 'row' AND topic = '{topic_name(feed)}'
  UNION ALL BY NAME SELECT *, 'snapshot' AS origin FROM ({snapshot_values_sql(feed)})))
WHERE reading_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY reading_id ORDER BY origin, "timestamp" DESC, "offset" DESC, "partition" DESC, idx DESC) = 1"""


RESTORED_FEEDS_SQL = "\nUNION ALL".join(map(_restored_sql, FEEDS))
