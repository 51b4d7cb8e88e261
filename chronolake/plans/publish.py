"""Publishing lake rows and partitions as messages, and replicating through topics.

A row message is keyed by the reading (or route) id and carries the row as
one JSON object. A snapshot message carries a whole partition as one
column-oriented document, encoded once more as a JSON string (the form
existing consumers of snapshot topics read). Delivery is at least once: landing collapses
resent copies by id, so publishing again never changes a replica.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.functions.messages import encode_row_json, utf8_bytes, wrap_json_text
from chronolake.functions.timekeys import canonical_key, key_equals, key_in_range
from chronolake.operators.snapshots import encode_snapshots
from chronolake.plans import routes as route_plans
from chronolake.plans.messages import land_messages, read_replica
from chronolake.settings import ACCELERATIONS_SCHEMA, FEED_SCHEMAS, ROUTE_NAMES, TOPIC_PREFIX
from chronolake.sources import lake
from chronolake.sources.tables import read_feed, read_routes
from chronolake.sources.topics import publish_messages, read_topics
from chronolake.sources.workspace import new_job_dir

FEEDS = ("accelerations", "locations")

def topic_name(feed: str, prefix: str = TOPIC_PREFIX) -> str:
    return f"{prefix}-{feed}"


def _fields(schema: T.StructType) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schema.fields]


def row_messages(df: DataFrame, schema: T.StructType, topic: str, key: str = "reading_id",
                 canonical_t: bool = True, also: dict[str, Column] | None = None) -> DataFrame:
    """``topic, key, value`` of one JSON row message per input row, keyed by ``key``; ``also`` adds columns."""
    overrides = {"t": canonical_key("t")} if canonical_t and "t" in schema.fieldNames() else {}
    value = encode_row_json(_fields(schema), overrides)
    return df.select(F.lit(topic).alias("topic"), F.col(key).cast("string").alias("key"), value.alias("value"),
                     *[c.alias(name) for name, c in (also or {}).items()])


def due_messages(spark: SparkSession, tables_dir: str, until: str, since: str | None = None,
                 prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Row messages of every due row (since < t <= until) of both feeds."""
    parts = []
    for feed in FEEDS:
        rows = read_feed(spark, tables_dir, feed).where(key_in_range("t", since, until))
        parts.append(row_messages(rows, FEED_SCHEMAS[feed], topic_name(feed, prefix)))
    return parts[0].unionByName(parts[1])


def snapshot_messages(df: DataFrame, schema: T.StructType, topic: str) -> DataFrame:
    """One doubly encoded snapshot message per key, with a random 32-digit hex key."""
    canon = df.withColumn("t", canonical_key("t"))
    docs = encode_snapshots(canon, _fields(schema), order_by="reading_id")
    key = F.replace(F.expr("uuid()"), F.lit("-"), F.lit(""))
    return docs.select(F.lit(topic).alias("topic"), key.alias("key"), wrap_json_text("doc").alias("value"), "n_rows")


def read_back_text(spark: SparkSession, path: str, topics: list[str] | None = None) -> DataFrame:
    m = read_topics(spark, path, topics)
    return m.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value"), "timestamp")


# ---------------------------------------------------------------- queries over a tables folder


def encode_row_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every acceleration reading as UTF-8 JSON, and that JSON quoted again as a string."""
    df = read_feed(spark, tables_dir, "accelerations")
    value = encode_row_json(_fields(ACCELERATIONS_SCHEMA))
    return df.select("reading_id", utf8_bytes(value).alias("value"), utf8_bytes(wrap_json_text(value)).alias("wrapped"))


def encode_partition_snapshots(spark: SparkSession, tables_dir: str, since: str = "052.0",
                               until: str = "052.5") -> DataFrame:
    """One column-oriented JSON document per accelerations key in since..until."""
    df = read_feed(spark, tables_dir, "accelerations").where(key_in_range("t", since, until, include_since=True))
    return encode_snapshots(df.withColumn("t", canonical_key("t")), _fields(ACCELERATIONS_SCHEMA), "reading_id")


def publish_due_partitions(spark: SparkSession, tables_dir: str, until: str = "052.5") -> DataFrame:
    """Append one keyed JSON message per due feed row to the message table; return it as text."""
    table = f"{new_job_dir(spark, 'publish')}/messages"
    publish_messages(due_messages(spark, tables_dir, until), table)
    return read_back_text(spark, table).drop("timestamp")


def send_receipts(spark: SparkSession, tables_dir: str, until: str = "052.5") -> DataFrame:
    """Publish due feed rows and report each message's topic, partition and offset.

    Spark's sinks return no per-message receipts, so the receipt is the
    message table read back after the write committed; a failed send fails
    the whole job instead of producing a failure row.
    """
    table = f"{new_job_dir(spark, 'receipts')}/messages"
    publish_messages(due_messages(spark, tables_dir, until), table)
    m = read_topics(spark, table)
    return m.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"), "timestamp")


def publish_snapshots_at(spark: SparkSession, tables_dir: str, key: str = "052.5") -> DataFrame:
    """Send partition ``key`` of each feed as one snapshot message; return the messages as text."""
    table = f"{new_job_dir(spark, 'snapshots')}/messages"
    counts = []
    for feed in FEEDS:
        rows = read_feed(spark, tables_dir, feed).where(key_equals("t", key))
        msgs = snapshot_messages(rows, FEED_SCHEMAS[feed], topic_name(feed))
        publish_messages(msgs.drop("n_rows"), table)
        counts.append(rows.groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(topic_name(feed)).alias("topic"), "n_rows"))
    sent = read_back_text(spark, table).select("topic", "key", "value")
    return sent.join(counts[0].unionByName(counts[1]), "topic")


def replicate_feeds(spark: SparkSession, tables_dir: str, work: str, until: str = "052.5") -> None:
    """Publish due rows of both feeds and land each topic into its own replica lake."""
    table = f"{work}/messages"
    publish_messages(due_messages(spark, tables_dir, until), table)
    for feed in FEEDS:
        msgs = read_topics(spark, table, [topic_name(feed)])
        land_messages(msgs, f"{work}/replica-{feed}", FEED_SCHEMAS[feed], f"{work}/quarantine-{feed}")


def replicate_feed_partitions(spark: SparkSession, tables_dir: str, until: str = "052.5") -> DataFrame:
    """End to end: publish due rows, land both replicas, return the accelerations replica."""
    work = new_job_dir(spark, "replicate")
    replicate_feeds(spark, tables_dir, work, until)
    return read_replica(spark, f"{work}/replica-accelerations", ACCELERATIONS_SCHEMA)


ROUTE_REPLICA_SCHEMA = T.StructType(
    [T.StructField("route_id", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in ROUTE_NAMES]
    + [T.StructField("t", T.StringType())]
)


def replicate_routes(spark: SparkSession, routes: DataFrame, work: str, topic: str = f"{TOPIC_PREFIX}-routes") -> None:
    """Build the route lake, publish its rows keyed by route_id and land them in a replica."""
    source = route_plans.cut_route_lake(routes, f"{work}/lake").select(*ROUTE_REPLICA_SCHEMA.fieldNames())
    table = f"{work}/messages"
    publish_messages(row_messages(source, ROUTE_REPLICA_SCHEMA, topic, key="route_id", canonical_t=False), table)
    land_messages(read_topics(spark, table, [topic]), f"{work}/replica", ROUTE_REPLICA_SCHEMA,
                  f"{work}/quarantine", key="route_id")


def replicate_route_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end for routes: lake, messages, replica; the replica is returned."""
    work = new_job_dir(spark, "replicate-routes")
    replicate_routes(spark, read_routes(spark, tables_dir), work)
    return read_replica(spark, f"{work}/replica", ROUTE_REPLICA_SCHEMA)


# ---------------------------------------------------------------- SQL stating each result (DuckDB dialect)

_TICK = r"CASE WHEN regexp_full_match(t, '[0-9]+(\.[0-9])?') THEN CAST(CAST(t AS DECIMAL(18,1)) * 10 AS BIGINT) END"

# The accelerations replica after publishing and landing: distinct due rows, NaN as null.
REPLICATED_FEED_SQL = f"""
SELECT DISTINCT reading_id, ride_id, printf('%03d.%d', ({_TICK}) // 10, ({_TICK}) % 10) AS t, recorded_at,
       CASE WHEN isnan(x) THEN NULL ELSE x END AS x, CASE WHEN isnan(y) THEN NULL ELSE y END AS y,
       CASE WHEN isnan(z) THEN NULL ELSE z END AS z
FROM accelerations WHERE {_TICK} <= 525
"""
