"""Jobs over the message log: read, classify, decode, quarantine, report, land replicas.

Every message is identified by (topic, partition, offset); exact repeated
rows of the log (overlapping reads) collapse to one. Redeliveries have new
offsets and stay separate messages until landing, which keeps one row per
reading: the copy with the latest append time, then the highest offset.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.functions.messages import (
    REPEATED_NAMES,
    classify_value,
    key_text,
    kind_of,
    unwrap_json_string,
    utf8_text,
    variant_fields,
)
from chronolake.functions.timekeys import canonical_key, key_in_range, key_seconds, origin_epoch_micros
from chronolake.operators import delivery
from chronolake.operators.lateness import quantile_summary
from chronolake.operators.snapshots import explode_snapshot, parse_snapshot_doc, snapshot_indexes, snapshot_key
from chronolake.settings import ACCELERATIONS_SCHEMA, FEED_SCHEMAS, ORIGIN, TOPIC_PREFIX
from chronolake.sources import key_index, lake
from chronolake.sources.tables import read_feed, read_messages
from chronolake.sources.topics import distinct_messages, end_offsets
from chronolake.sources.workspace import new_job_dir

POSITION = ["topic", "partition", "offset"]
FEED_TOPICS = [f"{TOPIC_PREFIX}-accelerations", f"{TOPIC_PREFIX}-locations"]
ROW_FIELDS = T.StructType([f for f in ACCELERATIONS_SCHEMA.fields if f.name in ("reading_id", "ride_id", "t", "recorded_at")])

# Columns kept with each landed row so that later landings can pick the newest copy.
PROVENANCE = [
    T.StructField("msg_timestamp", T.TimestampType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
]


def classified(messages: DataFrame) -> DataFrame:
    """Distinct messages with ``status``, ``text`` (valid UTF-8 value) and ``parsed`` (JSON variant)."""
    messages.sparkSession.conf.set(REPEATED_NAMES, True)
    status, text, parsed = classify_value("value")
    return distinct_messages(messages).select("*", status.alias("status"), text.alias("text"), parsed.alias("parsed"))


def decode_rows(messages: DataFrame) -> DataFrame:
    """Every distinct message with its status and the reading fields of row messages."""
    return decoded_fields(classified(messages))


def decoded_fields(c: DataFrame) -> DataFrame:
    """The status and reading fields of classified messages."""
    is_row = F.col("status") == "row"
    fields = [F.when(is_row, f).alias(name)
              for f, name in zip(variant_fields(F.col("parsed"), ROW_FIELDS), ROW_FIELDS.fieldNames())]
    # A JSON value that is no row cannot be decoded either.
    status = F.when(F.col("status") == "other_json", F.lit("invalid_json")).otherwise(F.col("status"))
    return c.select(*POSITION, status.alias("status"), *fields,
                    F.when(status == "invalid_json", F.col("text")).alias("raw"))


def quarantine_rows(c: DataFrame) -> DataFrame:
    """Undecodable messages: position, reason, value size and append time."""
    return c.where(F.col("status").isin("invalid_utf8", "invalid_json", "too_large")).select(
        *POSITION, F.col("status").alias("reason"), F.octet_length("value").cast("bigint").alias("n_bytes"), "timestamp")


def unlandable_reason(landed_key: Column) -> Column:
    """Why landing sets a message aside: an undecodable value, JSON that is no row, or a row without its key."""
    status = F.col("status")
    return (F.when(status.isin("invalid_utf8", "invalid_json", "too_large"), status)
            .when(status == "other_json", F.lit("not_a_row"))
            .when((status == "row") & landed_key.isNull(), F.lit("missing_key")))


def listing(messages: DataFrame) -> DataFrame:
    """Distinct messages as text: key (empty when null), value (null when not UTF-8) and kind."""
    c = classified(messages)
    return c.select(*POSITION, key_text("key").alias("key_text"), F.col("text").alias("value_text"),
                    kind_of("status").alias("kind"), "timestamp")


def winners(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per ``key``: the copy with the latest msg_timestamp, then the highest msg_offset.

    ``max`` over a struct is a partial aggregate, so copies are reduced on
    every task before the shuffle instead of sorting each key's group.
    """
    order = F.struct("msg_timestamp", "msg_offset", "msg_partition", F.struct(*fields).alias("row"))
    best = rows.groupBy(key).agg(F.max(order).alias("__best"))
    return best.select(
        *[F.col(f"__best.row.{f}").alias(f) for f in fields],
        F.col("__best.msg_timestamp").alias("msg_timestamp"),
        F.col("__best.msg_partition").alias("msg_partition"),
        F.col("__best.msg_offset").alias("msg_offset"),
    )


def decoded_objects(c: DataFrame, schema: T.StructType) -> DataFrame:
    """Row messages decoded to ``schema`` plus provenance columns."""
    rows = c.where(F.col("status") == "row")
    return rows.select(*variant_fields(F.col("parsed"), schema),
                       F.col("timestamp").alias("msg_timestamp"), F.col("partition").alias("msg_partition"),
                       F.col("offset").alias("msg_offset"))


def land_messages(messages: DataFrame, root: str, schema: T.StructType, quarantine: str,
                  key: str = "reading_id", by: str = "t", quarantine_mode: str = "append") -> None:
    """Land row messages into a replica lake partitioned by ``by``, one row per ``key``, a whole number.

    Null values and snapshots are skipped; undecodable values and rows without
    a key are appended to ``quarantine``. The partitions touched by the new rows, and
    those that the index beside the replica names as holding older copies, are
    merged with them and replaced whole, so redelivery leaves the replica unchanged. Other
    partitions are not read. A partition whose last row moved away is left without rows.
    """
    spark = messages.sparkSession
    work = new_job_dir(spark, "landing")
    fields = [f.name for f in schema.fields]
    values = dict(zip(fields, variant_fields(F.col("parsed"), schema)))
    classified(messages).select(
        *POSITION, "timestamp", F.octet_length("value").cast("bigint").alias("n_bytes"),
        unlandable_reason(values[key]).alias("reason"),
        F.when((F.col("status") == "row") & values[key].isNotNull(), F.struct(*values.values())).alias("row"),
    ).write.parquet(f"{work}/decoded")  # values are parsed once
    decoded = spark.read.parquet(f"{work}/decoded")
    aside = decoded.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "n_bytes", "timestamp")
    aside.write.mode(quarantine_mode).parquet(quarantine)
    rows = decoded.where(F.col("row").isNotNull()).select(
        "row.*", F.col("timestamp").alias("msg_timestamp"), F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"))
    winners(rows, key, fields).write.parquet(f"{work}/fresh")
    fresh = spark.read.parquet(f"{work}/fresh")

    read_schema = T.StructType([f for f in schema.fields if f.name != by] + PROVENANCE + [schema[by]])
    existing = lake.scan_lake(spark, root, read_schema) if lake.path_exists(spark, root) else None
    held = key_index.add(fresh.select(key, by), root, existing)
    if existing is None:
        lake.replace_partitions(fresh, root, by=by, one_file_per_key=False)
        return
    touched = fresh.select(by).union(held).distinct()
    prior = lake.in_partitions(existing, touched, by)
    merged = winners(prior.select(*fields, *[f.name for f in PROVENANCE]).unionByName(fresh), key, fields)
    left = merged.select(F.col(by).alias("__by")).distinct()
    emptied = touched.join(left, touched[by].eqNullSafe(left["__by"]), "left_anti")
    emptied.write.parquet(f"{work}/emptied")  # found before their rows go
    lake.replace_partitions(merged, root, by=by, one_file_per_key=False)
    lake.empty_partitions(spark.read.schema(emptied.schema).parquet(f"{work}/emptied"), root)


def read_replica(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The landed rows."""
    return lake.scan_lake(spark, root, schema).select(*schema.fieldNames())


def snapshot_documents(c: DataFrame) -> DataFrame:
    """Snapshot messages with their parsed document (``doc``), null when it does not parse."""
    snaps = c.where(F.col("status") == "snapshot")
    inner = unwrap_json_string(F.col("parsed"))
    return snaps.withColumn("doc", parse_snapshot_doc(inner))


# ---------------------------------------------------------------- queries over a tables folder


def decode_row_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and reading fields of every distinct message; never fails on content."""
    return decode_rows(read_messages(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of undecodable messages and return it read back."""
    path = f"{new_job_dir(spark, 'quarantine')}/quarantine"
    quarantine_rows(classified(read_messages(spark, tables_dir))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def inspect_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages with a topic:partition:offset label, key text and value text."""
    d = distinct_messages(read_messages(spark, tables_dir))
    label = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return d.select(*POSITION, label.alias("label"), key_text("key").alias("key_text"),
                    utf8_text("value").alias("value_text"), "timestamp")


def read_all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message from the earliest offset to the end, classified by kind."""
    return listing(read_messages(spark, tables_dir)).drop("timestamp")


def union_topics(spark: SparkSession, tables_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Both feed topics as one feed, every row kept."""
    topics = topics or FEED_TOPICS
    m = read_messages(spark, tables_dir)
    parts = [m.where(F.col("topic") == t) for t in topics]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def topic_end_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset of every topic partition."""
    return end_offsets(read_messages(spark, tables_dir))


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read-back receipt per topic partition."""
    return delivery.delivery_report(read_messages(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages, null keys and values, and extra copies of keyed messages."""
    return delivery.redelivery_report(read_messages(spark, tables_dir))


def approx_distinct_keys_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: exact message count and estimated distinct keys (about 1% error)."""
    return delivery.approx_distinct_keys(read_messages(spark, tables_dir))


def assign_message_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing key text, or a fresh random 32-digit hex key where the key is missing."""
    d = distinct_messages(read_messages(spark, tables_dir))
    fresh = F.replace(F.expr("uuid()"), F.lit("-"), F.lit(""))
    return d.select(*POSITION, F.coalesce(F.make_valid_utf8(F.col("key").cast("string")), fresh).alias("key_text"),
                    F.col("key").isNull().alias("generated"))


def read_topics_since_time(spark: SparkSession, tables_dir: str,
                           since: _dt.datetime = _dt.datetime(2024, 5, 6, 9, 0, 50, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """Every message from the first one appended at or after ``since``, per topic partition.

    The start offsets form a table with one row per topic partition, which
    is broadcast back to the log.
    """
    m = distinct_messages(read_messages(spark, tables_dir))
    since_micros = int(since.timestamp() * 1_000_000)
    starts = (
        m.where(F.unix_micros("timestamp") >= F.lit(since_micros))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("__start"))
    )
    out = m.join(F.broadcast(starts), ["topic", "partition"]).where(F.col("offset") >= F.col("__start"))
    return out.select(*POSITION, key_text("key").alias("key_text"), utf8_text("value").alias("value_text"), "timestamp")


def delivery_delay_quantiles(spark: SparkSession, tables_dir: str, origin: _dt.datetime = ORIGIN) -> DataFrame:
    """Per topic: quantiles of append time minus the reading's key time, in seconds."""
    c = classified(read_messages(spark, tables_dir)).where(F.col("status") == "row")
    secs = key_seconds(F.try_variant_get(F.col("parsed"), "$.t", "string"))
    base = origin_epoch_micros(origin)
    delay = (F.unix_micros("timestamp") - F.lit(base)) / F.lit(1_000_000.0) - secs.cast("double")
    rows = c.select("topic", F.when(secs.isNotNull(), delay).alias("delay"))
    return quantile_summary(rows, ["topic"], "delay", "n", "max_delay")


def snapshot_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot message with its key, row and column counts and size in bytes."""
    s = snapshot_documents(classified(read_messages(spark, tables_dir))).where(F.col("doc").isNotNull())
    return s.select(
        *POSITION, snapshot_key(F.col("doc")).alias("t"),
        F.size(snapshot_indexes(F.col("doc"))).cast("bigint").alias("n_rows"),
        F.size(F.col("doc")).cast("int").alias("n_columns"),
        F.octet_length("value").cast("bigint").alias("n_bytes"), "timestamp")


SNAPSHOT_ROW_COLUMNS = [("reading_id", T.LongType()), ("ride_id", T.StringType()), ("t", T.StringType()),
                        ("recorded_at", T.TimestampNTZType())]


def decode_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every snapshot document: position, index and the reading fields."""
    s = snapshot_documents(classified(read_messages(spark, tables_dir))).where(F.col("doc").isNotNull())
    return explode_snapshot(s.select(*POSITION, "doc"), "doc", SNAPSHOT_ROW_COLUMNS)


def land_topic(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    work = new_job_dir(spark, f"land-{feed}")
    msgs = read_messages(spark, tables_dir).where(F.col("topic") == f"{TOPIC_PREFIX}-{feed}")
    land_messages(msgs, f"{work}/replica", FEED_SCHEMAS[feed], f"{work}/quarantine")
    return read_replica(spark, f"{work}/replica", FEED_SCHEMAS[feed])


def land_row_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica lake of the accelerations topic's row messages, one row per reading."""
    return land_topic(spark, tables_dir, "accelerations")


def land_location_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica lake of the locations topic's row messages, one row per reading."""
    return land_topic(spark, tables_dir, "locations")


def land_snapshots(messages: DataFrame, root: str, quarantine: str, schema: T.StructType,
                   quarantine_mode: str = "append") -> None:
    """Land snapshot documents as replica partitions; the newest snapshot of a key wins whole.

    Keys are compared as numbers, and rows without one form a partition of their
    own. The replica keeps each row's message position, so an older snapshot that is
    landed later never replaces a newer one, and landing again changes nothing.
    Undecodable values and documents that do not parse are quarantined.
    """
    spark = messages.sparkSession
    c = classified(messages)
    s = snapshot_documents(c)
    bad = quarantine_rows(c).unionByName(
        s.where(F.col("doc").isNull()).select(*POSITION, F.lit("invalid_snapshot").alias("reason"),
                                             F.octet_length("value").cast("bigint").alias("n_bytes"), "timestamp"))
    bad.write.mode(quarantine_mode).parquet(quarantine)
    columns = [(f.name, f.dataType) for f in schema.fields]
    rows = explode_snapshot(s.where(F.col("doc").isNotNull()).select(*POSITION, "timestamp", "doc"), "doc", columns)
    fresh = rows.select(
        "idx", *schema.fieldNames(), F.col("timestamp").alias("msg_timestamp"), F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"), F.lit(True).alias("__fresh"), canonical_key("t").alias("part"))
    # The rows are read several times below, and taking documents apart costs far more than reading rows.
    folder = new_job_dir(spark, "snapshot-rows")
    fresh.write.parquet(folder)
    fresh = spark.read.schema(fresh.schema).parquet(folder)
    if lake.path_exists(spark, root):
        landed = lake.scan_lake(spark, root, snapshot_replica_schema(schema)).withColumn("__fresh", F.lit(False))
        fresh = fresh.unionByName(lake.in_partitions(landed, fresh.select("part"), "part"))
    # The message that a whole partition comes from; one landed before counts as its older copy.
    order = F.struct("msg_timestamp", "msg_offset", "msg_partition", "__fresh")
    best = fresh.groupBy(F.col("part").alias("__part")).agg(F.max(order).alias("__best"))
    keep = fresh.join(best, F.col("part").eqNullSafe(F.col("__part")) & order.eqNullSafe(F.col("__best")), "left_semi")
    lake.replace_partitions(keep.drop("__fresh"), root, by="part", one_file_per_key=False)


def snapshot_replica_schema(schema: T.StructType) -> T.StructType:
    """Stored columns of a replica landed from snapshots, partitioned by the canonical key ``part``."""
    return T.StructType([T.StructField("idx", T.LongType()), *schema.fields, *PROVENANCE, T.StructField("part", T.StringType())])


def _land_snapshot_topic(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    work = new_job_dir(spark, f"land-{feed}-snapshots")
    schema = FEED_SCHEMAS[feed]
    messages = read_messages(spark, tables_dir).where(F.col("topic") == f"{TOPIC_PREFIX}-{feed}")
    land_snapshots(messages, f"{work}/replica", f"{work}/quarantine", schema)
    out = lake.scan_lake(spark, f"{work}/replica", snapshot_replica_schema(schema))
    return out.select("t", "idx", *[n for n in schema.fieldNames() if n != "t"])


def land_snapshot_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica partitions rebuilt from the accelerations topic's snapshot documents."""
    return _land_snapshot_topic(spark, tables_dir, "accelerations")


def land_location_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replica partitions rebuilt from the locations topic's snapshot documents."""
    return _land_snapshot_topic(spark, tables_dir, "locations")


def _source_replica(spark: SparkSession, tables_dir: str, since: str, until: str):
    src = read_feed(spark, tables_dir, "accelerations").where(key_in_range("t", since, until, include_since=True))
    c = classified(read_messages(spark, tables_dir).where(F.col("topic") == FEED_TOPICS[0]))
    rows = decoded_objects(c, ACCELERATIONS_SCHEMA).where(F.col("reading_id").isNotNull())
    return src, rows


def replica_value_mismatches(spark: SparkSession, tables_dir: str, since: str = "040.0",
                             until: str = "052.5") -> DataFrame:
    """Per reading in both source and replica: the columns whose values differ."""
    src, rows = _source_replica(spark, tables_dir, since, until)
    fields = [f.name for f in ACCELERATIONS_SCHEMA.fields]
    rep = winners(rows, "reading_id", fields)
    s = src.dropDuplicates(["reading_id"]).alias("s")
    r = rep.alias("r")
    j = s.join(r, "reading_id")

    def differs(name: str):
        a, b = F.col(f"s.{name}"), F.col(f"r.{name}")
        if name == "t":
            a, b = key_seconds(a), key_seconds(b)
        if name in ("x", "y", "z"):
            a = F.when(~F.isnan(a), a)
            b = F.when(~F.isnan(b), b)
        return F.when(~a.eqNullSafe(b), F.lit(name))

    names = ["ride_id", "t", "recorded_at", "x", "y", "z"]
    diff = F.filter(F.array(*[differs(n) for n in names]), lambda x: x.isNotNull())
    return j.select("reading_id", diff.alias("differing"), (F.size(diff) == 0).alias("same"))


def replica_reconciliation(spark: SparkSession, tables_dir: str, since: str = "040.0",
                           until: str = "052.5") -> DataFrame:
    """Per key in range: distinct readings in source and replica, missing and extra ones."""
    src, rows = _source_replica(spark, tables_dir, since, until)
    s = src.select(canonical_key("t").alias("t"), "reading_id").distinct().withColumn("__s", F.lit(True))
    r = (rows.where(key_in_range("t", since, until, include_since=True))
         .select(canonical_key("t").alias("t"), "reading_id").distinct().withColumn("__r", F.lit(True)))
    j = s.join(r, ["t", "reading_id"], "full_outer")
    return j.groupBy("t").agg(
        F.count("__s").alias("n_source"),
        F.count("__r").alias("n_replica"),
        F.count(F.when(F.col("__s") & F.col("__r").isNull(), 1)).alias("n_missing"),
        F.count(F.when(F.col("__r") & F.col("__s").isNull(), 1)).alias("n_extra"),
    )


# ---------------------------------------------------------------- SQL stating each result (DuckDB dialect)

# Distinct messages with their value text (valid UTF-8 only) and status.
CLASSIFIED_SQL = """
SELECT *, CASE WHEN value IS NULL THEN 'null'
               WHEN text IS NULL THEN 'invalid_utf8'
               WHEN NOT json_valid(text) THEN 'invalid_json'
               WHEN json_type(text) = 'OBJECT' THEN 'row'
               WHEN json_type(text) = 'VARCHAR' THEN 'snapshot'
               ELSE 'invalid_json' END AS status
FROM (SELECT *, try(decode(value)) AS text
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages))
"""

DECODE_ROW_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", status,
       CASE WHEN status = 'row' THEN TRY_CAST(json_extract_string(text, '$.reading_id') AS BIGINT) END AS reading_id,
       CASE WHEN status = 'row' THEN json_extract_string(text, '$.ride_id') END AS ride_id,
       CASE WHEN status = 'row' THEN json_extract_string(text, '$.t') END AS t,
       CASE WHEN status = 'row' THEN TRY_CAST(json_extract_string(text, '$.recorded_at') AS TIMESTAMP) END AS recorded_at,
       CASE WHEN status = 'invalid_json' THEN text END AS raw
FROM ({CLASSIFIED_SQL})
"""

QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset", status AS reason, octet_length(value) AS n_bytes, "timestamp"
FROM ({CLASSIFIED_SQL}) WHERE status IN ('invalid_utf8', 'invalid_json')
"""

INSPECT_MESSAGES_SQL = """
SELECT topic, "partition", "offset", topic || ':' || "partition" || ':' || "offset" AS label,
       coalesce(decode(key), '') AS key_text, try(decode(value)) AS value_text, "timestamp"
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages)
"""

READ_ALL_TOPICS_SQL = f"""
SELECT topic, "partition", "offset", coalesce(decode(key), '') AS key_text, text AS value_text,
       CASE WHEN status IN ('row', 'snapshot', 'null') THEN status ELSE 'bad' END AS kind
FROM ({CLASSIFIED_SQL})
"""

UNION_TOPICS_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp" FROM messages
WHERE topic IN ('rides-accelerations', 'rides-locations')
"""

END_OFFSETS_SQL = 'SELECT topic, "partition", max("offset") + 1 AS end_offset FROM messages GROUP BY 1, 2'

DELIVERY_REPORT_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS n_messages, min("offset") AS first_offset,
       max("offset") AS last_offset, max("timestamp") AS last_timestamp
FROM messages GROUP BY 1, 2
"""

REDELIVERY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages),
pairs AS (SELECT topic, key, value, count(*) AS copies FROM d
          WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3)
SELECT t.topic, t.n_messages, t.n_null_key, t.n_null_value,
       coalesce(p.n_pairs, 0) AS n_pairs, coalesce(p.n_extra, 0) AS n_extra_copies,
       coalesce(p.n_rep, 0) AS n_pairs_repeated
FROM (SELECT topic, count(*) AS n_messages, count(*) FILTER (WHERE key IS NULL) AS n_null_key,
             count(*) FILTER (WHERE value IS NULL) AS n_null_value FROM d GROUP BY topic) t
LEFT JOIN (SELECT topic, count(*) AS n_pairs, CAST(sum(copies) - count(*) AS BIGINT) AS n_extra,
                  count(*) FILTER (WHERE copies > 1) AS n_rep FROM pairs GROUP BY topic) p USING (topic)
"""

READ_SINCE_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages),
starts AS (SELECT topic, "partition", min("offset") AS s FROM d
           WHERE "timestamp" >= TIMESTAMPTZ '2024-05-06 09:00:50+00' GROUP BY 1, 2)
SELECT d.topic, d."partition", d."offset", coalesce(decode(key), '') AS key_text,
       try(decode(value)) AS value_text, d."timestamp"
FROM d JOIN starts USING (topic, "partition") WHERE d."offset" >= starts.s
"""

_ROW_OBJECTS_SQL = """
SELECT TRY_CAST(json_extract_string(text, '$.reading_id') AS BIGINT) AS reading_id,
       json_extract_string(text, '$.ride_id') AS ride_id, json_extract_string(text, '$.t') AS t,
       TRY_CAST(json_extract_string(text, '$.recorded_at') AS TIMESTAMP) AS recorded_at, {measures},
       "timestamp", "offset", "partition"
FROM ({classified}) WHERE status = 'row' AND topic = '{topic}'
"""


def _landed_sql(topic: str, measures: list[str]) -> str:
    m = ", ".join(f"TRY_CAST(json_extract_string(text, '$.{c}') AS DOUBLE) AS {c}" for c in measures)
    rows = _ROW_OBJECTS_SQL.format(measures=m, classified=CLASSIFIED_SQL, topic=topic)
    cols = ", ".join(["reading_id", "ride_id", "t", "recorded_at", *measures])
    return f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) AS rn
  FROM ({rows}) WHERE reading_id IS NOT NULL) WHERE rn = 1
"""


LAND_ROW_MESSAGES_SQL = _landed_sql("rides-accelerations", ["x", "y", "z"])
LAND_LOCATION_MESSAGES_SQL = _landed_sql("rides-locations",
                                         ["latitude", "longitude", "altitude", "speed", "course", "accuracy"])

_KEY_TICK = r"CASE WHEN regexp_full_match({c}, '[0-9]+(\.[0-9])?') THEN CAST(CAST({c} AS DECIMAL(18,1)) * 10 AS BIGINT) END"

RECONCILIATION_SQL = f"""
WITH s AS (SELECT DISTINCT {_KEY_TICK.format(c='t')} AS k, reading_id FROM accelerations
           WHERE {_KEY_TICK.format(c='t')} BETWEEN 400 AND 525),
r AS (SELECT DISTINCT {_KEY_TICK.format(c='t')} AS k, reading_id FROM ({_ROW_OBJECTS_SQL.format(
    measures='NULL AS x', classified=CLASSIFIED_SQL, topic='rides-accelerations')})
      WHERE reading_id IS NOT NULL AND {_KEY_TICK.format(c='t')} BETWEEN 400 AND 525),
j AS (SELECT coalesce(s.k, r.k) AS k, s.reading_id AS sid, r.reading_id AS rid
      FROM s FULL OUTER JOIN r ON s.k = r.k AND s.reading_id = r.reading_id)
SELECT printf('%03d.%d', k // 10, k % 10) AS t, count(sid) AS n_source, count(rid) AS n_replica,
       count(*) FILTER (WHERE rid IS NULL) AS n_missing, count(*) FILTER (WHERE sid IS NULL) AS n_extra
FROM j GROUP BY k
"""

# Snapshot messages whose inner text is a JSON object, one row per (message, column).
_SNAPSHOT_COLUMNS_SQL = f"""
SELECT *, unnest(json_keys(doc)) AS col
FROM (SELECT topic, "partition", "offset", "timestamp", octet_length(value) AS n_bytes,
             json_extract_string(text, '$') AS doc
      FROM ({CLASSIFIED_SQL}) WHERE status = 'snapshot')
WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
"""

# One row per (message, index) over all columns of a snapshot document.
_SNAPSHOT_INDEXES_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", "timestamp", n_bytes, doc,
       unnest(json_keys(json_extract(doc, '$."' || col || '"'))) AS i
FROM ({_SNAPSHOT_COLUMNS_SQL})
"""

DECODE_SNAPSHOTS_SQL = f"""
SELECT topic, "partition", "offset", CAST(i AS BIGINT) AS idx,
       TRY_CAST(json_extract_string(doc, '$.reading_id."' || i || '"') AS BIGINT) AS reading_id,
       json_extract_string(doc, '$.ride_id."' || i || '"') AS ride_id,
       json_extract_string(doc, '$.t."' || i || '"') AS t,
       epoch_ms(TRY_CAST(json_extract_string(doc, '$.recorded_at."' || i || '"') AS BIGINT)) AS recorded_at
FROM ({_SNAPSHOT_INDEXES_SQL})
"""

SNAPSHOT_SIZE_SQL = f"""
WITH ix AS (SELECT topic, "partition", "offset", "timestamp", n_bytes, doc, count(*) AS n_rows,
                   CAST(min(CAST(i AS BIGINT)) AS VARCHAR) AS first_i
            FROM ({_SNAPSHOT_INDEXES_SQL}) GROUP BY ALL),
nc AS (SELECT topic, "partition", "offset", CAST(count(*) AS INTEGER) AS n_columns
       FROM ({_SNAPSHOT_COLUMNS_SQL}) GROUP BY ALL)
SELECT topic, "partition", "offset",
       printf('%03d.%d', tick // 10, tick % 10) AS t, n_rows, n_columns, n_bytes, "timestamp"
FROM (SELECT ix.*, nc.n_columns,
             CAST(TRY_CAST(json_extract_string(doc, '$.t."' || first_i || '"') AS DECIMAL(18,1)) * 10 AS BIGINT) AS tick
      FROM ix JOIN nc USING (topic, "partition", "offset"))
"""

_SOURCE_TICK = _KEY_TICK.format(c="t")


def _differs(c: str) -> str:
    if c in ("x", "y", "z"):
        return f"CASE WHEN s.{c} IS NULL OR isnan(s.{c}) THEN r.{c} IS NOT NULL ELSE s.{c} IS DISTINCT FROM r.{c} END"
    if c == "t":
        return "CAST(s.t AS DECIMAL(18,1)) IS DISTINCT FROM TRY_CAST(r.t AS DECIMAL(18,1))"
    return f"s.{c} IS DISTINCT FROM r.{c}"


# Per reading in both the published source range and the landed replica: the columns whose values differ.
VALUE_MISMATCH_SQL = f"""
SELECT reading_id, differing, len(differing) = 0 AS same FROM (
  SELECT s.reading_id,
         list_concat({", ".join(f"CASE WHEN {_differs(c)} THEN ['{c}'] ELSE [] END" for c in
                               ["ride_id", "t", "recorded_at", "x", "y", "z"])}) AS differing
  FROM (SELECT DISTINCT reading_id, ride_id, t, recorded_at, x, y, z FROM accelerations
        WHERE {_SOURCE_TICK} BETWEEN 400 AND 525) s
  JOIN ({LAND_ROW_MESSAGES_SQL}) r USING (reading_id))
"""


def snapshot_values_sql(feed: str) -> str:
    """Every row of a topic's snapshots, with the message's position and time."""
    def value(f: T.StructField) -> str:
        text = f"""json_extract_string(doc, '$.{f.name}."' || i || '"')"""
        if isinstance(f.dataType, T.TimestampNTZType):
            return f"epoch_ms(TRY_CAST({text} AS BIGINT)) AS {f.name}"
        kind = {"long": "BIGINT", "double": "DOUBLE"}.get(f.dataType.typeName())
        return f"TRY_CAST({text} AS {kind}) AS {f.name}" if kind else f"{text} AS {f.name}"

    return f"""
SELECT "timestamp", "offset", "partition", CAST(i AS BIGINT) AS idx, {", ".join(map(value, FEED_SCHEMAS[feed].fields))}
FROM ({_SNAPSHOT_INDEXES_SQL}) WHERE topic = '{TOPIC_PREFIX}-{feed}'
"""


def _landed_snapshots_sql(feed: str) -> str:
    """Snapshot rows of a topic; per time key, the newest snapshot (append time, then offset) wins whole."""
    return f"""
SELECT idx, {", ".join(FEED_SCHEMAS[feed].fieldNames())} FROM ({snapshot_values_sql(feed)})
QUALIFY dense_rank() OVER (PARTITION BY {_KEY_TICK.format(c='t')} ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC) = 1
"""


LAND_SNAPSHOTS_SQL = _landed_snapshots_sql("accelerations")
LAND_LOCATION_SNAPSHOTS_SQL = _landed_snapshots_sql("locations")

LAND_BOTH_SNAPSHOTS_SQL = f"""
SELECT 'rides-accelerations' AS topic, * FROM ({LAND_SNAPSHOTS_SQL})
UNION ALL BY NAME SELECT 'rides-locations' AS topic, * FROM ({LAND_LOCATION_SNAPSHOTS_SQL})
"""
