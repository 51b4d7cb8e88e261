"""Sensor feeds (accelerations, locations) landed as time-partitioned lakes.

Raw feed rows carry the key ``t`` as stored text, sometimes unpadded
(``52.5`` for ``052.5``). Every lake here is written by the canonical
spelling, so one partition never splits into two folders.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.functions.timekeys import (
    canonical_key,
    elapsed_time_key,
    event_time,
    key_equals,
    key_in_range,
    key_seconds,
    key_tick,
    tick_key,
    tick_seconds,
)
from chronolake.operators.asof import last_known
from chronolake.operators.lateness import quantile_summary, timeliness_counts, with_timeliness
from chronolake.operators.profile import profile_table
from chronolake.settings import ACCELERATIONS_SCHEMA, FEED_SCHEMAS, ORIGIN, TOPIC_PREFIX
from chronolake.sources import lake
from chronolake.sources.tables import read_feed
from chronolake.sources.workspace import new_job_dir

FEEDS = ("accelerations", "locations")

STAMPED_ACCELERATIONS_SCHEMA = T.StructType(
    list(ACCELERATIONS_SCHEMA.fields) + [T.StructField("event_time", T.TimestampNTZType())]
)
REKEYED_SCHEMA = T.StructType(list(ACCELERATIONS_SCHEMA.fields) + [T.StructField("t_event", T.StringType())])


def columns_of(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def land_feed(df: DataFrame, root: str, one_file_per_key: bool = False) -> None:
    """Write a raw feed as a lake partitioned by canonical key, replacing any earlier one."""
    lake.write_partitioned(lake.canonicalize_keys(df), root, one_file_per_key=one_file_per_key)


def read_feed_lake(spark: SparkSession, root: str, schema: T.StructType = ACCELERATIONS_SCHEMA) -> DataFrame:
    return lake.scan_lake(spark, root, schema).select(*columns_of(schema))


def landed_feed(spark: SparkSession, tables_dir: str, feed: str = "accelerations",
                one_file_per_key: bool = False) -> tuple[str, DataFrame]:
    """Land a feed in a new job folder; return the lake root and the lake read back."""
    root = f"{new_job_dir(spark, f'{feed}-lake')}/lake"
    land_feed(read_feed(spark, tables_dir, feed), root, one_file_per_key)
    return root, read_feed_lake(spark, root, FEED_SCHEMAS[feed])


def stamp_partitions(spark: SparkSession, root: str, since: str, until: str,
                     origin: _dt.datetime = ORIGIN) -> None:
    """Stamp event_time on partitions with since <= t <= until and rewrite each as one file."""
    df = lake.scan_lake(spark, root, STAMPED_ACCELERATIONS_SCHEMA)
    df = df.where(key_in_range("t", since, until, include_since=True))
    lake.replace_partitions(df.withColumn("event_time", event_time("t", origin)), root)


def replace_with_distinct(spark: SparkSession, root: str, since: str, until: str,
                          schema: T.StructType = ACCELERATIONS_SCHEMA) -> None:
    """Replace partitions with since <= t <= until by their rows de-duplicated on reading_id."""
    df = lake.scan_lake(spark, root, schema).where(key_in_range("t", since, until, include_since=True))
    lake.replace_partitions(df.dropDuplicates(["reading_id"]), root)


def compact_lake(spark: SparkSession, root: str, schema: T.StructType = ACCELERATIONS_SCHEMA) -> None:
    """Leave every partition of a lake as a single file, keeping every row."""
    lake.compact_partitions(lake.scan_lake(spark, root, schema), root)


def rekey_by_recorded_time(df: DataFrame, root: str, rejects: str, origin: _dt.datetime = ORIGIN,
                           speed: int = 1) -> None:
    """Write readings partitioned by the tenth of their device time; unusable times go to ``rejects``."""
    keyed = lake.canonicalize_keys(df).withColumn("t_event", elapsed_time_key("recorded_at", origin, speed))
    keyed.where(F.col("t_event").isNull()).drop("t_event").write.mode("overwrite").parquet(rejects)
    lake.write_partitioned(keyed.where(F.col("t_event").isNotNull()), root, by="t_event")


def missing_keys(ticks: DataFrame, by: list[str]) -> DataFrame:
    """Ticks absent between each group's first and last present tick, with neighbours.

    The input is one row per present (group, tick); the span of ticks is
    fixed by the time range, not by the data volume.
    """
    spans = ticks.groupBy(*by).agg(F.min("tick").alias("lo"), F.max("tick").alias("hi"))
    every = spans.select(*by, F.explode(F.sequence("lo", "hi")).alias("tick"))
    missing = every.join(ticks, [*by, "tick"], "left_anti").withColumn("present", F.lit(False))
    both = missing.unionByName(ticks.withColumn("present", F.lit(True)))
    w = Window.partitionBy(*by).orderBy("tick")
    prev = F.last(F.when(F.col("present"), F.col("tick")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.first(F.when(F.col("present"), F.col("tick")), ignorenulls=True).over(
        w.rowsBetween(1, Window.unboundedFollowing))
    out = both.select(*by, "tick", "present", prev.alias("prev"), nxt.alias("next"))
    return out.where(~F.col("present")).select(
        *by, tick_key("tick").alias("t"), tick_seconds("tick").alias("seconds"),
        tick_key("prev").alias("prev_t"), tick_key("next").alias("next_t"))


def feed_union(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Both feeds' chosen columns, tagged with ``feed``."""
    parts = [read_feed(spark, tables_dir, f).select(F.lit(f).alias("feed"), *columns) for f in FEEDS]
    return parts[0].unionByName(parts[1])


def located(readings: DataFrame, positions: DataFrame, n_stretches: int | None = None) -> DataFrame:
    """Every reading once, with the last position that its ride had reported by then.

    Positions without a time, latitude or longitude are passed over, and however old
    a position is, it counts until the ride reports another.
    """
    usable = positions.dropna(subset=["recorded_at", "latitude", "longitude"])
    usable = usable.select("ride_id", "recorded_at", "reading_id", "latitude", "longitude")
    events = readings.select("reading_id", "ride_id", "recorded_at", "x", "y", "z")
    found = last_known(events, usable, "ride_id", "recorded_at", "reading_id", "position", n_stretches)
    return found.select(
        *events.columns, F.col("position.reading_id").alias("location_id"), "position.latitude", "position.longitude",
        F.timestamp_diff("MICROSECOND", F.col("position.recorded_at"), F.col("recorded_at")).alias("age_us"))


# ---------------------------------------------------------------- queries over a tables folder


def scan_feed_with_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accelerations feed read whole with its declared schema."""
    return read_feed(spark, tables_dir, "accelerations")


def write_feed_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land accelerations by canonical key and return the lake read back."""
    return landed_feed(spark, tables_dir)[1]


def scan_one_partition(spark: SparkSession, tables_dir: str, key: str = "052.5") -> DataFrame:
    """One partition of the landed accelerations lake, matched numerically."""
    root, _ = landed_feed(spark, tables_dir)
    return lake.scan_partition(spark, root, key, ACCELERATIONS_SCHEMA).select(*columns_of(ACCELERATIONS_SCHEMA))


def due_partitions(spark: SparkSession, tables_dir: str, since: str = "040.0", until: str = "052.5") -> DataFrame:
    """Accelerations rows with since < t <= until, compared as numbers, as stored."""
    return read_feed(spark, tables_dir, "accelerations").where(key_in_range("t", since, until))


def snapshot_at(spark: SparkSession, tables_dir: str, key: str = "052.5") -> DataFrame:
    """Rows of both feeds at one key, tagged with their feed, t canonical."""
    rows = feed_union(spark, tables_dir, ["reading_id", "ride_id", "t", "recorded_at"]).where(key_equals("t", key))
    return rows.withColumn("t", canonical_key("t"))


def locate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each acceleration was measured: the last position that its ride had reported."""
    return located(read_feed(spark, tables_dir, "accelerations"), read_feed(spark, tables_dir, "locations"))


def export_feed_partition_tsv(spark: SparkSession, tables_dir: str, key: str = "052.5") -> DataFrame:
    """Export one accelerations partition as one text file led by reading id; return it parsed back."""
    path = f"{new_job_dir(spark, 'feed-partition-tsv')}/export"
    rows = lake.canonicalize_keys(read_feed(spark, tables_dir, "accelerations").where(key_equals("t", key)))
    lake.export_tsv(rows, path, index_col="reading_id", single_file=True)
    return lake.read_tsv(spark, path, ACCELERATIONS_SCHEMA)


def key_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys stored in more than one spelling: rows at the key and rows spelled otherwise."""
    rows = feed_union(spark, tables_dir, ["t"]).withColumn("canon", canonical_key("t"))
    return (
        rows.where(F.col("canon").isNotNull())
        .groupBy("feed", "canon")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("t") != F.col("canon"), 1)).alias("n_other"))
        .where(F.col("n_other") > 0)
        .select("feed", F.col("canon").alias("t"), "n_rows", "n_other")
    )


def parse_time_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored key text of both feeds with its seconds and canonical text."""
    texts = feed_union(spark, tables_dir, ["t"]).select(F.col("t").alias("t_text")).distinct()
    return texts.select("t_text", key_seconds("t_text").alias("seconds"), canonical_key("t_text").alias("canonical"))


def missing_partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenths missing from each feed between its first and last key."""
    ticks = feed_union(spark, tables_dir, ["t"]).select("feed", key_tick("t").alias("tick"))
    return missing_keys(ticks.where(F.col("tick").isNotNull()).distinct(), ["feed"])


def elapsed_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key of the tenth each acceleration reading was measured in; invalid before the origin."""
    df = read_feed(spark, tables_dir, "accelerations")
    k = elapsed_time_key("recorded_at")
    return df.select("reading_id", "recorded_at", k.alias("t_event"), k.isNotNull().alias("valid"))


def stamp_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every acceleration reading from its key alone."""
    df = read_feed(spark, tables_dir, "accelerations")
    return df.select("reading_id", "t", event_time("t").alias("event_time"))


def preview_partition(spark: SparkSession, tables_dir: str, key: str = "052.5", n: int = 5) -> DataFrame:
    """The first ``n`` rows of one partition by reading id, ranked from 1 (a top-k, not a sort)."""
    rows = read_feed(spark, tables_dir, "accelerations").where(key_equals("t", key))
    top = rows.orderBy("reading_id").limit(n)
    w = Window.orderBy("reading_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns_of(ACCELERATIONS_SCHEMA))


def late_readings_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and canonical key: rows on time, late, ahead and without a usable time."""
    rows = with_timeliness(feed_union(spark, tables_dir, ["t", "recorded_at"]))
    rows = rows.withColumn("t", canonical_key("t"))
    return timeliness_counts(rows, ["feed", "t"])


def lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: late-row count, lateness quantiles and the largest lateness."""
    rows = with_timeliness(feed_union(spark, tables_dir, ["t", "recorded_at"]))
    return quantile_summary(rows, ["feed"], "lateness", "n_late", "max_lateness")


def dedupe_feed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One accelerations row per reading id, as stored."""
    return read_feed(spark, tables_dir, "accelerations").dropDuplicates(["reading_id"])


def route_topic_names(spark: SparkSession, tables_dir: str, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Each feed's topic name and the rows it would receive."""
    counts = feed_union(spark, tables_dir, ["reading_id"]).groupBy("feed").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("feed", F.concat(F.lit(prefix), F.lit("-"), F.col("feed")).alias("topic"), "n_rows")


def profile_feed_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per canonical key and column of accelerations: type, rows and present values."""
    df = read_feed(spark, tables_dir, "accelerations").withColumn("__t", canonical_key("t"))
    prof = profile_table(df, by=["__t"])
    return prof.select(F.col("__t").alias("t"), "column_name", "data_type", "n_rows", "n_non_null")


def compact_feed_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land accelerations with several files per key, compact to one file each, report the catalog."""
    root, _ = landed_feed(spark, tables_dir, one_file_per_key=False)
    compact_lake(spark, root)
    return lake.partition_catalog(lake.scan_lake(spark, root, ACCELERATIONS_SCHEMA))


def replace_feed_partitions(spark: SparkSession, tables_dir: str, since: str = "040.0",
                            until: str = "052.5") -> DataFrame:
    """Replace keys since..until of the accelerations lake by their distinct readings."""
    root, _ = landed_feed(spark, tables_dir)
    replace_with_distinct(spark, root, since, until)
    return read_feed_lake(spark, root)


def refresh_feed_partitions(spark: SparkSession, tables_dir: str, since: str = "050.0",
                            until: str = "059.9") -> DataFrame:
    """Stamp event_time on keys since..until of the accelerations lake; others keep a null."""
    root, _ = landed_feed(spark, tables_dir)
    stamp_partitions(spark, root, since, until)
    return read_feed_lake(spark, root, STAMPED_ACCELERATIONS_SCHEMA)


def partition_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog table of both feed lakes: key, seconds, rows and files per partition."""
    work = new_job_dir(spark, "feed-catalog")
    parts = []
    for feed in FEEDS:
        root = f"{work}/{feed}"
        land_feed(read_feed(spark, tables_dir, feed), root)
        cat = lake.partition_catalog(lake.scan_lake(spark, root, FEED_SCHEMAS[feed]))
        parts.append(cat.select(F.lit(feed).alias("feed"), "*"))
    parts[0].unionByName(parts[1]).write.mode("overwrite").parquet(f"{work}/catalog")
    return spark.read.parquet(f"{work}/catalog")


def rekey_feed_by_recorded_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accelerations re-partitioned by device-time key; rows without a usable time go to rejects."""
    work = new_job_dir(spark, "rekey")
    rekey_by_recorded_time(read_feed(spark, tables_dir, "accelerations"), f"{work}/lake", f"{work}/rejects")
    return lake.scan_lake(spark, f"{work}/lake", REKEYED_SCHEMA).select(*columns_of(REKEYED_SCHEMA))


# ---------------------------------------------------------------- SQL stating each result (DuckDB dialect)

# Tick (whole tenths) of a stored key text, null for text that is not a key.
_TICK = r"CASE WHEN regexp_full_match({c}, '[0-9]+(\.[0-9])?') THEN CAST(CAST({c} AS DECIMAL(18,1)) * 10 AS BIGINT) END"
_CANON = "printf('%03d.%d', ({k}) // 10, ({k}) % 10)"


def _tick(c: str = "t") -> str:
    return _TICK.format(c=c)


def _canon(c: str = "t") -> str:
    return _CANON.format(k=_tick(c))


_ORIGIN_US = "epoch_us(TIMESTAMP '2024-05-06 09:00:00')"
_ACC_COLS = "reading_id, ride_id, t, recorded_at, x, y, z"

SCAN_FEED_SQL = f"SELECT {_ACC_COLS} FROM accelerations"

FEED_LAKE_SQL = f"SELECT reading_id, ride_id, {_canon()} AS t, recorded_at, x, y, z FROM accelerations"

ONE_PARTITION_SQL = f"SELECT * FROM ({FEED_LAKE_SQL}) WHERE t = '052.5'"

DUE_PARTITIONS_SQL = f"""SELECT {_ACC_COLS} FROM accelerations
WHERE CAST(t AS DECIMAL(18,1)) > 40.0 AND CAST(t AS DECIMAL(18,1)) <= 52.5"""

SNAPSHOT_AT_SQL = f"""
SELECT 'accelerations' AS feed, reading_id, ride_id, {_canon()} AS t, recorded_at FROM accelerations
WHERE {_tick()} = 525
UNION ALL
SELECT 'locations', reading_id, ride_id, {_canon()}, recorded_at FROM locations WHERE {_tick()} = 525
"""

_BOTH_T = "SELECT 'accelerations' AS feed, t, recorded_at FROM accelerations UNION ALL SELECT 'locations', t, recorded_at FROM locations"

KEY_SPELLING_SQL = f"""
SELECT feed, canon AS t, count(*) AS n_rows, count(*) FILTER (WHERE t <> canon) AS n_other
FROM (SELECT feed, t, {_canon()} AS canon FROM ({_BOTH_T}))
WHERE canon IS NOT NULL GROUP BY feed, canon HAVING count(*) FILTER (WHERE t <> canon) > 0
"""

PARSE_TIME_KEY_SQL = f"""
SELECT t AS t_text,
       CASE WHEN regexp_full_match(regexp_replace(t, '^t=', ''), '[0-9]+(\\.[0-9])?')
            THEN CAST(regexp_replace(t, '^t=', '') AS DECIMAL(18,1)) END AS seconds,
       CASE WHEN regexp_full_match(regexp_replace(t, '^t=', ''), '[0-9]+(\\.[0-9])?')
            THEN {_CANON.format(k="CAST(CAST(regexp_replace(t, '^t=', '') AS DECIMAL(18,1)) * 10 AS BIGINT)")} END
         AS canonical
FROM (SELECT DISTINCT t FROM ({_BOTH_T}))
"""

MISSING_KEYS_SQL = f"""
WITH present AS (SELECT DISTINCT feed, {_tick()} AS tick FROM ({_BOTH_T}) WHERE {_tick()} IS NOT NULL),
span AS (SELECT feed, min(tick) AS lo, max(tick) AS hi FROM present GROUP BY feed),
every AS (SELECT feed, unnest(range(lo, hi + 1)) AS tick FROM span),
missing AS (SELECT e.feed, e.tick FROM every e ANTI JOIN present p ON e.feed = p.feed AND e.tick = p.tick)
SELECT m.feed, {_CANON.format(k="m.tick")} AS t, CAST(m.tick / 10.0 AS DECIMAL(18,1)) AS seconds,
       {_CANON.format(k="(SELECT max(p.tick) FROM present p WHERE p.feed = m.feed AND p.tick < m.tick)")} AS prev_t,
       {_CANON.format(k="(SELECT min(p.tick) FROM present p WHERE p.feed = m.feed AND p.tick > m.tick)")} AS next_t
FROM missing m
"""

_ELAPSED = f"(epoch_us(recorded_at) - {_ORIGIN_US})"

ELAPSED_TIME_KEY_SQL = f"""
SELECT reading_id, recorded_at,
       CASE WHEN {_ELAPSED} >= 0 THEN {_CANON.format(k=f"{_ELAPSED} // 100000")} END AS t_event,
       coalesce({_ELAPSED} >= 0, false) AS valid
FROM accelerations
"""

STAMP_EVENT_TIME_SQL = f"""
SELECT reading_id, t, TIMESTAMP '2024-05-06 09:00:00' + to_microseconds({_tick()} * 100000) AS event_time
FROM accelerations
"""

PREVIEW_PARTITION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY reading_id) AS INTEGER) AS rank, {_ACC_COLS}
FROM (SELECT * FROM accelerations WHERE {_tick()} = 525 ORDER BY reading_id LIMIT 5)
"""

_CLASSED = f"""
SELECT feed, {_canon()} AS t,
       CASE WHEN recorded_at IS NULL OR {_ELAPSED} < 0 THEN 'no_time'
            WHEN {_ELAPSED} < {_tick()} * 100000 THEN 'late'
            WHEN {_ELAPSED} >= ({_tick()} + 1) * 100000 THEN 'ahead'
            ELSE 'on_time' END AS cls,
       ({_tick()} * 100000 - {_ELAPSED}) / 1e6 AS lateness
FROM ({_BOTH_T})
"""

LATE_READINGS_SQL = f"""
SELECT feed, t, count(*) AS n_rows, count(*) FILTER (WHERE cls = 'on_time') AS n_on_time,
       count(*) FILTER (WHERE cls = 'late') AS n_late, count(*) FILTER (WHERE cls = 'ahead') AS n_ahead,
       count(*) FILTER (WHERE cls = 'no_time') AS n_no_time
FROM ({_CLASSED}) GROUP BY feed, t
"""

DEDUPE_FEED_SQL = f"SELECT DISTINCT {_ACC_COLS} FROM accelerations"

ROUTE_TOPIC_NAMES_SQL = """
SELECT 'accelerations' AS feed, 'rides-accelerations' AS topic, count(*) AS n_rows FROM accelerations
UNION ALL SELECT 'locations', 'rides-locations', count(*) FROM locations
"""

PROFILE_FEED_PARTITIONS_SQL = f"""
WITH k AS (SELECT *, {_canon()} AS ck FROM accelerations)
SELECT ck AS t, name AS column_name, dtype AS data_type, n_rows, n_non_null FROM (
  SELECT ck, count(*) AS n_rows,
         count(reading_id) AS c1, count(ride_id) AS c2, count(t) AS c3, count(recorded_at) AS c4,
         count(*) FILTER (WHERE x IS NOT NULL AND NOT isnan(x)) AS c5,
         count(*) FILTER (WHERE y IS NOT NULL AND NOT isnan(y)) AS c6,
         count(*) FILTER (WHERE z IS NOT NULL AND NOT isnan(z)) AS c7
  FROM k GROUP BY ck) g,
LATERAL (VALUES ('reading_id', 'bigint', c1), ('ride_id', 'string', c2), ('t', 'string', c3),
                ('recorded_at', 'timestamp_ntz', c4), ('x', 'double', c5), ('y', 'double', c6),
                ('z', 'double', c7)) v(name, dtype, n_non_null)
"""

COMPACT_FEED_SQL = f"""
SELECT {_canon()} AS t, CAST({_tick()} / 10.0 AS DECIMAL(18,1)) AS seconds, count(*) AS n_rows,
       CAST(1 AS BIGINT) AS n_files
FROM accelerations GROUP BY 1, 2
"""

REPLACE_FEED_SQL = f"""
SELECT DISTINCT * FROM ({FEED_LAKE_SQL}) WHERE CAST(t AS DECIMAL(18,1)) BETWEEN 40.0 AND 52.5
UNION ALL
SELECT * FROM ({FEED_LAKE_SQL}) WHERE NOT (CAST(t AS DECIMAL(18,1)) BETWEEN 40.0 AND 52.5)
"""

REFRESH_FEED_SQL = f"""
SELECT *, CASE WHEN CAST(t AS DECIMAL(18,1)) BETWEEN 50.0 AND 59.9
          THEN TIMESTAMP '2024-05-06 09:00:00' + to_microseconds(CAST(CAST(t AS DECIMAL(18,1)) * 10 AS BIGINT) * 100000)
          END AS event_time
FROM ({FEED_LAKE_SQL})
"""

PARTITION_CATALOG_SQL = f"""
SELECT feed, {_canon()} AS t, CAST({_tick()} / 10.0 AS DECIMAL(18,1)) AS seconds, count(*) AS n_rows,
       CAST(1 AS BIGINT) AS n_files
FROM ({_BOTH_T}) GROUP BY 1, 2, 3
"""

REKEY_SQL = f"""
SELECT reading_id, ride_id, {_canon()} AS t, recorded_at, x, y, z,
       {_CANON.format(k=f"{_ELAPSED} // 100000")} AS t_event
FROM accelerations WHERE recorded_at IS NOT NULL AND {_ELAPSED} >= 0
"""

LATENESS_COUNTS_SQL = f"""
SELECT feed, count(*) FILTER (WHERE cls = 'late') AS n_late,
       max(lateness) FILTER (WHERE cls = 'late') AS max_lateness
FROM ({_CLASSED}) GROUP BY feed
"""

# Every feed row at its canonical key, stamped with the key's event time.
STREAM_REFRESH_SQL = f"""
SELECT *, TIMESTAMP '2024-05-06 09:00:00' + to_microseconds(CAST(CAST(t AS DECIMAL(18,1)) * 10 AS BIGINT) * 100000)
          AS event_time
FROM ({FEED_LAKE_SQL})
"""

# Running catalog once caught up: rows per feed and canonical key.
STREAM_CATALOG_SQL = f"""
SELECT feed, {_canon()} AS t, CAST({_tick()} / 10.0 AS DECIMAL(18,1)) AS seconds, count(*) AS n_rows
FROM ({_BOTH_T}) WHERE {_tick()} IS NOT NULL GROUP BY 1, 2, 3
"""

FEED_PARTITION_EXPORT_SQL = f"SELECT * REPLACE ('052.5' AS t) FROM accelerations WHERE {_tick()} = 525"

# The last position of each ride at each reading; of positions at one time, the one with the highest id.
LOCATED_READINGS_SQL = """
WITH readings AS (SELECT DISTINCT reading_id, ride_id, recorded_at, x, y, z FROM accelerations),
positions AS (
  SELECT ride_id, recorded_at AS seen_at, max(reading_id) AS location_id, arg_max(latitude, reading_id) AS latitude,
         arg_max(longitude, reading_id) AS longitude
  FROM locations
  WHERE recorded_at IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
  GROUP BY ALL)
SELECT r.*, location_id, latitude, longitude, date_diff('microsecond', seen_at, recorded_at) AS age_us
FROM readings r ASOF LEFT JOIN positions p ON r.ride_id = p.ride_id AND r.recorded_at >= p.seen_at
"""


def _snapshots_sql(feed: str) -> str:
    """Every due row of a feed as its partition's snapshot carries it."""
    every = dict.fromkeys(f.name for name in FEEDS for f in FEED_SCHEMAS[name].fields if f.name != "t")
    own = {f.name: f.dataType for f in FEED_SCHEMAS[feed].fields}

    def value(c: str) -> str:
        if c not in own:
            return f"NULL AS {c}"
        if c == "recorded_at":
            return "date_trunc('milliseconds', recorded_at) AS recorded_at"
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if isinstance(own[c], T.DoubleType) else c

    return f"""
SELECT 'rides-{feed}' AS topic, {_canon()} AS t, row_number() OVER (PARTITION BY {_tick()} ORDER BY reading_id) - 1 AS idx,
       {", ".join(map(value, every))}
FROM {feed} WHERE {_tick()} <= 525"""


FEED_SNAPSHOTS_SQL = "\nUNION ALL".join(map(_snapshots_sql, FEEDS))
