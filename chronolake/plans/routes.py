"""The route lake: cut raw nested routes into time partitions, refresh them, replicate them.

Raw routes are numbered by ascending ``route_id``; each run of 600
positions is one second and a hash of the id picks the tenth, giving the
key ``t``. Keys are assigned before cleaning, so a second can hold fewer
than 600 lake rows. Cleaning keeps the eight descriptive names and drops
rows with a missing name or a marker alias.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.functions.timekeys import event_time, key_equals, key_seconds, key_tick
from chronolake.operators.positions import route_time_keys
from chronolake.operators.profile import profile_table
from chronolake.operators.shape import (
    carry_partition_key,
    conform_schema,
    drop_incomplete,
    drop_sentinels,
    flatten_columns,
    select_paths,
)
from chronolake.settings import ALIAS_SENTINELS, ORIGIN, ROUTE_NAMES, ROWS_PER_SECOND, SLOTS, STAMPED_ROUTE_SCHEMA
from chronolake.sources import lake
from chronolake.sources.tables import read_routes
from chronolake.sources.workspace import new_job_dir

# Where each stored name comes from in the nested record.
ROUTE_PATHS = {
    "airline_alias": "airline.alias",
    "airline_callsign": "airline.callsign",
    "airline_country": "airline.country",
    "airline_iata": "airline.iata",
    "airline_icao": "airline.icao",
    "airline_name": "airline.name",
    "dst_airport_name": "dst_airport.name",
    "src_airport_name": "src_airport.name",
}

LAKE_SCHEMA = T.StructType(
    [T.StructField("route_id", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in ROUTE_NAMES]
    + [T.StructField("tid", T.StringType()), T.StructField("t", T.StringType())]
)

LAKE_COLUMNS = ["route_id", *ROUTE_NAMES, "t", "tid"]
STAMPED_COLUMNS = [f.name for f in STAMPED_ROUTE_SCHEMA.fields]


def project_routes(routes: DataFrame) -> DataFrame:
    """route_id and the eight stored names; a null struct gives null names."""
    return select_paths(routes, {"route_id": "route_id", **ROUTE_PATHS}).select("route_id", *ROUTE_NAMES)


def clean_routes(projected: DataFrame) -> DataFrame:
    """Drop rows missing a stored name, then rows whose alias is a missing-value marker."""
    return drop_sentinels(drop_incomplete(projected, list(ROUTE_NAMES)), "airline_alias", ALIAS_SENTINELS)


def keyed_routes(routes: DataFrame, rows_per_second: int = ROWS_PER_SECOND, slots: int = SLOTS) -> DataFrame:
    """Projected raw routes with ``pos`` and key ``t``, before cleaning."""
    return route_time_keys(project_routes(routes), "route_id", rows_per_second, slots)


def clean_keyed_routes(routes: DataFrame) -> DataFrame:
    """The rows the route lake stores, with their raw position: pos, names, t, tid."""
    keyed = keyed_routes(routes)
    return carry_partition_key(clean_routes(keyed)).select("pos", "route_id", *ROUTE_NAMES, "t", "tid")


def write_route_lake(rows: DataFrame, root: str) -> None:
    """Write keyed, cleaned rows as the route lake at ``root``, replacing it, without opening it."""
    lake.write_partitioned(rows.select(*LAKE_COLUMNS), root)


def cut_route_lake(routes: DataFrame, root: str, export_path: str | None = None) -> DataFrame:
    """Build the route lake at ``root`` (replacing it) and return it read back.

    With a text export, the keyed, cleaned rows are staged once so that the
    lake and the export come from the same numbering without recomputing it.
    """
    spark = routes.sparkSession
    rows = clean_keyed_routes(routes)
    if export_path is None:
        write_route_lake(rows, root)
        return read_route_lake(spark, root)
    staging = f"{root.rstrip('/')}-staging"
    rows.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    write_route_lake(staged, root)
    lake.export_tsv(staged.select("pos", *ROUTE_NAMES, "t", "tid"), export_path, index_col="pos")
    return read_route_lake(spark, root)


def read_route_lake(spark: SparkSession, root: str) -> DataFrame:
    return lake.scan_lake(spark, root, LAKE_SCHEMA).select(*LAKE_COLUMNS)


def stamp_routes(df: DataFrame, origin: _dt.datetime = ORIGIN) -> DataFrame:
    """Add DateTimeOffset = origin + t seconds and impose the ten-field schema."""
    return conform_schema(df.withColumn("DateTimeOffset", event_time("t", origin)), STAMPED_ROUTE_SCHEMA)


def refresh_route_partitions(spark: SparkSession, root: str, origin: _dt.datetime = ORIGIN,
                             since_tick: int | None = None, until_tick: int | None = None) -> None:
    """Stamp route-lake partitions and rewrite each in place as one file.

    Selecting by tick range touches only the partition column, so other
    folders are pruned and left untouched. Refreshing twice changes nothing.
    """
    df = lake.scan_stored(spark, root)
    if missing := [n for n in ROUTE_NAMES if n not in df.columns]:
        raise ValueError(f"the lake lacks columns {missing}")
    tick = key_tick("t")
    if since_tick is not None:
        df = df.where(tick >= F.lit(since_tick))
    if until_tick is not None:
        df = df.where(tick < F.lit(until_tick))
    lake.replace_partitions(stamp_routes(df, origin), root)


def read_refreshed(spark: SparkSession, root: str) -> DataFrame:
    return lake.scan_lake(spark, root, STAMPED_ROUTE_SCHEMA).select(*STAMPED_COLUMNS)


def first_gap_tick(spark: SparkSession, root: str, start_tick: int, cutoff_tick: int) -> int:
    """The first tick from ``start_tick`` on without a partition, or ``cutoff_tick`` if none is missing before it.

    Only the distinct keys are scanned (folder names, no file contents), and
    a single number returns to the driver.
    """
    keys = (
        lake.scan_lake(spark, root, T.StructType([T.StructField("t", T.StringType())]))
        .select(key_tick("t").alias("tick"))
        .where((F.col("tick") >= start_tick) & (F.col("tick") < cutoff_tick))
        .distinct()
    )
    w = Window.orderBy("tick")  # at most one row per tick before the cut-off
    gaps = keys.select("tick", (F.row_number().over(w) - 1 + start_tick).alias("expected"))
    row = gaps.where(F.col("tick") != F.col("expected")).agg(F.min("expected")).first()
    if row[0] is not None:
        return int(row[0])
    return start_tick + keys.count()


def refresh_until_first_gap(spark: SparkSession, root: str, origin: _dt.datetime = ORIGIN,
                            start_tick: int = 0, cutoff_tick: int = 700) -> int:
    """Refresh keys start, start+0.1 s, ... up to the first missing key or the cut-off.

    Returns the tick the walk stopped before. All visited partitions are
    replaced in one job instead of one job per key.
    """
    stop = first_gap_tick(spark, root, start_tick, cutoff_tick)
    if stop > start_tick:
        refresh_route_partitions(spark, root, origin, since_tick=start_tick, until_tick=stop)
    return stop


# ---------------------------------------------------------------- queries over a tables folder


def flatten_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every airline and airport leaf as a top-level ``parent_child`` column."""
    return flatten_columns(read_routes(spark, tables_dir), ["airline", "src_airport", "dst_airport"])


def project_route_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """route_id and the eight names the lake stores; nothing else is read."""
    return project_routes(read_routes(spark, tables_dir))


def drop_incomplete_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected routes without a null in any of the eight names."""
    return drop_incomplete(project_routes(read_routes(spark, tables_dir)), list(ROUTE_NAMES))


def drop_alias_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected routes whose alias is not exactly ``\\N`` or ``nan``."""
    return drop_sentinels(project_routes(read_routes(spark, tables_dir)), "airline_alias", ALIAS_SENTINELS)


def profile_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, row count and present-value count of every flattened route column."""
    return profile_table(flatten_routes(spark, tables_dir))


def route_row_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free 0-based position of every raw route row by ascending route_id."""
    from chronolake.operators.positions import row_position

    return row_position(read_routes(spark, tables_dir).select("route_id"), "route_id").select("route_id", "pos")


def bucket_route_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second bucket (pos div 600) of every raw route row."""
    from chronolake.operators.positions import bucket_rows, row_position

    pos = row_position(read_routes(spark, tables_dir).select("route_id"), "route_id")
    return bucket_rows(pos, size=ROWS_PER_SECOND).select("route_id", "pos", "bucket")


def spread_route_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed slot 0-9 of every raw route row."""
    from chronolake.operators.positions import spread_slots

    return spread_slots(read_routes(spark, tables_dir).select("route_id"), "route_id", SLOTS).select("route_id", "slot")


def route_time_key_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key text ``t`` of every raw route row from its position and slot."""
    return keyed_routes(read_routes(spark, tables_dir)).select("route_id", "pos", "t")


def build_route_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the route lake (and its text export) in a new job folder; return it read back."""
    work = new_job_dir(spark, "route-lake")
    return cut_route_lake(read_routes(spark, tables_dir), f"{work}/lake", export_path=f"{work}/export")


def export_route_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the cleaned route rows as text and return the text parsed back."""
    work = new_job_dir(spark, "route-tsv")
    rows = clean_keyed_routes(read_routes(spark, tables_dir)).select("pos", *ROUTE_NAMES, "t", "tid")
    lake.export_tsv(rows, f"{work}/export", index_col="pos")
    schema = T.StructType([T.StructField("pos", T.LongType())]
                          + [T.StructField(n, T.StringType()) for n in [*ROUTE_NAMES, "t", "tid"]])
    return lake.read_tsv(spark, f"{work}/export", schema)


def route_lake_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: raw rows assigned to it and rows that survived cleaning into the lake."""
    keyed = keyed_routes(read_routes(spark, tables_dir))
    incomplete = F.lit(False)
    for n in ROUTE_NAMES:
        incomplete = incomplete | F.col(n).isNull()
    kept = ~incomplete & ~F.coalesce(F.col("airline_alias").isin(*ALIAS_SENTINELS), F.lit(False))
    return (
        keyed.groupBy("t")
        .agg(F.count(F.lit(1)).alias("n_assigned"), F.count(F.when(kept, F.lit(1))).alias("n_kept"))
        .select("t", key_seconds("t").alias("seconds"), "n_assigned", "n_kept")
    )


def compact_route_partitions(spark: SparkSession, root: str) -> None:
    """Leave every partition of the route lake as a single file, keeping every row."""
    lake.compact_partitions(lake.scan_lake(spark, root, LAKE_SCHEMA), root)


def compact_route_lake(spark: SparkSession, tables_dir: str, small_file_rows: int = 64) -> DataFrame:
    """Cut the route lake into small files, compact each partition to one file, report the catalog.

    The first write caps files at ``small_file_rows`` rows, leaving the many
    small files that repeated appends leave behind; compaction then leaves
    each key as one file. The catalog shows rows and files per key after it.
    """
    work = new_job_dir(spark, "route-compact")
    root = f"{work}/lake"
    rows = clean_keyed_routes(read_routes(spark, tables_dir)).select(*LAKE_COLUMNS)
    lake.write_partitioned(rows, root, max_rows_per_file=small_file_rows)
    compact_route_partitions(spark, root)
    return lake.partition_catalog(lake.scan_lake(spark, root, LAKE_SCHEMA))


def refresh_route_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the route lake, stamp and rewrite every partition, return the lake read back."""
    work = new_job_dir(spark, "route-refresh")
    root = f"{work}/lake"
    write_route_lake(clean_keyed_routes(read_routes(spark, tables_dir)), root)
    refresh_route_partitions(spark, root)
    return read_refreshed(spark, root)


def refresh_route_lake_until_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walk route-lake keys from 000.0 in tenths, refreshing until a gap or 70 s; return visited rows."""
    work = new_job_dir(spark, "route-walk")
    root = f"{work}/lake"
    write_route_lake(clean_keyed_routes(read_routes(spark, tables_dir)), root)
    stop = refresh_until_first_gap(spark, root)
    visited = lake.scan_lake(spark, root, STAMPED_ROUTE_SCHEMA).where(key_tick("t") < F.lit(stop))
    return visited.select(*STAMPED_COLUMNS)


def carry_route_partition_key(spark: SparkSession, tables_dir: str, key: str = "000.7") -> DataFrame:
    """Read one route-lake folder on its own and restore t from the carried copy."""
    work = new_job_dir(spark, "route-carry")
    root = f"{work}/lake"
    write_route_lake(clean_keyed_routes(read_routes(spark, tables_dir)), root)
    folder_schema = T.StructType([f for f in LAKE_SCHEMA.fields if f.name != "t"])
    folder = f"{root}/t={key}"
    exists = lake.path_exists(spark, folder)
    part = spark.read.schema(folder_schema).parquet(folder) if exists else spark.createDataFrame([], folder_schema)
    return carry_partition_key(part, restore=True).select("route_id", *ROUTE_NAMES, "t")


def conform_stamped_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean route rows stamped with DateTimeOffset under the declared ten-field schema."""
    return stamp_routes(clean_keyed_routes(read_routes(spark, tables_dir)))


def profile_route_partition(spark: SparkSession, tables_dir: str, key: str = "000.7") -> DataFrame:
    """Profile one refreshed route-lake partition field by field, in schema order."""
    work = new_job_dir(spark, "route-profile")
    root = f"{work}/lake"
    write_route_lake(clean_keyed_routes(read_routes(spark, tables_dir)), root)
    refresh_route_partitions(spark, root)
    part = lake.scan_partition(spark, root, key, STAMPED_ROUTE_SCHEMA).select(*STAMPED_COLUMNS)
    prof = profile_table(part, columns=STAMPED_COLUMNS, with_position=True)
    return prof.select(F.col("position").cast("int"), "column_name", "data_type", "n_rows", "n_non_null")


def export_refreshed_partition_tsv(spark: SparkSession, tables_dir: str, key: str = "000.7") -> DataFrame:
    """Export one refreshed partition as one text file led by raw position; return it parsed back.

    The refreshed rows carry no position, so each takes one from the numbered routes
    that have the same names. Rows alike in all names take theirs in any order.
    """
    work = new_job_dir(spark, "route-partition-tsv")
    root = f"{work}/lake"
    numbered = clean_keyed_routes(read_routes(spark, tables_dir))
    write_route_lake(numbered, root)
    refresh_route_partitions(spark, root)
    alike = Window.partitionBy(*ROUTE_NAMES)
    positions = numbered.where(key_equals("t", key))
    positions = positions.select("pos", *ROUTE_NAMES, F.row_number().over(alike.orderBy("pos")).alias("nth"))
    rows = lake.scan_partition(spark, root, key, STAMPED_ROUTE_SCHEMA)
    rows = rows.withColumn("nth", F.row_number().over(alike.orderBy("DateTimeOffset")))
    stamped = rows.join(positions, [*ROUTE_NAMES, "nth"]).select("pos", *STAMPED_COLUMNS)
    lake.export_tsv(stamped, f"{work}/export", index_col="pos", single_file=True)
    schema = T.StructType([T.StructField("pos", T.LongType())] + list(STAMPED_ROUTE_SCHEMA.fields))
    return lake.read_tsv(spark, f"{work}/export", schema)




# ---------------------------------------------------------------- SQL stating each result (DuckDB dialect)

# Raw routes numbered by route_id, keyed by second and hashed tenth.
KEYED_ROUTES_SQL = r"""
SELECT route_id,
       airline.alias AS airline_alias, airline.callsign AS airline_callsign,
       airline.country AS airline_country, airline.iata AS airline_iata,
       airline.icao AS airline_icao, airline.name AS airline_name,
       dst_airport.name AS dst_airport_name, src_airport.name AS src_airport_name,
       row_number() OVER (ORDER BY route_id) - 1 AS pos,
       (row_number() OVER (ORDER BY route_id) - 1) // 600 AS bucket,
       CAST(CAST(('0x' || substr(md5(CAST(route_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 10 AS INTEGER) AS slot
FROM routes
"""

# The rows of the route lake: keyed routes without missing names or marker aliases.
ROUTE_LAKE_SQL = rf"""
WITH keyed AS ({KEYED_ROUTES_SQL})
SELECT route_id, airline_alias, airline_callsign, airline_country, airline_iata, airline_icao,
       airline_name, dst_airport_name, src_airport_name,
       printf('%03d.%d', bucket, slot) AS t, printf('%03d.%d', bucket, slot) AS tid
FROM keyed
WHERE airline_alias IS NOT NULL AND airline_callsign IS NOT NULL AND airline_country IS NOT NULL
  AND airline_iata IS NOT NULL AND airline_icao IS NOT NULL AND airline_name IS NOT NULL
  AND dst_airport_name IS NOT NULL AND src_airport_name IS NOT NULL
  AND airline_alias NOT IN ('\N', 'nan')
"""

# The route replica: distinct rows of the lake (route_id, names, t).
ROUTE_REPLICA_SQL = rf"""
SELECT DISTINCT route_id, airline_alias, airline_callsign, airline_country, airline_iata, airline_icao,
       airline_name, dst_airport_name, src_airport_name, t
FROM ({ROUTE_LAKE_SQL})
"""

# Raw routes projected to the id and the eight stored names.
PROJECTED_ROUTES_SQL = r"""
SELECT route_id,
       airline.alias AS airline_alias, airline.callsign AS airline_callsign,
       airline.country AS airline_country, airline.iata AS airline_iata,
       airline.icao AS airline_icao, airline.name AS airline_name,
       dst_airport.name AS dst_airport_name, src_airport.name AS src_airport_name
FROM routes
"""

_ALL_NAMES_PRESENT = """airline_alias IS NOT NULL AND airline_callsign IS NOT NULL AND airline_country IS NOT NULL
  AND airline_iata IS NOT NULL AND airline_icao IS NOT NULL AND airline_name IS NOT NULL
  AND dst_airport_name IS NOT NULL AND src_airport_name IS NOT NULL"""

# Projected routes without a null name.
COMPLETE_ROUTES_SQL = f"SELECT * FROM ({PROJECTED_ROUTES_SQL}) WHERE {_ALL_NAMES_PRESENT}"

# Projected routes whose alias is not a marker for missing (null aliases stay).
ROUTES_WITHOUT_SENTINELS_SQL = (
    rf"SELECT * FROM ({PROJECTED_ROUTES_SQL}) WHERE airline_alias IS NULL OR airline_alias NOT IN ('\N', 'nan')"
)

# Gap-free positions, 600-row seconds, hashed tenths and the key text of every raw route.
ROUTE_POSITION_SQL = f"SELECT route_id, pos FROM ({KEYED_ROUTES_SQL})"
ROUTE_BUCKET_SQL = f"SELECT route_id, pos, bucket FROM ({KEYED_ROUTES_SQL})"
ROUTE_SLOT_SQL = f"SELECT route_id, slot FROM ({KEYED_ROUTES_SQL})"
ROUTE_TIME_KEYS_SQL = f"SELECT route_id, pos, printf('%03d.%d', bucket, slot) AS t FROM ({KEYED_ROUTES_SQL})"

# Per key: raw rows assigned to it and rows that survive cleaning into the lake.
ROUTE_LAKE_CATALOG_SQL = rf"""
SELECT printf('%03d.%d', bucket, slot) AS t,
       CAST(printf('%d.%d', bucket, slot) AS DECIMAL(18,1)) AS seconds,
       count(*) AS n_assigned,
       count(*) FILTER (WHERE {_ALL_NAMES_PRESENT} AND airline_alias NOT IN ('\N', 'nan')) AS n_kept
FROM ({KEYED_ROUTES_SQL})
GROUP BY bucket, slot
"""

# Catalog of the compacted route lake: lake rows per key, each key in one file.
COMPACT_ROUTE_SQL = f"""
SELECT t, CAST(t AS DECIMAL(18,1)) AS seconds, count(*) AS n_rows, CAST(1 AS BIGINT) AS n_files
FROM ({ROUTE_LAKE_SQL}) GROUP BY t
"""

_STAMPED_NAMES = """airline_alias, airline_callsign, airline_country, airline_iata, airline_icao, airline_name,
       dst_airport_name, src_airport_name, t"""

# Lake rows under the declared stamped schema: names, key and the key's event time.
STAMPED_ROUTES_SQL = f"""
SELECT {_STAMPED_NAMES},
       TIMESTAMP '2024-05-06 09:00:00' + to_microseconds(CAST(CAST(t AS DECIMAL(18,1)) * 10 AS BIGINT) * 100000)
       AS DateTimeOffset
FROM ({ROUTE_LAKE_SQL})
"""

# One partition read on its own, its key restored from the carried copy.
CARRIED_KEY_SQL = f"""
SELECT route_id, airline_alias, airline_callsign, airline_country, airline_iata, airline_icao, airline_name,
       dst_airport_name, src_airport_name, tid AS t
FROM ({ROUTE_LAKE_SQL}) WHERE t = '000.7'
"""

# Leaves of the nested route record, by parent struct, with their types.
_AIRPORT_LEAVES = [
    ("airport_id", "bigint"), ("altitude", "bigint"), ("latitude", "double"), ("longitude", "double"),
    ("timezone", "double"), ("name", "string"), ("city", "string"), ("country", "string"), ("dst", "string"),
    ("iata", "string"), ("icao", "string"), ("source", "string"), ("type", "string"), ("tz_id", "string"),
]
_ROUTE_LEAVES = (
    [("airline", c, ty) for c, ty in [("airline_id", "bigint"), ("active", "boolean"), ("alias", "string"),
                                      ("callsign", "string"), ("country", "string"), ("iata", "string"),
                                      ("icao", "string"), ("name", "string")]]
    + [("src_airport", c, ty) for c, ty in _AIRPORT_LEAVES]
    + [("dst_airport", c, ty) for c, ty in _AIRPORT_LEAVES]
)
_FLAT_COLUMNS = (
    [("route_id", "route_id", "bigint")]
    + [(f"{p}.{c}", f"{p}_{c}", ty) for p, c, ty in _ROUTE_LEAVES]
    + [("codeshare", "codeshare", "boolean"), ("equipment", "equipment", "array<string>")]
)

# Every leaf of the nested record as a top-level parent_child column.
FLATTENED_ROUTES_SQL = "SELECT " + ", ".join(f"{src} AS {name}" for src, name, _ in _FLAT_COLUMNS) + " FROM routes"


def _present(name: str, ty: str) -> str:
    return f"{name} IS NOT NULL AND NOT isnan({name})" if ty == "double" else f"{name} IS NOT NULL"


# Per flattened column: type, rows, and rows whose value is neither null nor NaN.
PROFILE_ROUTES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{ty}' AS data_type, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {_present(name, ty)}) AS n_non_null FROM ({FLATTENED_ROUTES_SQL})"
    for _, name, ty in _FLAT_COLUMNS
)

_TICK_OF_T = "CAST(CAST(t AS DECIMAL(18,1)) * 10 AS BIGINT)"

# Stamped rows of the keys visited from 000.0 up to the first missing key or 070.0.
REFRESHED_UNTIL_GAP_SQL = f"""
WITH s AS ({STAMPED_ROUTES_SQL}),
ticks AS (SELECT DISTINCT {_TICK_OF_T} AS k FROM s),
gap AS (SELECT coalesce(min(g), 700) AS stop FROM range(0, 700) r(g) WHERE g NOT IN (SELECT k FROM ticks))
SELECT s.* FROM s, gap WHERE {_TICK_OF_T} < stop
"""

# Rows of partition 000.7 after refresh, led by their raw position.
REFRESHED_PARTITION_EXPORT_SQL = rf"""
SELECT pos, {_STAMPED_NAMES},
       TIMESTAMP '2024-05-06 09:00:00' + to_microseconds({_TICK_OF_T} * 100000) AS DateTimeOffset
FROM (SELECT *, printf('%03d.%d', bucket, slot) AS t FROM ({KEYED_ROUTES_SQL}))
WHERE {_ALL_NAMES_PRESENT} AND airline_alias NOT IN ('\N', 'nan') AND t = '000.7'
"""

_STAMPED_FIELDS = [
    "airline_alias", "airline_callsign", "airline_country", "airline_iata", "airline_icao", "airline_name",
    "dst_airport_name", "src_airport_name", "t", "DateTimeOffset",
]

# Per field of the stamped schema, in order: rows of partition 000.7 and rows with a value.
PARTITION_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{name}' AS column_name, "
    f"'{'timestamp_ntz' if name == 'DateTimeOffset' else 'string'}' AS data_type, count(*) AS n_rows, "
    f"count({name}) AS n_non_null FROM ({STAMPED_ROUTES_SQL}) WHERE t = '000.7'"
    for i, name in enumerate(_STAMPED_FIELDS, start=1)
)

# The cleaned route rows as exported to text: raw position, names, key and its carried copy.
ROUTE_EXPORT_SQL = rf"""
SELECT pos, airline_alias, airline_callsign, airline_country, airline_iata, airline_icao, airline_name,
       dst_airport_name, src_airport_name, printf('%03d.%d', bucket, slot) AS t, printf('%03d.%d', bucket, slot) AS tid
FROM ({KEYED_ROUTES_SQL})
WHERE {_ALL_NAMES_PRESENT} AND airline_alias NOT IN ('\N', 'nan')
"""
