"""Time-partitioned Parquet lakes: scan, write, replace, compact, catalog, export.

A lake is a folder of Hive-style ``t=<key>/`` partitions. Keys are always
read back as text (a declared schema with ``t string``): inferring them as
numbers turns ``052.5`` into ``52.5`` and a rewrite would then create a
second folder for the same partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.functions.timekeys import canonical_key, key_equals, key_seconds, key_tick, tick_key


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


@contextmanager
def _changed_settings(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within it, a few tasks list a lake's folders when it is opened.

    By default Spark starts a task for every folder, up to 10,000, which takes
    far longer than the listing itself.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    tasks = min(int(spark.conf.get(setting)), max(64, 4 * spark.sparkContext.defaultParallelism))
    with _changed_settings(spark, {setting: tasks}):
        yield


@contextmanager
def even_writing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within it, each core writes a lake in several small tasks.

    Every folder takes about the same time, however few rows it has. By default
    Spark makes about one task for each core, by size, and a single task more
    than there are cores doubles the time of the write.
    """
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": 16 * spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }
    with _changed_settings(spark, settings):
        yield


def scan_lake(spark: SparkSession, root: str, schema: T.StructType, folders: str | None = None) -> DataFrame:
    """Read a partitioned lake with its declared schema; partition values keep their text.

    ``folders``, a path with wildcards, limits it to some of the partitions.
    """
    with few_listing_tasks(spark):
        return spark.read.schema(schema).option("basePath", root).parquet(folders or root)


def scan_stored(spark: SparkSession, root: str) -> DataFrame:
    """Read a partitioned lake with the columns that its files have; partition values keep their text."""
    with few_listing_tasks(spark), _changed_settings(spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": False}):
        return spark.read.option("basePath", root).parquet(root)


def scan_partition(spark: SparkSession, root: str, key: str, schema: T.StructType, by: str = "t") -> DataFrame:
    """Read one partition by numeric key; a key without a folder gives no rows.

    Only folders whose names end like the key are opened, so the cost hardly
    depends on how many others there are.
    """
    seconds, _, tenth = str(Decimal(str(key)).quantize(Decimal("0.1"))).partition(".")
    endings = f"{seconds}.{tenth}" if tenth != "0" else f"{{{seconds},{seconds}.0}}"
    try:
        found = scan_lake(spark, root, schema, f"{root.rstrip('/')}/{by}=*{endings}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        found = scan_lake(spark, root, schema)
    return found.where(key_equals(by, key))


def canonicalize_keys(df: DataFrame, column: str = "t") -> DataFrame:
    """Rewrite the key column in canonical spelling (``52.5`` becomes ``052.5``)."""
    return df.withColumn(column, canonical_key(column))


def _writer(df: DataFrame, by: str | list[str], one_file_per_key: bool, max_rows_per_file: int | None):
    keys = [by] if isinstance(by, str) else list(by)
    if one_file_per_key:
        # The feature: each key's rows meet in one task and become one file.
        df = df.repartition(*keys)
    else:
        # Shuffle by key, but let adaptive execution split a hot key over
        # several tasks and merge small ones, so neither files nor tasks
        # multiply with the number of input splits.
        df = df.hint("rebalance", *keys)
    w = df.write.partitionBy(*keys)
    if max_rows_per_file:
        w = w.option("maxRecordsPerFile", int(max_rows_per_file))
    return w


def write_partitioned(df: DataFrame, root: str, by: str = "t", one_file_per_key: bool = False,
                      max_rows_per_file: int | None = None) -> None:
    """Replace the dataset at ``root`` with one folder per value of ``by``.

    With ``one_file_per_key`` the rows are shuffled by key first, so every
    partition is written by one task as a single file (or several capped by
    ``max_rows_per_file``). Otherwise rows are rebalanced by key: usually one
    file per key, several for a key too large for one task.
    """
    with even_writing_tasks(df.sparkSession):
        _writer(df, by, one_file_per_key, max_rows_per_file).mode("overwrite").parquet(root)


def replace_partitions(df: DataFrame, root: str, by: str | list[str] = "t", one_file_per_key: bool = True,
                       max_rows_per_file: int | None = None) -> None:
    """Swap in new versions of the partitions present in ``df``; others are untouched.

    Uses dynamic partition overwrite: Spark stages the new files and replaces
    each affected folder whole at commit, so no stale file survives. A
    partition absent from ``df`` keeps its old content.
    """
    with even_writing_tasks(df.sparkSession):
        (
            _writer(df, by, one_file_per_key, max_rows_per_file)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(root)
        )


# So many partitions are named in a scan's filter; more are found by a join, which may list every folder.
NAMED_PARTITIONS = 10_000


def in_partitions(rows: DataFrame, keys: DataFrame, by: str = "t") -> DataFrame:
    """Rows of a scanned lake in the partitions that ``keys`` has in its one column; others are not read."""
    named = keys.distinct().limit(NAMED_PARTITIONS + 1).collect()
    if len(named) > NAMED_PARTITIONS:
        keys = keys.select(F.col(keys.columns[0]).alias("__key")).distinct()
        return rows.join(keys, F.col(by).eqNullSafe(F.col("__key")), "left_semi")
    wanted = F.col(by).isin([k for (k,) in named if k is not None])
    return rows.where(wanted | F.col(by).isNull() if any(k is None for (k,) in named) else wanted)


def compact_partitions(lake: DataFrame, root: str, by: str = "t") -> None:
    """Rewrite each partition of a scanned lake that has several files as one, keeping every row.

    Partitions that are one file already stay as they are.
    """
    files = lake.select(by, F.col("_metadata.file_path").alias("__file")).groupBy(by)
    split = files.agg((F.min("__file") != F.max("__file")).alias("__split")).where("__split").select(by)
    replace_partitions(in_partitions(lake, split, by), root, by, one_file_per_key=True)


def empty_partitions(keys: DataFrame, root: str) -> None:
    """Leave partitions without rows, all in one job, however many there are.

    ``keys`` has one column, named like the partition column. What is left in each
    folder is a file whose name starts with an underscore, which readers pass over.
    """
    by = keys.columns[0]
    marks = keys.distinct().select(F.lit("").alias("value"), by)
    (
        marks.repartition(keys.sparkSession.sparkContext.defaultParallelism, by)
        .write.partitionBy(by)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.output.basename", "_emptied")
        .text(root)
    )


def partition_catalog(lake: DataFrame, by: str = "t") -> DataFrame:
    """One row per key of a scanned lake: canonical t, seconds, n_rows, n_files.

    Folder names that are not keys are ignored. File counts come from the
    scan's hidden ``_metadata`` column, so only keys and paths are shuffled.
    """
    tick = key_tick(by)
    return (
        lake.select(tick.alias("__tick"), F.col("_metadata.file_path").alias("__file"))
        .where(F.col("__tick").isNotNull())
        .groupBy("__tick")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("__file").alias("n_files"))
        .select(
            tick_key("__tick").alias("t"),
            key_seconds(tick_key("__tick")).alias("seconds"),
            "n_rows",
            "n_files",
        )
    )


TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def tsv_field(name: str, dtype: T.DataType) -> Column:
    """One value as text: null as nothing, and in quotes if it is empty or would not read back bare."""
    text = F.col(f"`{name}`").cast("string")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        micros = F.rpad(F.regexp_extract(text, r"\.(\d+)$", 1), 6, "0")
        text = F.concat(F.substring_index(text, ".", 1), F.lit("."), micros)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when(text.rlike(r'^$|[\t\n\r"]|^\s|\s$'), quoted).otherwise(text)


def export_tsv(df: DataFrame, path: str, index_col: str | None = None, single_file: bool = False) -> None:
    """Write tab-separated text with a header; ``index_col`` leads with a blank name.

    Values holding tabs, quotes, line breaks or outer spaces are quoted with doubled
    quotes, and so is empty text, which sets it apart from null. The text reads back
    exactly with :func:`read_tsv`. Every file starts with the header; without rows
    there is one file with the header alone.
    """
    fields = [f for f in df.schema.fields if f.name != index_col]
    names = [f.name for f in fields]
    if index_col is not None:
        fields, names = [df.schema[index_col], *fields], ["", *names]
    header = df.sparkSession.range(1).select(F.lit("\t".join(names)).alias("line"))
    line = F.concat_ws("\t", *[tsv_field(f.name, f.dataType) for f in fields])
    if single_file:
        lines = header.withColumn("place", F.lit(0)).unionByName(df.select(line.alias("line"), F.lit(1).alias("place")))
        # Only the lines meet in one task; coalescing would also read and filter all input there.
        out = lines.repartition(1).sortWithinPartitions("place").select("line")
    else:
        # The lower 33 bits of the id are the row's place in its task, which writes one file.
        opens = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
        lines = df.select(F.when(opens, F.concat(F.lit("\t".join(names) + "\n"), line)).otherwise(line).alias("line"))
        out = header.coalesce(1).unionByName(lines)
    out.write.mode("overwrite").text(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read text written by :func:`export_tsv` with a declared schema.

    An unquoted empty field is null; a quoted empty field is empty text.
    The null marker is a character the export never writes bare, so only
    truly empty fields match it.
    """
    return (spark.read.schema(schema).options(**TSV_OPTIONS).option("multiLine", "true")
            .option("emptyValue", "").option("nullValue", "\u0000").csv(path))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over Parquet at ``path``: a folder that files arrive in, or one file.

    Spark streams folders only, so a single file is streamed as its folder
    filtered to that file's name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")
