"""What a lake costs with many partitions. All rows are made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from chronolake.plans import publish
from chronolake.sources import lake

SCHEMA = "id bigint, t string"


def work_since(spark, before):
    """Number of jobs run since ``before``, and of tasks in the largest of their stages."""
    tracker = spark.sparkContext.statusTracker()
    jobs = set(tracker.getJobIdsForGroup()) - before
    stages = [tracker.getStageInfo(s) for j in jobs for s in tracker.getJobInfo(j).stageIds]
    return len(jobs), max(s.numTasks for s in stages if s)


def test_opening_and_emptying_take_few_jobs_and_tasks(spark, tmp_path):
    root, n = str(tmp_path / "lake"), 300
    rows = spark.range(n).select("id", F.format_string("%03d.0", "id").alias("t"))
    lake.write_partitioned(rows, root)
    schema = spark.createDataFrame([], SCHEMA).schema
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    usual, tracker = spark.conf.get(setting), spark.sparkContext.statusTracker()

    before = set(tracker.getJobIdsForGroup())
    stored = lake.scan_lake(spark, root, schema)
    assert work_since(spark, before)[1] <= max(64, 4 * spark.sparkContext.defaultParallelism)
    assert spark.conf.get(setting) == usual and stored.count() == n

    before = set(tracker.getJobIdsForGroup())
    lake.empty_partitions(rows.where("id >= 100").select("t"), root)
    assert work_since(spark, before)[0] <= 5
    assert sorted(r["id"] for r in lake.scan_lake(spark, root, schema).collect()) == list(range(100))
    assert lake.partition_catalog(lake.scan_lake(spark, root, schema)).count() == 100

    # An emptied partition takes rows again.
    lake.replace_partitions(rows.where("id = 200"), root)
    assert lake.scan_partition(spark, root, "200.0", schema).count() == 1


def test_one_text_file_is_still_read_by_many_tasks(spark, tmp_path):
    before = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
    lake.export_tsv(spark.range(0, 1000, 1, 12).where("id % 100 = 0"), str(tmp_path / "text"), single_file=True)
    assert work_since(spark, before)[1] >= 12
    assert len(list((tmp_path / "text").glob("part-*"))) == 1
    assert spark.read.text(str(tmp_path / "text")).count() == 11


def test_compaction_leaves_single_files_alone(spark, tmp_path):
    root = str(tmp_path / "lake")
    rows = spark.range(40).select("id", F.format_string("%03d.0", F.col("id") % 4).alias("t"))
    lake.write_partitioned(rows, root, one_file_per_key=True)
    rows.where("t = '001.0'").withColumn("id", F.col("id") + 100).write.partitionBy("t").mode("append").parquet(root)
    files = lambda: {f.parent.name: {g.name for g in f.parent.glob("part-*")} for f in (tmp_path / "lake").glob("t=*/part-*")}
    before = files()
    stored = lake.scan_lake(spark, root, rows.schema)
    lake.compact_partitions(stored, root)
    after = files()
    assert len(before["t=001.0"]) > 1 and {len(names) for names in after.values()} == {1}
    assert [k for k in before if before[k] != after[k]] == ["t=001.0"]
    found = lake.scan_lake(spark, root, rows.schema)
    assert sorted(r["id"] for r in found.collect()) == sorted([*range(40), *range(101, 141, 4)])


def test_writing_takes_several_tasks_a_core(spark, tmp_path):
    # 1 MB of rows in 300 folders, from two tasks.
    rows = spark.range(0, 30_000, 1, 2).select(F.md5(F.col("id").cast("string")).alias("text"), F.format_string("%03d.0", F.col("id") % 300).alias("t"))
    settings = {"spark.sql.shuffle.partitions": "100", "spark.sql.adaptive.coalescePartitions.minPartitionNum": None}
    usual = {name: spark.conf.get(name, None) for name in settings}
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        for write in (lake.write_partitioned, lake.replace_partitions):
            before = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
            write(rows, str(tmp_path / write.__name__))
            assert work_since(spark, before)[1] >= 8
            assert len(list((tmp_path / write.__name__).glob("t=*/part-*"))) == 300
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual["spark.sql.shuffle.partitions"])
    assert {name: spark.conf.get(name, None) for name in settings} == usual


def test_one_partition_is_found_without_opening_the_others(spark, tmp_path):
    root = str(tmp_path / "lake")
    keys = [f"{i:03d}.5" for i in range(100)] + ["52.5", "7", "007.0", "17.0", "1052.5", "other"]
    rows = spark.createDataFrame(list(enumerate(keys)), SCHEMA)
    lake.write_partitioned(rows, root)
    for key, want in {"052.5": [52, 100], "52.5": [52, 100], "7": [101, 102], "7.0": [101, 102], "1052.5": [104]}.items():
        before = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
        found = lake.scan_partition(spark, root, key, rows.schema)
        assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) == before  # no job lists folders
        assert sorted(r["id"] for r in found.collect()) == want
    assert lake.scan_partition(spark, root, "300.1", rows.schema).collect() == []


def test_stored_columns_and_key_texts_are_kept(spark, tmp_path):
    root = str(tmp_path / "lake")
    lake.write_partitioned(spark.createDataFrame([(1, "052.5"), (2, "52.5")], SCHEMA), root)
    stored = lake.scan_stored(spark, root)
    assert dict(stored.dtypes) == {"id": "bigint", "t": "string"}
    assert sorted((r["id"], r["t"]) for r in stored.collect()) == [(1, "052.5"), (2, "52.5")]


def test_replicating_routes_opens_each_lake_once(spark, tmp_path, monkeypatch):
    opened, scan = [], lake.scan_lake
    monkeypatch.setattr(lake, "scan_lake", lambda spark, root, *more: opened.append(root) or scan(spark, root, *more))
    airline = F.struct(*[F.lit(n).alias(n) for n in ("alias", "callsign", "country", "iata", "icao", "name")])
    airport = F.struct(F.lit("Field").alias("name"))
    made = spark.range(50).select(F.col("id").alias("route_id"), airline.alias("airline"), airport.alias("src_airport"), airport.alias("dst_airport"))
    publish.replicate_routes(spark, made, str(tmp_path))
    replica = publish.read_replica(spark, f"{tmp_path}/replica", publish.ROUTE_REPLICA_SCHEMA)
    assert opened == [f"{tmp_path}/lake", f"{tmp_path}/replica"]
    assert sorted(r["route_id"] for r in replica.collect()) == list(range(50))
