"""Batches of the transaction stream, and rows that are materialised between steps."""

import os

from pyspark.sql import functions as F

from ledgerlake.sources.store import materialize
from ledgerlake.streaming.transactions import _listed_by_few_tasks, run_dedup


def test_many_small_files_make_one_batch(spark, tmp_path):
    rows = spark.range(120).select(F.concat(F.lit("TXN_"), "id").alias("src_file"), F.lit(2).cast("bigint").alias("src_line"))
    rows.unionByName(rows.limit(5)).write.partitionBy("src_file").parquet(f"{tmp_path}/incoming")
    listing = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    for _ in range(2):  # the second run finds nothing new
        run_dedup(spark, f"{tmp_path}/incoming", rows.schema, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert [f for f in os.listdir(tmp_path / "checkpoint" / "commits") if f.isdigit()] == ["0"]
    assert spark.read.parquet(f"{tmp_path}/out").count() == 120
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == listing


def test_listing_many_folders_takes_few_tasks(spark, tmp_path):
    spark.range(120).withColumn("src_file", F.col("id")).repartition(1).write.partitionBy("src_file").parquet(f"{tmp_path}/incoming")
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        with _listed_by_few_tasks(spark):
            spark.read.schema("id long, src_file long").parquet(f"{tmp_path}/incoming").inputFiles()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages
    assert max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism


def test_later_steps_read_only_their_columns_of_materialised_rows(spark):
    rows = materialize(spark.range(10).select("id", F.lit("wide").alias("text")))
    plan = rows.select("id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint>" in plan
    assert sorted(r.id for r in rows.collect()) == list(range(10))
