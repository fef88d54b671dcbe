"""Session helpers: run folders, size-checked broadcasts and spreading file rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakepress.session import join_small, run_folder, shared_root, spread, stage


def test_run_folders_are_new_and_under_the_checkpoint_root(spark):
    root = shared_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_join_small_broadcasts_only_below_the_bound(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(0, 1000, 10).withColumnRenamed("id", "k")
    assert join_small(big, small, "k").count() == 100
    plan = join_small(big, small, "k")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
    over = join_small(big, small, "k", max_rows=5)
    assert over.count() == 100


def test_spread_keeps_rows_and_widens_few_partitions(spark, tmp_path):
    rows = spark.range(50).select(F.concat(F.lit("p"), F.col("id").cast("string")).alias("path"))
    stored = stage(rows.coalesce(1), str(tmp_path / "one"))
    spread_rows = spread(stored)
    assert spread_rows.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert sorted(r.path for r in spread_rows.collect()) == sorted(r.path for r in rows.collect())
