"""Jobs over all sales records move each row no more often than they must."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from lakepress.functions.typing import RAW_FIELDS, typed_columns
from lakepress.operators import sinks
from lakepress.operators.merge import merge_into_partitioned
from lakepress.plans import sales_quality, table_jobs

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up records: a large country, a small one, blanks, and copies of every fifth row."""
    rows = [(f"f{i % 7}.csv", i, DAY, *[None if name == "region" else str(i % 90) for name in RAW_FIELDS]) for i in range(900)]
    rows += rows[::5]
    folder = str(tmp_path_factory.mktemp("records"))
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, file_modified_at timestamp, "
                               + ", ".join(f"{name} string" for name in RAW_FIELDS))
    i = F.col("line_no")
    df.withColumn("country", F.when(i < 700, "Chad").when(i < 705, "Fiji").when(i < 800, "")) \
        .write.parquet(f"{folder}/order_records.parquet")
    return folder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_conflicts_move_rows_once(spark, root):
    assert plan(sales_quality.conflicting_order_ids(spark, root)).count("Exchange") == 1


def test_versions_are_sorted_only_after_rows_have_moved(spark, root):
    moved = plan(sales_quality.latest_order_versions(spark, root)).split("Exchange")
    assert len(moved) == 2 and "Aggregate" in moved[0] and "Sort" not in moved[1]


def test_sample_sorts_only_rows_near_the_limit(spark, root):
    sample = sales_quality.sample_orders_per_country(spark, root, k=20)
    assert "_limit" in plan(sample)
    raw = spark.read.parquet(f"{root}/order_records.parquet").select(
        F.when(F.col("country") != "", F.col("country")), F.xxhash64(F.lit(42), "source_file", "line_no"),
        "source_file", "line_no").distinct().collect()
    want = {r[2:] for c in {r[0] for r in raw} for r in sorted((r[1:] for r in raw if r[0] == c))[:20] for r in [(c, *r)]}
    assert sorted(map(tuple, sample.select("source_file", "line_no").collect())) == sorted(want)


def test_reload_moves_the_input_once(spark, root, monkeypatch):
    kept, write = [], sinks.write_partitioned

    def watching(df, *args, **options):
        kept.append(df.storageLevel.useDisk)
        write(df, *args, **options)

    monkeypatch.setattr(sinks, "write_partitioned", watching)
    sizes = table_jobs.full_reload(spark, root).orderBy("mode", "run").collect()
    assert [r.n_rows for r in sizes] == [1080, 2160, 1080, 1080]
    assert kept == [True] * 4


def test_merge_stores_no_copy_of_the_batch(spark, root, tmp_path):
    rows = spark.read.parquet(f"{root}/order_records.parquet").select(
        "source_file", "line_no", *typed_columns(), "file_modified_at")
    sinks.write_partitioned(sales_quality.latest_versions(rows.where("line_no < 450")), f"{tmp_path}/t", ["country"])
    merged = merge_into_partitioned(spark, f"{tmp_path}/t", sales_quality.latest_versions(rows.where("line_no >= 450")),
                                    "order_id", "country", f"{tmp_path}/work")
    assert merged.count() == 90
    assert {p.rsplit("/", 1)[1] for p in glob.glob(f"{tmp_path}/work/*/*")} == {"changes", "touched", "contents"}
