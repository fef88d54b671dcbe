"""Sinks, catalog jobs, compaction, merges and extracts, checked on what they wrote."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest

from lakepress.plans import table_jobs as TJ
from lakepress.plans import table_sql as TS
from tests.compare import assert_same, duck

CASES = [
    (TJ.write_parquet, TS.WRITE_PARQUET_SQL),
    (TJ.write_partitioned, TS.WRITE_PARTITIONED_SQL),
    (TJ.convert_fan_out, TS.CONVERT_FAN_OUT_SQL),
    (TJ.full_reload, TS.FULL_RELOAD_SQL),
    (TJ.sync_partitions, TS.SYNC_PARTITIONS_SQL),
    (TJ.query_partition, TS.QUERY_PARTITION_SQL),
    (TJ.crawl_partitioned_output, TS.CRAWL_PARTITIONED_OUTPUT_SQL),
    (TJ.merge_order_corrections, TS.MERGE_ORDER_CORRECTIONS_SQL),
    (TJ.export_country_extracts, TS.EXPORT_COUNTRY_EXTRACTS_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, table_set, job, sql):
    root = os.path.join(data_dir, table_set)
    assert assert_same(job(spark, root), root, sql) > 0


def test_register_table_columns(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    cols = [tuple(r) for r in TJ.register_table(spark, root).collect()]
    names = [c[1] for c in cols]
    assert names == ["source_file", "line_no", "file_modified_at", "region", "product_type",
                     "channel", "priority", "order_date", "order_id", "ship_date", "units",
                     "unit_price", "unit_cost", "revenue", "country"]
    assert [c[0] for c in cols] == list(range(1, 16))
    types = {c[1]: c[2] for c in cols}
    assert types["line_no"] == "bigint" and types["file_modified_at"] == "timestamp"
    assert all(types[n] == "string" for n in names if n not in ("line_no", "file_modified_at"))
    assert [c[3] for c in cols] == [False] * 14 + [True]
    _, [(n,)] = duck(root, "SELECT COUNT(*) FROM order_records")
    assert spark.table(TJ.TABLE).count() == n


def test_query_partition_reads_one_partition(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = TJ.query_partition(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan and "Germany" in plan


def test_merge_is_idempotent(spark, data_dir, tmp_path):
    from lakepress.operators.merge import merge_into_partitioned
    from lakepress.plans.sales_quality import latest_versions

    root = os.path.join(data_dir, "odd")
    typed = TJ.typed_from(TJ.records(spark, root), keep=("file_modified_at",))
    batch = latest_versions(typed)
    target = str(tmp_path / "orders")
    batch.write.partitionBy("country").parquet(target)
    before = sorted(map(tuple, spark.read.parquet(target).collect()))
    merged = merge_into_partitioned(spark, target, batch, "order_id", "country",
                                    str(tmp_path / "work"))
    assert len(before) == merged.count()


def order(order_id, country, line_no, units=1):
    return (order_id, country, units, dt.datetime(2024, 1, line_no), "f.csv", line_no)


def files_of(target, country):
    return {f for f in os.listdir(os.path.join(target, f"country={country}")) if f.endswith(".parquet")}


def test_merge_that_empties_a_partition_leaves_the_others_alone(spark, tmp_path):
    from lakepress.operators.merge import merge_into_partitioned

    schema = "order_id string, country string, units int, file_modified_at timestamp, source_file string, line_no int"
    target = str(tmp_path / "orders")
    rows = [order("1", "A/B c", 1), order("2", "Peru", 1), order("3", "Chad", 1), order("4", None, 1)]
    spark.createDataFrame(rows, schema).write.partitionBy("country").parquet(target)
    untouched = files_of(target, "Chad")
    # Order 1 moves to Peru, 4 gets a newer version, 5 is new.
    batch = spark.createDataFrame(
        [order("1", "Peru", 2), order("4", "", 2, 7), order("5", None, 1)], schema)
    expected = [("1", "Peru", 1), ("2", "Peru", 1), ("3", "Chad", 1), ("4", None, 7), ("5", None, 1)]

    def merged(work):
        got = merge_into_partitioned(spark, target, batch, "order_id", "country", str(tmp_path / work))
        return sorted((r.order_id, r.country, r.units) for r in got.collect())

    assert merged("a") == expected
    assert files_of(target, "Chad") == untouched
    assert merged("b") == expected


def test_merge_cut_short_is_finished_from_its_stored_contents(spark, tmp_path, monkeypatch):
    from lakepress.operators import merge

    schema = "order_id string, country string, units int, file_modified_at timestamp, source_file string, line_no int"
    target, work = str(tmp_path / "orders"), str(tmp_path / "work")
    spark.createDataFrame([order("1", "Peru", 1), order("2", "Peru", 1), order("3", "Chad", 1)], schema) \
        .write.partitionBy("country").parquet(target)
    batch = spark.createDataFrame([order("1", "Chad", 2)], schema)

    def crash(spark, rows, attempt, target_path, partition):
        # The partition is gone and its new contents have not arrived.
        shutil.rmtree(os.path.join(target_path, "country=Peru"))
        raise OSError("lost")

    with monkeypatch.context() as m:
        m.setattr(merge, "_swap_in", crash)
        with pytest.raises(OSError):
            merge.merge_into_partitioned(spark, target, batch, "order_id", "country", work)
    got = merge.merge_into_partitioned(spark, target, batch, "order_id", "country", work)
    assert sorted((r.order_id, r.country) for r in got.collect()) == [("1", "Chad"), ("2", "Peru"), ("3", "Chad")]


def test_swap_cut_short_between_two_partitions_goes_on_where_it_stopped(spark, tmp_path):
    from lakepress.operators import merge

    schema = "order_id string, country string, units int, file_modified_at timestamp, source_file string, line_no int"
    target, work = str(tmp_path / "orders"), str(tmp_path / "work")
    spark.createDataFrame([order("1", "Peru", 1), order("2", "Fiji", 1)], schema).write.partitionBy("country").parquet(target)

    def merged(rows, folder):
        got = merge.merge_into_partitioned(spark, target, spark.createDataFrame(rows, schema), "order_id", "country", folder)
        return sorted((r.order_id, r.country, r.units) for r in got.collect())

    first, second = [order("1", "Peru", 2, 5), order("2", "Fiji", 2, 5)], [order("1", "Peru", 3, 9)]
    done = [("1", "Peru", 5), ("2", "Fiji", 5)]
    assert merged(first, work) == done
    # As if the merge had stopped with the old rows of one country gone and the new ones not yet moved.
    contents, = glob.glob(f"{work}/*/contents")
    shutil.move(f"{target}/country=Peru", f"{contents}/country=Peru")
    assert merged(first, work) == done
    assert merged(second, f"{work}-2") == [("1", "Peru", 9), ("2", "Fiji", 5)]
    assert merged(first, work) == [("1", "Peru", 9), ("2", "Fiji", 5)]  # a late replay takes nothing back
