"""Tables that live on: crawls in place, appends and compaction, on made-up orders."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lakepress.operators import catalog, crawl, sinks
from lakepress.plans import history_sql, table_upkeep
from tests.compare import assert_same

UTC = dt.timezone.utc


def write_orders(spark, folder, rows):
    """``order_records`` of the given (country, priority, file time) rows."""
    rows = [(f"f{i}.csv", i + 2, at, None, country, None, None, priority, *["1"] * 7)
            for i, (country, priority, at) in enumerate(rows)]
    spark.createDataFrame(
        rows, "source_file string, line_no bigint, file_modified_at timestamp, region string, country string, "
        "product_type string, channel string, priority string, order_date string, order_id string, ship_date string, "
        "units string, unit_price string, unit_cost string, revenue string").write.parquet(f"{folder}/order_records.parquet")
    return str(folder)


def test_second_crawl_updates_the_table_in_place(spark, tmp_path):
    early, late = dt.datetime(2026, 3, 31, 23, tzinfo=UTC), dt.datetime(2026, 4, 1, tzinfo=UTC)
    root = write_orders(spark, tmp_path, [
        ("Peru", "H", early), ("Peru ", "H", early), (None, "H", early), ("A/B", "L", early), ("007", None, early),
        ("Peru", "H", late), ("Peru", None, late), ("Peru", "", late), ("", "L", late), ("7", "L", late)])
    got = {r[0]: tuple(r)[1:] for r in table_upkeep.recrawl_existing_table(spark, root).collect()}
    assert got == {"Peru": (1, "ACTIVE", 3, 2), "Peru ": (1, "DEPRECATED", 0, 0), None: (1, "ACTIVE", 1, 1),
                   "A/B": (1, "DEPRECATED", 0, 0), "007": (1, "DEPRECATED", 0, 0), "7": (2, "ACTIVE", 1, 1)}


def test_crawl_without_news_leaves_no_trace(spark, tmp_path):
    schema, table = "id bigint, country string", "crawled_twice_test"
    location = f"{tmp_path}/t"
    df = spark.createDataFrame([(1, "Peru"), (2, None)], schema)
    sinks.write_partitioned(df, location, ["country"])
    runs = [crawl.crawl_table(spark, table, location, df.schema, "country", f"{tmp_path}/{i}") for i in range(3)]
    assert runs == [1, 1, 1] and crawl.state_changes(spark, table, "country").count() == 2


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_repairs_and_loads_match_sql(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    assert assert_same(table_upkeep.repair_country_partitions(spark, root), root, history_sql.REPAIR_COUNTRY_PARTITIONS_SQL)
    loads = table_upkeep.append_monthly_loads(spark, root)
    assert loads.where("n_files != 1").isEmpty()
    assert assert_same(loads.drop("n_files"), root, history_sql.APPEND_MONTHLY_LOADS_SQL)


def test_merged_partitions(spark, tmp_path):
    schema, table, location = "id bigint, country string", "merged_test", f"{tmp_path}/t"
    rows = [(1, " Peru"), (2, "peru"), (3, "Peru "), (4, "  "), (5, None), (6, "Ü/b"), (7, "ü/B"), (8, "Fiji"), (9, "peru ")]
    df = spark.createDataFrame(rows, schema)
    sinks.write_partitioned(df, location, ["country"])
    crawl.crawl_table(spark, table, location, df.schema, "country", f"{tmp_path}/1")
    names = table_upkeep.merged_spellings(spark.table(table), "country")
    assert table_upkeep.merge_partitions(spark, table, "country", names, f"{tmp_path}/m") == 6
    want = {1: "Peru", 2: "Peru", 3: "Peru", 9: "Peru", 4: None, 5: None, 6: "Ü/b", 7: "Ü/b", 8: "Fiji"}
    assert dict(map(tuple, spark.table(table).select("id", "country").collect())) == want
    assert [f for f in spark.table(table).where("country = 'Fiji'").inputFiles() if "/t/country=Fiji" in f]
    again = table_upkeep.merged_spellings(spark.table(table), "country")
    assert table_upkeep.merge_partitions(spark, table, "country", again, f"{tmp_path}/m2") == 0
    crawl.crawl_table(spark, table, location, df.schema, "country", f"{tmp_path}/2")
    states = {r.country: r.state for r in crawl.partition_states(spark, table, "country").collect()}
    assert states["peru"] == states["  "] == "DEPRECATED" and states["Peru"] == states[None] == "ACTIVE"
