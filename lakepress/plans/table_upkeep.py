"""Upkeep of tables that live on: repeated crawls, monthly appends and merged partitions.

Each job takes ``(spark, root)`` with ``root`` holding ``order_records.parquet``, and
builds its table in a new run folder under a name of its own, so that no run meets
what an earlier one left in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepress.functions.text import partition_value
from lakepress.functions.typing import money_total, month_start, utc_date
from lakepress.operators import catalog, compaction, crawl, sinks
from lakepress.plans.table_jobs import CUTOFF, KEY, records, typed_from
from lakepress.session import run_folder, stage


def own_table(run: str, name: str) -> str:
    """A table name that only the run in folder ``run`` uses."""
    return f"sale_lake.{name}_{run.rsplit('-', 1)[1]}"


def recrawl_existing_table(spark: SparkSession, root: str, cutoff=CUTOFF) -> DataFrame:
    """Two conversions, each followed by a crawl of the same table; its partitions afterwards.

    The first has the files before ``cutoff``, without their priority; the second
    replaces the whole output by the later files. Partitions that only the first one had
    stay in the catalog as deprecated.
    """
    run = run_folder(spark, "recrawl")
    table, location = own_table(run, "recrawled"), f"{run}/partitions"
    src = records(spark, root)
    early = F.col("file_modified_at") < F.lit(cutoff)
    for i, part in enumerate((src.where(early).drop("priority"), src.where(~early))):
        sinks.write_partitioned(part, location, [KEY])
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
        crawl.crawl_table(spark, table, location, sinks.as_table_schema(part.schema, [KEY]), KEY, f"{run}/crawl-{i}")
    counts = spark.table(table).groupBy(F.col(KEY).alias("_key")).agg(
        F.count("*").alias("n"), F.count("priority").alias("p"))
    states = crawl.partition_states(spark, table, KEY)
    none = F.lit(0).cast("bigint")
    return states.join(counts, states[KEY].eqNullSafe(counts["_key"]), "left").select(
        KEY, "first_crawl", "state", F.coalesce("n", none).alias("n_rows"), F.coalesce("p", none).alias("n_priority"))


def merged_spellings(table: DataFrame, key: str) -> DataFrame:
    """(old, new) partition values: spellings that differ by case or outer spaces get one name.

    That is the trimmed spelling most rows have, on a tie the least. Blank values
    become null.
    """
    spellings = table.groupBy(F.col(key).alias("old")).agg(F.count("*").alias("n")).withColumn("trimmed", F.trim("old"))
    norm = F.lower("trimmed").alias("norm")
    names = spellings.where("trimmed != ''").groupBy(norm, "trimmed").agg(F.sum("n").alias("n")).groupBy("norm").agg(
        F.min_by("trimmed", F.struct(-F.col("n"), "trimmed")).alias("new"))
    return spellings.withColumn("norm", F.lower("trimmed")).join(names, "norm", "left").select("old", "new")


def merge_partitions(spark: SparkSession, table: str, key: str, names: DataFrame, folder: str) -> int:
    """Move the rows of each partition ``old`` of ``names`` to partition ``new``; the number moved.

    Only partitions that give or take rows are written anew, under ``folder``. Then the
    catalog points each at its new files, those left without rows at an empty place, so
    none is dropped and the old files stay.
    """
    moved = names.where(~F.col("old").eqNullSafe(F.col("new")))
    taking = moved.select(F.col("new").alias("_new")).distinct()
    affected = stage(names.join(taking, F.col("new").eqNullSafe(F.col("_new")), "left_semi"), f"{folder}/names")
    pairs = [tuple(r) for r in affected.collect()]  # part of the table's own list of partitions
    if not pairs:
        return 0
    rows = spark.table(table)
    rows = rows.join(F.broadcast(affected), rows[key].eqNullSafe(affected["old"])).withColumn(key, F.col("new"))
    sinks.write_partitioned(rows.drop("old", "new"), f"{folder}/partitions", [key])
    kept = {new for _, new in pairs}
    emptied = {old for old, _ in pairs} - kept
    for fragment in catalog.partition_fragments(spark, table):
        if catalog.fragment_value(fragment) in emptied:
            catalog.point_partition(spark, table, fragment, f"{folder}/emptied")
    for fragment in catalog.stored_partitions(spark, f"{folder}/partitions"):
        catalog.point_partition(spark, table, fragment, f"{folder}/partitions/{fragment}")
    spark.catalog.refreshTable(table)
    return sum(old != new for old, new in pairs)


def repair_country_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Sales partitioned by country, with the partitions of one country's spellings merged."""
    run = run_folder(spark, "repair")
    table, src = own_table(run, "repaired"), typed_from(records(spark, root))
    sinks.write_partitioned(src, f"{run}/partitions", [KEY])
    schema = sinks.as_table_schema(src.schema, [KEY])
    crawl.crawl_table(spark, table, f"{run}/partitions", schema, KEY, f"{run}/crawl-1")
    names = stage(merged_spellings(spark.table(table), KEY), f"{run}/spellings")
    merge_partitions(spark, table, KEY, names, f"{run}/merged")
    crawl.crawl_table(spark, table, f"{run}/partitions", schema, KEY, f"{run}/crawl-2")
    taken = names.groupBy("new").agg(F.count("old").alias("n_spellings"))
    totals = spark.table(table).groupBy(KEY).agg(F.count("*").alias("n_rows"), money_total("revenue").alias("total_revenue"))
    return totals.join(taken, totals[KEY].eqNullSafe(taken["new"])).select(KEY, "n_rows", "n_spellings", "total_revenue")


def append_monthly_loads(spark: SparkSession, root: str) -> DataFrame:
    """Each month's files appended to one table; what every load did to the partitions it touched.

    A load is written where its partitions lie at the time, then partitions that got many
    small files are compacted into a new folder and switched over.
    """
    run = run_folder(spark, "loads")
    table, location = own_table(run, "loads"), f"{run}/partitions"
    src = stage(records(spark, root).withColumn("_month", month_start(utc_date("file_modified_at")))
                .withColumn(KEY, partition_value(KEY)), f"{run}/records")
    schema = sinks.as_table_schema(src.drop("_month").schema, [KEY])
    catalog.register_table(spark, table, location, schema, [KEY])
    loads = []
    for (month,) in src.select("_month").distinct().orderBy("_month").collect():
        load = src.where(F.col("_month") == F.lit(month)).drop("_month")
        known = stage(spark.table(table).select(F.col(KEY).alias("_known")).distinct(), f"{run}/known/{month}")
        catalog.append_rows(spark, table, load, [KEY])
        compaction.compact_table(spark, table, KEY, f"{run}/compacted/{month}", ["source_file", "line_no"])
        spark.catalog.refreshTable(table)
        added = load.groupBy(KEY).agg(F.count("*").alias("n_added"))
        now = spark.table(table)
        files = compaction.partition_files(now, KEY).select(F.col(KEY).alias("_f"), "n_files")
        rows = now.groupBy(F.col(KEY).alias("_r")).agg(F.count("*").alias("n_table_rows"))
        loads.append(stage(
            added.join(rows, added[KEY].eqNullSafe(rows["_r"])).join(files, added[KEY].eqNullSafe(files["_f"]))
            .join(known.withColumn("_old", F.lit(True)), added[KEY].eqNullSafe(known["_known"]), "left")
            .select(F.lit(month).alias("month"), KEY, "n_added", "n_table_rows", F.col("_old").isNull().alias("is_new"),
                    "n_files"), f"{run}/report/{month}"))
    if not loads:
        return spark.createDataFrame([], f"month date, {KEY} string, n_added bigint, n_table_rows bigint, is_new boolean, n_files bigint")
    report = loads[0]
    for load in loads[1:]:
        report = report.unionByName(load)
    return report
