"""What was known, valid or registered when: versions of orders, past months, crawls.

Each query takes ``(spark, root)`` and reads the raw tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakepress.functions.typing import RAW_FIELDS, month_start, typed_columns, utc_date
from lakepress.operators.extract import accepted_members, target_of, write_winners
from lakepress.operators.ordering import month_end_totals, monthly_winners, running_total
from lakepress.plans.archive_jobs import landing
from lakepress.plans.flow import archive_originals, zone_csv_files
from lakepress.plans.sales_quality import VERSION_COLUMNS, sales_view
from lakepress.session import read_table, run_folder, stage
from lakepress.sources.archives import archive_entries
from lakepress.sources.csv_files import CsvTokens

FIELDS = VERSION_COLUMNS[4:]


def order_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each order with the time from and to which it was valid.

    Rows that repeat the contents before them only confirm a version. All steps share
    one shuffle by order.
    """
    rows = sales_view(spark, root, keep=("file_modified_at",)).where("order_id is not null")
    arrival = Window.partitionBy("order_id").orderBy("file_modified_at", "source_file", "line_no")
    contents = F.struct(*FIELDS)
    rows = rows.withColumn("_new", (~contents.eqNullSafe(F.lag(contents).over(arrival))).cast("int"))
    versions = rows.withColumn("version_no", F.sum("_new").over(arrival.rowsBetween(Window.unboundedPreceding, 0)).cast("int")) \
        .groupBy("order_id", "version_no").agg(
            F.min("file_modified_at").alias("valid_from"), F.count("*").alias("n_rows"), F.first(contents).alias("c"))
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("version_no"))
    return versions.select("order_id", "version_no", "valid_from", following.alias("valid_to"), "n_rows", "c.*")


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue of each order month as known at each month's end, and the change since."""
    rows = sales_view(spark, root, keep=("file_modified_at",)).withColumn(
        "month", month_start(utc_date("file_modified_at")))
    last = rows.agg(F.max("month")).first()[0]
    versions = monthly_winners(
        rows.where("order_id is not null").select(
            "order_id", "month", "file_modified_at", "source_file", "line_no", "revenue",
            month_start("order_date").alias("order_month")), "order_id", ["file_modified_at", "source_file", "line_no"])
    known = month_end_totals(
        versions.where("order_month is not null").withColumns(
            {"n_orders": F.lit(1).cast("bigint"), "priced": F.col("revenue").isNotNull().cast("bigint")}),
        ["order_month"], ["n_orders", "priced", "revenue"], last)
    before = F.lag("revenue", 1).over(Window.partitionBy("order_month").orderBy("month"))
    return known.select(
        F.col("month").alias("report_month"), "order_month", "n_orders",
        F.when(F.col("priced") > 0, F.col("revenue")).cast("double").alias("total_revenue"),
        (F.col("revenue") - F.coalesce(before, F.lit(0))).cast("double").alias("change"))


def restore_table_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Country totals of the sales table as it stood at the end of each month.

    The table is rebuilt from the archived originals. Each file version that was in place
    at some month's end is extracted and read once, however many months it lasted.
    """
    run, archives = run_folder(spark, "restore"), landing(spark, root)
    month = month_start(utc_date("modification_time"))
    last = archives.agg(F.max(month)).first()[0]
    originals = archive_originals(archives, f"{run}/store", f"{run}/originals").select(
        "source", F.concat(F.lit(f"{run}/store/"), "archive_key").alias("path"))
    zips = archives.where(F.col("path").endswith(".zip")).select(
        F.col("path").alias("source"), "modification_time")
    uploads = stage(originals.join(zips, "source"), f"{run}/uploads")
    stored = uploads.groupBy("path").agg(F.min("modification_time").alias("modification_time"))
    entries = stage(archive_entries(stored, verify=True), f"{run}/entries")
    members = accepted_members(entries).select("path", "member_index", "member").join(uploads, "path").select(
        target_of("member").alias("target"), month.alias("month"), "modification_time", "source", "member_index",
        "path", "member")
    files = stage(monthly_winners(members, "target", ["modification_time", "source", "member_index"]).withColumn(
        "stored", F.concat_ws("/", F.date_format("month", "yyyy-MM"), "target")), f"{run}/files")
    written = stage(write_winners(stored, files.select(
        "path", "member_index", "member", F.col("stored").alias("target"), F.lit(True).alias("winner")),
        f"{run}/zone"), f"{run}/ledger")
    tokens = CsvTokens(zone_csv_files(written, f"{run}/zone"), run)
    tokens.refuse_clashes()
    sums = tokens.by_name(list(RAW_FIELDS)).select("path", *typed_columns()).groupBy(
        F.col("path").alias("stored"), "country").agg(
            F.count("*").alias("n_rows"), F.count("units").alias("n_units"), F.sum("units").alias("units"),
            F.count("revenue").alias("n_priced"), F.sum("revenue").alias("revenue"))
    measures = ["n_rows", "n_units", "units", "n_priced", "revenue"]
    totals = month_end_totals(sums.join(files.select("stored", "month", "until"), "stored"), ["country"], measures, last)
    return totals.where("n_rows > 0").select(
        "month", "country", "n_rows", F.when(F.col("n_units") > 0, F.col("units")).alias("total_units"),
        F.when(F.col("n_priced") > 0, F.col("revenue")).cast("double").alias("total_revenue"))


def partition_state_history(spark: SparkSession, root: str) -> DataFrame:
    """When crawls last found each registered partition and when one first missed it.

    Crawls are numbered by time. The first one to miss a partition follows either its
    registration or a crawl that found it, so only those are looked up.
    """
    run = run_folder(spark, "states")
    crawls = read_table(spark, root, "crawl_runs").where("status = 'SUCCEEDED' AND found IS NOT NULL")
    seen = crawls.select("crawl_id", "finished_at", F.explode("found").alias("f")).where(
        "f.n_files > 0 AND f.location IS NOT NULL").select("crawl_id", "finished_at", "f.location").distinct()
    spans = seen.groupBy("location").agg(F.min("finished_at").alias("first"), F.max("finished_at").alias("last_active_at"))
    registered = read_table(spark, root, "catalog_partitions").where("location is not null").groupBy("location").agg(
        F.min("registered_at").alias("registered_at")).join(spans, "location", "full_outer").select(
            "location", F.least("registered_at", "first").alias("at"), "last_active_at")

    # Partitions follow the crawls of the same moment, so their number is that of the last crawl not later.
    line = crawls.selectExpr("finished_at AS at", "0 AS kind", "crawl_id", "cast(null AS string) AS location", "1L AS one") \
        .unionByName(registered.selectExpr("at", "1 AS kind", "cast(null AS bigint) AS crawl_id", "location", "0L AS one"))
    line = stage(running_total(line, ["at", "kind", "crawl_id", "location"], "one", "n", f"{run}/line"), f"{run}/numbered")
    numbers = line.where("kind = 0").select("crawl_id", "n", "at")
    starts = line.where("kind = 1").select("location", F.col("n").alias("start"))
    finds = seen.select("crawl_id", "location").join(numbers.select("crawl_id", "n"), "crawl_id") \
        .join(starts, "location").where("n > start").select("location", "n")
    after = finds.unionByName(starts.withColumnRenamed("start", "n")).withColumn("n", F.col("n") + 1)
    missed = after.join(finds, ["location", "n"], "left_anti").groupBy("location").agg(F.min("n").alias("n"))
    missed = missed.join(numbers.select("n", F.col("at").alias("first_deprecated_at")), "n", "left").drop("n")
    return registered.join(missed, "location", "left").select("location", "last_active_at", "first_deprecated_at")


def file_withdrawal_impact(spark: SparkSession, root: str) -> DataFrame:
    """For each sales file, how the current orders would change if it alone were taken back.

    Each order needs only its newest row of every file, and of those the newest two: the
    second takes over where the first one's file goes.
    """
    rows = sales_view(spark, root, keep=("file_modified_at",)).where("order_id is not null")
    per_file = rows.groupBy("order_id", "source_file").agg(
        F.max(F.struct("file_modified_at", "source_file", "line_no", "revenue")).alias("v"))
    newest = Window.partitionBy("order_id").orderBy(F.desc("v"))
    orders = per_file.withColumn("place", F.row_number().over(newest)).where("place <= 2").groupBy("order_id").agg(
        F.max("v").alias("now"), F.min("v").alias("then"), F.count("*").alias("n"))
    reverts = (F.col("n") == 2).cast("bigint")
    revenue = lambda version: F.coalesce(F.col(f"{version}.revenue"), F.lit(0).cast("decimal(18,2)"))
    changes = orders.select(
        "now.source_file", (1 - reverts).alias("removed"), reverts.alias("reverted"),
        (revenue("then") * reverts - revenue("now")).cast("decimal(20,2)").alias("change"))
    files = read_table(spark, root, "order_records").select("source_file").distinct().selectExpr(
        "source_file", "0L AS removed", "0L AS reverted", "cast(0 AS decimal(20,2)) AS change")
    return changes.unionByName(files).groupBy("source_file").agg(
        F.sum("removed").alias("n_removed"), F.sum("reverted").alias("n_reverted"),
        F.sum("change").cast("double").alias("revenue_change"))
