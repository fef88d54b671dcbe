"""Sales-table jobs: the two Parquet sinks, reloads, catalog registration and
partition sync, one-partition queries, order merges and CSV extracts.

Each job takes ``(spark, root)`` with ``root`` holding ``order_records.parquet``
and writes into a new run folder under the session's shared checkpoint root.
Results are read back from what was written, never from the input plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepress.functions.text import partition_value
from lakepress.functions.typing import money_total, typed_columns
from lakepress.operators import catalog, crawl, sinks
from lakepress.operators.merge import merge_into_partitioned
from lakepress.plans.sales_quality import VERSION_COLUMNS, latest_versions
from lakepress.session import read_table, run_folder, stage

TABLE = "sale_lake.partitions"
KEY = "country"
SHARE_ROWS = 5_000_000  # a reload deals each country to one more task per so many rows of input, up to 16
CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_records")


def typed_from(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select("source_file", "line_no", *typed_columns(), *keep)


def write_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Every row and column as unpartitioned Parquet, read back."""
    path = f"{run_folder(spark, 'flat')}/parquet"
    src = records(spark, root)
    sinks.write_flat(src, path)
    return spark.read.schema(src.schema).parquet(path)


def partitioned_copy(spark: SparkSession, df: DataFrame, path: str,
                     mode: str = "overwrite") -> DataFrame:
    """Write ``df`` split by country and read it back in the input's column order."""
    sinks.write_partitioned(df, path, [KEY], mode)
    return sinks.read_partitioned(spark, path, sinks.as_table_schema(df.schema, [KEY]),
                                  df.columns)


def write_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The sales records written by country and read back with partition values intact."""
    path = f"{run_folder(spark, 'partitioned')}/partitions"
    return partitioned_copy(spark, records(spark, root), path)


def convert_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """One read of the records feeds both sinks, flat first; both are summarised.

    The partitioned sink is written from the stored flat output, so the source
    is read once and the second write does not depend on cached executor memory.
    """
    run = run_folder(spark, "fan_out")
    src = records(spark, root)
    sinks.write_flat(src, f"{run}/parquet")
    flat = spark.read.schema(src.schema).parquet(f"{run}/parquet")
    part = partitioned_copy(spark, flat, f"{run}/partitions")

    def summary(name: str, df: DataFrame) -> DataFrame:
        typed = typed_from(df)
        return typed.agg(F.count(F.lit(1)).alias("n_rows"),
                         money_total("revenue").alias("total_revenue")) \
            .select(F.lit(name).alias("sink"), "n_rows", "total_revenue")

    return summary("flat", spark.read.schema(src.schema).parquet(f"{run}/parquet")) \
        .unionByName(summary("partitioned", part))


def full_reload(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole input twice per mode; table size after each run.

    Each size is stored right after its run, before the next run replaces or
    extends the files it was counted from. The rows of a country are brought into a few
    tasks once, and every run writes all rows from there.
    """
    run = run_folder(spark, "reload")
    src = records(spark, root)
    share = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(min(16, 1 + src.count() // SHARE_ROWS)))
    src = src.repartition(KEY, share).persist(StorageLevel.DISK_ONLY)
    parts = []
    for mode in ("overwrite", "append"):
        path = f"{run}/{mode}"
        for attempt in (1, 2):
            sinks.write_partitioned(src, path, [KEY], mode=mode, clustered=True)
            n = spark.read.schema(sinks.as_table_schema(src.schema, [KEY])).parquet(path) \
                .select(F.lit(mode).alias("mode"), F.lit(attempt).alias("run")) \
                .groupBy("mode", "run").count()
            parts.append(stage(n.select("mode", F.col("run").cast("int"),
                                        F.col("count").alias("n_rows")),
                               f"{run}/sizes/{mode}-{attempt}"))
    src.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_sales_table(spark: SparkSession, df: DataFrame, location: str,
                         table: str = TABLE) -> None:
    sinks.write_partitioned(df, location, [KEY])
    catalog.register_table(spark, table, location, sinks.as_table_schema(df.schema, [KEY]),
                           [KEY], replace=True)


def register_table(spark: SparkSession, root: str, table: str = TABLE) -> DataFrame:
    """Partitioned sales output registered as a catalog table; its column list."""
    location = f"{run_folder(spark, 'register')}/partitions"
    register_sales_table(spark, records(spark, root), location, table)
    return catalog.table_columns(spark, table)


def sync_partitions(spark: SparkSession, root: str, table: str = "sale_lake.synced",
                    cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Register the early load, append late rows, then add their new partitions."""
    run = run_folder(spark, "sync")
    location = f"{run}/partitions"
    src = records(spark, root)
    early = src.where(F.col("file_modified_at") < F.lit(cutoff))
    late = src.where(~(F.col("file_modified_at") < F.lit(cutoff)))
    register_sales_table(spark, early, location, table)
    before = stage(spark.table(table).select(KEY).distinct().withColumn("known", F.lit(True)),
                   f"{run}/known_partitions")
    sinks.write_partitioned(late, location, [KEY], mode="append")
    catalog.sync_partitions(spark, table)
    counts = spark.table(table).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    j = counts.join(before, counts[KEY].eqNullSafe(before[KEY]), "left")
    return j.select(counts[KEY], "n_rows", F.col("known").isNull().alias("new"))


def query_partition(spark: SparkSession, root: str, country: str = "Germany") -> DataFrame:
    """Distinct orders and revenue per product type of one country, from its partition only."""
    path = f"{run_folder(spark, 'one_partition')}/partitions"
    src = records(spark, root)
    table = partitioned_copy(spark, src, path)
    one = typed_from(table.where(F.col(KEY) == country))
    return one.groupBy("product_type").agg(
        F.count_distinct("order_id").alias("n_orders"),
        money_total("revenue").alias("total_revenue"))


def crawl_partitioned_output(spark: SparkSession, root: str,
                             table: str = TABLE) -> DataFrame:
    """Catalog crawl after conversion: register new partitions, deprecate vanished ones.

    Each partition's state is kept with the table (see ``operators.crawl``), so later
    crawls know it; nothing is removed.
    """
    run = run_folder(spark, "crawl")
    src = records(spark, root)
    location = f"{run}/partitions"
    sinks.write_partitioned(src, location, [KEY])
    schema = sinks.as_table_schema(src.schema, [KEY])
    if spark.catalog.tableExists(table) and \
            catalog.same_location(catalog.table_location(spark, table), location):
        catalog.evolve_table(spark, table, schema)
    else:
        catalog.register_table(spark, table, location, schema, [KEY], replace=True)
    catalog.sync_partitions(spark, table)
    observed = sinks.read_partitioned(spark, location, schema) \
        .groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    db, name = table.split(".")
    registered = read_table(spark, root, "catalog_partitions").where(
        (F.col("database_name") == db) & (F.col("table_name") == name))
    reg = registered.select(F.col(KEY).alias("reg_country")).distinct() \
        .withColumn("registered", F.lit(True))
    j = observed.join(reg, observed[KEY].eqNullSafe(reg["reg_country"]), "full_outer")
    status = j.select(F.coalesce(observed[KEY], F.col("reg_country")).alias(KEY), "n_rows",
                      F.when(F.col("n_rows").isNotNull(), "ACTIVE").otherwise("DEPRECATED")
                      .alias("state"))
    status = stage(status, f"{run}/partition_states")
    crawl.record_states(spark, table, KEY, status.select(KEY, "state"), f"{run}/crawl")
    return status


def merge_order_corrections(spark: SparkSession, root: str,
                            cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Merge the later batch of sales files into the current-order table.

    The target (latest version per order before ``cutoff``) is stored
    partitioned by country. The batch's winners replace older target rows and
    new orders are inserted; only partitions the batch touches are rewritten.
    Running the same merge again changes nothing.
    """
    run = run_folder(spark, "merge")
    src = records(spark, root)
    typed = typed_from(src, keep=("file_modified_at",))
    target_path = f"{run}/orders"
    early = latest_versions(typed.where(F.col("file_modified_at") < F.lit(cutoff)))
    sinks.write_partitioned(early, target_path, [KEY])
    batch = latest_versions(typed.where(~(F.col("file_modified_at") < F.lit(cutoff))))
    merged = merge_into_partitioned(spark, target_path, batch, key="order_id",
                                    partition=KEY, work=f"{run}/staging")
    return merged.select(*VERSION_COLUMNS)


def export_country_extracts(spark: SparkSession, root: str) -> DataFrame:
    """One headed CSV extract per country value; record counts and revenue read back."""
    path = f"{run_folder(spark, 'extracts')}/csv"
    typed = typed_from(records(spark, root))
    name = F.coalesce(partition_value(KEY), F.lit("__null__"))
    (typed.withColumn("extract", name).hint("rebalance", "extract").write
        .option("header", True).option("quoteAll", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .partitionBy("extract").mode("overwrite").csv(path))
    schema = typed.schema.add("extract", "string")
    back = spark.read.schema(schema).option("header", True).option("escape", '"') \
        .option("multiLine", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    return back.groupBy("extract").agg(F.count(F.lit(1)).alias("n_records"),
                                       money_total("revenue").alias("total_revenue")) \
        .select(F.when(F.col("extract") != "__null__", F.col("extract")).alias(KEY),
                "n_records", "total_revenue")

