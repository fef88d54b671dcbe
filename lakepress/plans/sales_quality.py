"""Data-quality, duplicate and version queries over the raw sales records.

Counts are two-level aggregations: rows first collapse on their content or key with a
map-side partial aggregate, then a much smaller second aggregate works on the distinct
values. Queries that need whole rows per order id first bring the rows of an id together:
most ids occur once, so there is nothing to combine before, and tasks then sort
shares of bounded size instead of whole scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakepress.functions.text import partition_value
from lakepress.functions.typing import (
    RAW_FIELDS, TEXT_FIELDS, typed_date, typed_id, typed_money, typed_units,
)
from lakepress.plans.sales_reports import sales_view
from lakepress.session import join_small, read_table, run_folder, stage

# Row-hash encoding of a record: fields joined by the unit separator, null as NUL.
FIELD_SEPARATOR = "\u001f"
NULL_MARK = "\u0000"

SALES_COLUMNS = (
    "source_file", "line_no", "file_modified_at", "region", "country", "product_type",
    "channel", "priority", "order_date", "order_id", "ship_date", "units", "unit_price",
    "unit_cost", "revenue",
)
VERSION_COLUMNS = (
    "order_id", "source_file", "line_no", "file_modified_at", "region", "country",
    "product_type", "channel", "priority", "order_date", "ship_date", "units", "unit_price",
    "unit_cost", "revenue",
)


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_records")


def row_hash(fields=RAW_FIELDS) -> Column:
    """Lower-case hex SHA-256 of the raw fields (UTF-8, NUL for null)."""
    parts = [F.coalesce(F.col(f), F.lit(NULL_MARK)) for f in fields]
    return F.sha2(F.concat_ws(FIELD_SEPARATOR, *parts), 256)


def _typed_value(column_name: Column, value: Column) -> Column:
    """The typed-view value of a raw ``value`` of column ``column_name``."""
    typed = F.when(column_name == "order_id", typed_id(value).cast("string"))
    for name in ("order_date", "ship_date"):
        typed = typed.when(column_name == name, typed_date(value).cast("string"))
    typed = typed.when(column_name == "units", typed_units(value).cast("string"))
    for name in ("unit_price", "unit_cost", "revenue"):
        typed = typed.when(column_name == name, typed_money(value).cast("string"))
    return typed.otherwise(value)


def data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column: nulls, blanks, values that fail typing, distinct values, length."""
    raw = records(spark, root).select(*RAW_FIELDS)
    long = raw.unpivot([], list(RAW_FIELDS), "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    blank = F.trim(value) == ""
    typed_text = F.col("column_name").isin(*TEXT_FIELDS)
    invalid = value.isNotNull() & ~blank & ~typed_text \
        & _typed_value(F.col("column_name"), value).isNull()

    def count_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        count_where(value.isNull()).alias("n_null"),
        count_where(blank).alias("n_empty"),
        count_where(invalid).alias("n_invalid"),
        F.count(value).alias("n_distinct"),
        F.max(F.length(value)).cast("int").alias("max_length"))


def duplicate_record_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of two or more rows whose twelve raw fields are identical."""
    raw = records(spark, root)
    groups = raw.groupBy(*RAW_FIELDS).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("source_file").alias("n_files"),
        F.min("file_modified_at").alias("first_file_modified_at"),
        F.max("file_modified_at").alias("last_file_modified_at"))
    return groups.where(F.col("n_copies") >= 2).select(
        row_hash().alias("row_hash"), "order_id", "n_copies", "n_files",
        "first_file_modified_at", "last_file_modified_at")


def conflicting_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids that occur with more than one distinct content, and what differs.

    Versions are the distinct raw contents per typed order id; a field differs
    when its versions hold two values, or a value and a null.
    """
    raw = records(spark, root).withColumn("oid", typed_id("order_id")) \
        .where(F.col("oid").isNotNull())
    versions = raw.select("oid", *RAW_FIELDS).repartition("oid").groupBy("oid", *RAW_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    aggs = [F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")]
    for f in RAW_FIELDS:
        differs = (F.min(f) != F.max(f)) | ((F.count(f) > 0) & (F.count(f) < F.count(F.lit(1))))
        aggs.append(F.coalesce(differs, F.lit(False)).alias(f"d_{f}"))
    per_id = versions.groupBy("oid").agg(*aggs).where(F.col("n_versions") >= 2)
    differing = F.array_sort(F.array_compact(F.array(
        *(F.when(F.col(f"d_{f}"), F.lit(f)) for f in RAW_FIELDS))))
    return per_id.select(F.col("oid").alias("order_id"), "n_rows", "n_versions",
                         differing.alias("differing"))


def latest_versions(sales: DataFrame) -> DataFrame:
    """One row per order id: the version with the greatest (file time, file, line).

    The rows of an id are brought together once; the versions are then compared where
    they lie, in shares that a task can sort in memory.
    """
    rest = [c for c in VERSION_COLUMNS if c not in ("order_id", "file_modified_at",
                                                    "source_file", "line_no")]
    best = sales.where(F.col("order_id").isNotNull()).repartition("order_id").groupBy("order_id").agg(
        F.max(F.struct("file_modified_at", "source_file", "line_no", *rest)).alias("v"))
    return best.select("order_id", *(F.col(f"v.{c}").alias(c) for c in VERSION_COLUMNS[1:]))


def latest_order_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current row per order id: the version from the latest file."""
    return latest_versions(sales_view(spark, root, keep=("file_modified_at",)))


def country_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw country spellings that differ only by case or surrounding spaces."""
    raw = records(spark, root).where(
        F.col("country").isNotNull() & (F.trim("country") != ""))
    g = raw.groupBy(F.lower(F.trim("country")).alias("norm"), "country") \
        .agg(F.count(F.lit(1)).alias("n_rows"))
    g = g.withColumn("n_variants", F.count(F.lit(1)).over(Window.partitionBy("norm")))
    return g.where(F.col("n_variants") >= 2)


def partition_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows per country partition, ranked, with the cumulative share."""
    raw = records(spark, root)
    p = raw.groupBy(partition_value().alias("country")).agg(F.count(F.lit(1)).alias("n_rows"))
    order = Window.orderBy(F.col("n_rows").desc(), F.col("country").asc_nulls_last())
    total = F.sum("n_rows").over(Window.partitionBy())
    cum = F.sum("n_rows").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return p.select("country", "n_rows", (F.col("n_rows") / total).cast("double").alias("share"),
                    F.row_number().over(order).cast("int").alias("rank_desc"),
                    (cum / total).cast("double").alias("cum_share"))


def approx_distinct_orders_by_country(spark: SparkSession, root: str,
                                      rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct order ids per country."""
    sales = sales_view(spark, root)
    return sales.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("order_id", rsd).alias("approx_orders"))


def approx_revenue_quantiles_by_product(spark: SparkSession, root: str,
                                        accuracy: int = 10000) -> DataFrame:
    """Quartiles and 99th percentile of line revenue per product type (rank error 1/accuracy)."""
    sales = sales_view(spark, root).where(F.col("revenue").isNotNull())
    q = sales.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("revenue", [0.25, 0.5, 0.75, 0.99], accuracy).alias("q"))
    return q.select("product_type", "n_rows",
                    *(F.col("q")[i].cast("double").alias(name)
                      for i, name in enumerate(("p25", "p50", "p75", "p99"))))


def approx_country_revenue_from_sample(spark: SparkSession, root: str,
                                       fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """Revenue per region estimated from a Bernoulli row sample of ``fraction``."""
    sales = sales_view(spark, root).withColumn("picked", F.rand(seed) < fraction)
    g = sales.groupBy("region").agg(
        F.sum(F.when(F.col("picked"), F.col("revenue"))).alias("s"),
        F.count(F.when(F.col("picked"), 1)).alias("n_sampled"))
    return g.select("region", (F.col("s").cast("double") / fraction).alias("est_revenue"),
                    "n_sampled")


def sample_orders_per_country(spark: SparkSession, root: str, k: int = 100,
                              seed: int = 42) -> DataFrame:
    """Up to k distinct rows per country stratum, each row equally likely.

    Rows are ordered by a seeded hash of their (file, line) key, which makes the
    sample repeatable for a seed. Each stratum's hashes are dealt to buckets: the least
    ones of k buckets belong to k different rows, so the sample lies up to the greatest of
    them. Only the few rows up to there are sorted; a stratum with fewer buckets is kept whole.
    """
    raw = records(spark, root).withColumn("_stratum", partition_value()).withColumn(
        "_key", F.xxhash64(F.lit(seed), F.col("source_file"), F.col("line_no")))
    least = raw.groupBy("_stratum", F.pmod("_key", F.lit(8 * k)).alias("bucket")).agg(F.min("_key").alias("least"))
    order = Window.partitionBy("_stratum").orderBy("least")
    limits = stage(least.withColumn("n", F.row_number().over(order)).where(F.col("n") == k).select(
        F.col("_stratum").alias("_limited"), F.col("least").alias("_limit")), f"{run_folder(spark, 'sample')}/limits")
    near = join_small(raw, limits, raw["_stratum"].eqNullSafe(limits["_limited"]), "left").where(
        F.col("_limit").isNull() | (F.col("_key") <= F.col("_limit")))
    w = Window.partitionBy("_stratum").orderBy("_key", "source_file", "line_no")
    picked = near.withColumn("rk", F.dense_rank().over(w)).where(F.col("rk") <= k)
    return picked.dropDuplicates(["source_file", "line_no"]).select(*SALES_COLUMNS)
