"""Reports over the typed sales view.

Every report is a declarative DataFrame plan: a scan of the raw records with
only the needed columns, the typed view's expressions, a partial (map-side)
aggregation, and at most one shuffle on the grouping keys. Window functions only
run over already aggregated rows (one per country, month or year), never over
raw records, so no single group of raw rows is ever sorted in one task.

Each public function takes ``(spark, root)``, where ``root`` is the folder that
holds ``order_records.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakepress.functions.typing import (
    money_total, month_start, typed_sales, utc_date,
)
from lakepress.session import read_table, run_folder


def sales_view(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed sales view over ``<root>/order_records.parquet``."""
    return typed_sales(read_table(spark, root, "order_records"), keep=keep)


def typed_sales_view(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per raw sales record; bad values become null, never errors."""
    return sales_view(spark, root)


def channel_class(c="channel"):
    """'online', 'offline' or 'unknown', comparing trimmed and case-insensitively."""
    norm = F.lower(F.trim(F.col(c)))
    return F.when(norm == "online", "online").when(norm == "offline", "offline") \
        .otherwise("unknown")


def _safe_ratio(num, den):
    """num / den as double, null when den is null or 0 (both exact on input)."""
    return F.when(den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))


# ---------------------------------------------------------------- totals


def totals_by_country(sales: DataFrame) -> DataFrame:
    return sales.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("units").cast("bigint").alias("total_units"),
        money_total("revenue").alias("total_revenue"))


def country_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows, units and revenue per country value over the whole table."""
    return totals_by_country(sales_view(spark, root))


def region_country_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per (region, country), per region, and a grand total."""
    sales = sales_view(spark, root)
    rolled = sales.rollup("region", "country").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n_rows"),
        money_total("revenue").alias("total_revenue"))
    level = F.when(F.col("gid") == 0, "country").when(F.col("gid") == 1, "region") \
        .otherwise("all")
    return rolled.select(level.alias("level"), "region", "country", "n_rows", "total_revenue")


def top_countries_per_year(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k countries with the most revenue in each order year."""
    sales = sales_view(spark, root).where(F.col("order_date").isNotNull())
    yearly = sales.groupBy(F.year("order_date").alias("order_year"), "country") \
        .agg(F.sum("revenue").alias("total"))
    w = Window.partitionBy("order_year").orderBy(
        F.col("total").desc_nulls_last(), F.col("country").asc_nulls_last())
    return yearly.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= k) \
        .select("order_year", "country", F.col("total").cast("double").alias("total_revenue"),
                F.col("rnk").cast("int").alias("rnk"))


def monthly_revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Order rows, units and revenue per order month and region."""
    sales = sales_view(spark, root).where(F.col("order_date").isNotNull())
    return sales.groupBy(month_start("order_date").alias("month"), "region").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("units").cast("bigint").alias("total_units"),
        money_total("revenue").alias("total_revenue"))


def product_margin_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost, profit and margin per order year and product type."""
    sales = sales_view(spark, root).where(
        F.col("order_date").isNotNull() & F.col("units").isNotNull()
        & F.col("unit_cost").isNotNull() & F.col("revenue").isNotNull())
    g = sales.groupBy(F.year("order_date").alias("order_year"), "product_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("revenue").alias("rev"),
        F.sum(F.col("units") * F.col("unit_cost")).alias("cost_"))
    profit = F.col("rev") - F.col("cost_")
    return g.select(
        "order_year", "product_type", "n_rows",
        F.col("rev").cast("double").alias("revenue"),
        F.col("cost_").cast("double").alias("cost"),
        profit.cast("double").alias("profit"),
        _safe_ratio(profit, F.col("rev")).alias("margin"))


def shipping_delay_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of order-to-ship days per priority, with an exact median.

    The median comes from a histogram of (priority, delay) counts, so memory is
    bounded by the number of distinct delays, not by the rows of a priority.
    """
    sales = sales_view(spark, root).where(
        F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    hist = sales.groupBy("priority", F.datediff("ship_date", "order_date").alias("delay")) \
        .agg(F.count(F.lit(1)).alias("n"))
    by_priority = Window.partitionBy("priority")
    running = by_priority.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("cum", F.sum("n").over(running)) \
        .withColumn("total", F.sum("n").over(by_priority))
    return hist.groupBy("priority").agg(
        F.sum("n").alias("n_rows"),
        F.min("delay").cast("int").alias("min_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        (F.sum(F.col("delay").cast("bigint") * F.col("n")) / F.sum("n")).cast("double")
        .alias("avg_delay"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("delay"))).cast("int")
        .alias("median_delay"),
        F.coalesce(F.sum(F.when(F.col("delay") < 0, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("n_negative"),
        F.coalesce(F.sum(F.when(F.col("delay") > 30, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("n_over_30"))


def channel_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Online versus offline rows and revenue per country."""
    sales = sales_view(spark, root).withColumn("ch", channel_class())
    online = F.col("ch") == "online"
    offline = F.col("ch") == "offline"
    g = sales.groupBy("country").agg(
        F.count(F.when(online, 1)).alias("n_online"),
        F.count(F.when(offline, 1)).alias("n_offline"),
        F.count(F.when(F.col("ch") == "unknown", 1)).alias("n_unknown"),
        money_total(F.when(online, F.col("revenue"))).alias("online_revenue"),
        money_total(F.when(offline, F.col("revenue"))).alias("offline_revenue"))
    both = F.col("n_online") + F.col("n_offline")
    return g.withColumn("online_share", _safe_ratio(F.col("n_online"), both))


def revenue_rank_within_region(spark: SparkSession, root: str) -> DataFrame:
    """Countries ranked by revenue inside their region, with their share of it."""
    sales = sales_view(spark, root).where(F.col("region").isNotNull())
    t = sales.groupBy("region", "country").agg(F.sum("revenue").alias("total"))
    by_region = Window.partitionBy("region")
    ranked = Window.partitionBy("region").orderBy(
        F.col("total").desc_nulls_last(), F.col("country").asc_nulls_last())
    t = t.withColumn("region_total", F.sum("total").over(by_region)) \
        .withColumn("rnk", F.row_number().over(ranked))
    return t.select("region", "country", F.col("total").cast("double").alias("total_revenue"),
                    F.col("rnk").cast("int").alias("rnk"),
                    _safe_ratio(F.col("total"), F.col("region_total")).alias("share"))


def yearly_country_revenue(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("order_date").isNotNull()) \
        .groupBy("country", F.year("order_date").alias("order_year")) \
        .agg(F.sum("revenue").alias("total"))


def yoy_growth_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per country and year against the same country's previous year."""
    t = yearly_country_revenue(sales_view(spark, root))
    w = Window.partitionBy("country").orderBy("order_year")
    prev = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1,
                  F.lag("total").over(w))
    t = t.withColumn("prev", prev)
    return t.select(
        "country", "order_year", F.col("total").cast("double").alias("total_revenue"),
        F.col("prev").cast("double").alias("prev_revenue"),
        _safe_ratio(F.col("total") - F.col("prev"), F.col("prev")).alias("growth"))


def running_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per country and its running total over order months."""
    sales = sales_view(spark, root).where(F.col("order_date").isNotNull())
    m = sales.groupBy("country", month_start("order_date").alias("month")) \
        .agg(F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(28,2)")).alias("mrev"))
    w = Window.partitionBy("country").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return m.select("country", "month", F.col("mrev").cast("double").alias("month_revenue"),
                    F.sum("mrev").over(w).cast("double").alias("running_revenue"))


def units_band(c="units"):
    u = F.col(c)
    return (F.when(u < 1, "negative").when(u < 10, "1-9").when(u < 100, "10-99")
            .when(u < 1000, "100-999").when(u < 10000, "1000-9999").otherwise("10000+"))


def order_size_bands(spark: SparkSession, root: str) -> DataFrame:
    """Rows, units and revenue per units band and sales channel."""
    sales = sales_view(spark, root).where(F.col("units").isNotNull())
    return sales.groupBy(units_band().alias("band"), channel_class().alias("channel")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("units").cast("bigint").alias("total_units"),
        money_total("revenue").alias("total_revenue"))


def sales_cube_region_product_year(spark: SparkSession, root: str) -> DataFrame:
    """All eight subtotal combinations of region, product type and order year."""
    sales = sales_view(spark, root).where(F.col("order_date").isNotNull()) \
        .withColumn("order_year", F.year("order_date"))
    return sales.cube("region", "product_type", "order_year").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("units").cast("bigint").alias("total_units"),
        money_total("revenue").alias("total_revenue")) \
        .select("grouping_id", "region", "product_type", "order_year", "n_rows",
                "total_units", "total_revenue")


def weekday_order_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Rows and revenue per region and ISO weekday of the order date."""
    sales = sales_view(spark, root).where(F.col("order_date").isNotNull())
    g = sales.groupBy("region", (F.weekday("order_date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("n_rows"), money_total("revenue").alias("total_revenue"))
    region_rows = F.sum("n_rows").over(Window.partitionBy("region"))
    return g.select("region", F.col("weekday").cast("int").alias("weekday"), "n_rows",
                    "total_revenue",
                    (F.col("n_rows") / region_rows).cast("double").alias("share_of_region"))


def priority_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Share of each order priority within its region."""
    sales = sales_view(spark, root)
    p = F.upper(F.trim(F.col("priority")))
    g = sales.groupBy("region", F.coalesce(F.when(p != "", p), F.lit("unknown"))
                      .alias("priority")).agg(F.count(F.lit(1)).alias("n_rows"))
    region_rows = F.sum("n_rows").over(Window.partitionBy("region"))
    return g.withColumn("share", (F.col("n_rows") / region_rows).cast("double"))


def distinct_products_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct product types and the span of order dates per country."""
    sales = sales_view(spark, root)
    return sales.groupBy("country").agg(
        F.count_distinct("product_type").alias("n_products"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct(F.year("order_date")).alias("n_years"))


def revenue_pareto_countries(spark: SparkSession, root: str) -> DataFrame:
    """Countries by revenue with the cumulative share of the grand total.

    The window runs over one row per country value, after aggregation.
    """
    sales = sales_view(spark, root)
    t = sales.groupBy("country").agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(28,2)")).alias("total"))
    order = Window.orderBy(F.col("total").desc(), F.col("country").asc_nulls_last())
    t = t.withColumn("rnk", F.row_number().over(order)) \
        .withColumn("cum", F.sum("total").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("grand", F.sum("total").over(Window.partitionBy()))
    return t.select(
        "country", F.col("total").cast("double").alias("total_revenue"),
        F.col("rnk").cast("int").alias("rnk"),
        _safe_ratio(F.col("cum"), F.col("grand")).alias("cum_share"),
        (_safe_ratio(F.col("cum") - F.col("total"), F.col("grand")) < 0.8).alias("in_top_80"))


def late_arriving_orders(spark: SparkSession, root: str) -> DataFrame:
    """Days from order date to file arrival, per order year and arrival month."""
    sales = sales_view(spark, root, keep=("file_modified_at",)) \
        .where(F.col("order_date").isNotNull()) \
        .withColumn("arrived", utc_date("file_modified_at"))
    lag = F.datediff("arrived", "order_date")
    return sales.groupBy(F.year("order_date").alias("order_year"),
                         month_start("arrived").alias("source_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(lag).cast("int").alias("min_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"))


def ship_before_order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per country and order year, rows shipped before they were ordered."""
    sales = sales_view(spark, root).where(
        F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    delay = F.datediff("ship_date", "order_date")
    g = sales.groupBy("country", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay < 0, 1)).alias("n_early"),
        F.min(delay).cast("int").alias("worst_days"))
    return g.where(F.col("n_early") > 0)


def validate_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """First failed minimal rule per row (null when the row passes).

    Accepted rows are written to an accepted table and failed rows, with their
    reason, to a quarantine table, both in one run folder; the per-row verdicts
    are read back from those two tables.
    """
    run = run_folder(spark, "validate_rows")
    checked = sales_row_checks(sales_view(spark, root))
    split_rows(checked, f"{run}/accepted", f"{run}/quarantine")
    accepted = spark.read.schema(checked.schema).parquet(f"{run}/accepted")
    failed = spark.read.schema(checked.schema).parquet(f"{run}/quarantine")
    return accepted.unionByName(failed).select("source_file", "line_no", "reason")


def split_rows(checked: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write rows without a ``reason`` to one table and rows with one to another."""
    checked.where(F.col("reason").isNull()).write.mode("error").parquet(accepted_path)
    checked.where(F.col("reason").isNotNull()).write.mode("error").parquet(quarantine_path)


def sales_row_checks(sales: DataFrame) -> DataFrame:
    """The typed rows with ``reason``, the first rule each row fails."""
    reason = (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col("country").isNull(), "no_country")
        .when(F.col("order_date").isNull(), "bad_order_date")
        .when(F.col("units").isNull() | (F.col("units") < 1), "bad_units")
        .when(F.col("unit_price").isNull() | F.col("revenue").isNull(), "bad_amount"))
    return sales.withColumn("reason", reason)


def revenue_mismatch_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose revenue differs from units times unit price, computed exactly."""
    sales = sales_view(spark, root).where(
        F.col("units").isNotNull() & F.col("unit_price").isNotNull()
        & F.col("revenue").isNotNull())
    expected = (F.col("units") * F.col("unit_price")).cast("decimal(38,2)")
    revenue = F.col("revenue").cast("decimal(38,2)")
    return sales.where(revenue != expected).select(
        "source_file", "line_no", "order_id", expected.alias("expected"),
        revenue.alias("revenue"), (revenue - expected).cast("decimal(38,2)").alias("difference"))
