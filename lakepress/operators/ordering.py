"""Running totals over a whole table, and what was valid at each month's end.

None of these puts a table into one task: ranges of rows are added up apart and then
shifted by the sums of the ranges before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakepress.session import stage


def running_total(df: DataFrame, order: list[str], weight: str, name: str, folder: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``weight`` up to and including each row in ``order``."""
    rows = stage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), folder)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    shift = rows.groupBy("_range").agg(F.sum(weight).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(name, F.sum(weight).over(inside)).join(F.broadcast(shift), "_range") \
        .withColumn(name, F.col(name) + F.col("_shift")).drop("_range", "_shift")


def monthly_winners(rows: DataFrame, key: str, rank: list[str]) -> DataFrame:
    """Per ``key`` and ``month`` the row greatest by ``rank``, valid until the month ``until``.

    A row that arrives later wins over one of an earlier month whatever its rank, so
    ``rank`` must begin with the time that ``month`` was taken from. ``until`` is null for
    rows that nothing has replaced.
    """
    rest = [c for c in rows.columns if c not in (key, "month", *rank)]
    best = rows.groupBy(key, "month").agg(F.max(F.struct(*rank, *rest)).alias("_w"))
    return best.select(key, "month", "_w.*", F.lead("month").over(Window.partitionBy(key).orderBy("month")).alias("until"))


def month_end_totals(periods: DataFrame, keys: list[str], measures: list[str], last) -> DataFrame:
    """Sums of ``measures`` over the rows valid at each month's end, per ``keys``.

    ``periods`` has rows valid from ``month`` up to before ``until``. Each counts once where
    it begins and once, negative, where it ends. Every month from the first one of a
    group up to ``last`` has a row, also when nothing is left of the group.
    """
    ends = periods.where("until is not null").select(F.col("until").alias("month"), *keys, *[
        (-F.col(m)).alias(m) for m in measures])
    steps = periods.select("month", *keys, *measures).unionByName(ends).groupBy("month", *keys).agg(
        *[F.sum(m).alias(m) for m in measures])
    order = Window.partitionBy(*keys).orderBy("month")
    totals = steps.select("month", *keys, *[F.sum(F.coalesce(m, F.lit(0))).over(order).alias(m) for m in measures],
                          F.lead("month").over(order).alias("_next"))
    until = F.coalesce(F.add_months("_next", -1), F.lit(last).cast("date"))
    return totals.withColumn("month", F.explode(F.sequence("month", until, F.expr("interval 1 month")))).drop("_next")
