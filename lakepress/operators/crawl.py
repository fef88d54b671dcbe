"""Catalog crawls: keep a partitioned table's definition and partition states current.

A crawl updates an existing table in place. It adds columns and partitions that
appeared and notes partitions whose data has gone; it drops neither the table nor a
partition. Spark's catalog has no field for a partition's state, so the states lie in
a second table beside the first, ``<table>_states``: one row for every change, with
the number of the crawl that saw it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakepress.functions.text import partition_value_of_key
from lakepress.operators import catalog
from lakepress.session import stage


def states_table(table: str) -> str:
    return f"{table}_states"


def state_changes(spark: SparkSession, table: str, key: str) -> DataFrame:
    """(crawl, key, state): every change of a partition's state so far."""
    return spark.table(states_table(table)).select("crawl", key, "state")


def partition_states(spark: SparkSession, table: str, key: str) -> DataFrame:
    """Per partition: ``first_crawl``, which registered it, and its present ``state``."""
    return state_changes(spark, table, key).groupBy(key).agg(
        F.min("crawl").alias("first_crawl"), F.max_by("state", "crawl").alias("state"))


def record_states(spark: SparkSession, table: str, key: str, states: DataFrame, work: str) -> int:
    """Store the (key, state) rows that differ from the last known ones; the crawl's number.

    Numbers count the crawls that changed something, so a crawl that finds everything
    as it was leaves no trace.
    """
    name = states_table(table)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} (crawl int, `{key}` string, state string) USING parquet "
                  f"LOCATION '{work}/states'")
    last = partition_states(spark, table, key).select(F.col(key).alias("_key"), F.col("state").alias("_state"),
                                                      F.lit(True).alias("_known"))
    crawl = (spark.table(name).agg(F.max("crawl")).first()[0] or 0) + 1
    changed = states.join(last, states[key].eqNullSafe(last["_key"]), "left").where(
        F.col("_known").isNull() | (F.col("state") != F.col("_state")))
    # Stored first, as a table can't be read and extended in one step.
    changed = stage(changed.select(F.lit(crawl).alias("crawl"), key, "state"), f"{work}/changes-{crawl}")
    if changed.isEmpty():
        return crawl - 1
    changed.coalesce(1).write.insertInto(name)
    return crawl


def crawl_table(spark: SparkSession, table: str, location: str, schema: T.StructType, key: str, work: str) -> int:
    """Create ``table`` over ``location`` or bring it up to date; returns the crawl's number.

    ``schema`` describes the files, with the partition key last. A partition is ACTIVE
    if the table has rows for it, else DEPRECATED. ``work`` is a folder for this crawl.
    """
    if spark.catalog.tableExists(table):
        catalog.evolve_table(spark, table, schema)
        catalog.sync_partitions(spark, table)
    else:
        catalog.register_table(spark, table, location, schema, [key])
    registered = spark.sql(f"SHOW PARTITIONS {table}").select(
        partition_value_of_key("partition", f"{key}=").alias(key))
    found = spark.table(table).select(F.col(key).alias("_key")).distinct().withColumn("_found", F.lit(True))
    states = registered.join(found, registered[key].eqNullSafe(found["_key"]), "left").select(
        key, F.when(F.col("_found"), "ACTIVE").otherwise("DEPRECATED").alias("state"))
    return record_states(spark, table, key, states, work)
