"""Bucket-listing reports: partition files, zone usage, multipart and stale objects,
and reconciliation of the listing with archives read and catalog partitions.

A listing can name one object twice only as exact copies, so every report first
collapses the listing on (bucket, object_key). Joins run on paths and locations
between sets of bounded metadata rows; none carries file contents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepress.functions.text import (
    PARTITION_PREFIX, norm_text, parent_prefix, partition_value_of_key, zone_of_key,
)
from lakepress.session import read_table, run_folder, stage

LANDING_BUCKET = "acme-salesdrop-raw"
SMALL_FILE_BYTES = 1_048_576
STALE_CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def listing(spark: SparkSession, root: str) -> DataFrame:
    """The bucket listing, one row per (bucket, object_key)."""
    return read_table(spark, root, "stored_objects").dropDuplicates(["bucket", "object_key"])


def partition_files(objects: DataFrame) -> DataFrame:
    """Listing rows under the partitioned dataset, with their decoded partition value."""
    return objects.where(F.col("object_key").startswith(PARTITION_PREFIX)) \
        .withColumn("country", partition_value_of_key("object_key"))


def partition_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes, small and empty files per partition value of the dataset."""
    files = partition_files(listing(spark, root))
    size = F.col("size")
    return files.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(size).cast("bigint").alias("total_bytes"),
        F.count(F.when(size < SMALL_FILE_BYTES, 1)).alias("n_small"),
        F.count(F.when(size == 0, 1)).alias("n_empty"),
        F.max(size).alias("largest"))


def storage_usage_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Objects and bytes per bucket, zone and storage class."""
    objects = listing(spark, root)
    return objects.groupBy("bucket", zone_of_key("object_key").alias("zone"), "storage_class") \
        .agg(F.count(F.lit(1)).alias("n_objects"),
             F.sum("size").cast("bigint").alias("total_bytes"),
             F.count(F.when(F.col("size") == 0, 1)).alias("n_empty"),
             F.max("last_modified").alias("last_modified"))


def multipart_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects stored by multipart upload (etag '-N'), with part counts."""
    objects = listing(spark, root).where(F.col("etag").rlike(r"-[0-9]+$"))
    parts = F.regexp_extract("etag", r"-([0-9]+)$", 1).try_cast("int")
    return objects.select(
        "bucket", "object_key", "size", parts.alias("parts"),
        F.when(parts != 0, F.col("size") / parts).cast("double").alias("avg_part_bytes"))


def stale_temp_objects(spark: SparkSession, root: str,
                       cutoff: dt.datetime = STALE_CUTOFF) -> DataFrame:
    """Temporary and empty objects older than ``cutoff``: cleanup candidates (none deleted)."""
    objects = listing(spark, root)
    temporary = F.col("object_key").startswith("tmp/")
    stale = objects.where((F.col("last_modified") < F.lit(cutoff))
                          & (temporary | (F.col("size") == 0)))
    return stale.select("bucket", "object_key", "size", "last_modified",
                        F.when(temporary, "temporary").otherwise("empty").alias("reason"))


def listed_archives(objects: DataFrame, bucket: str = LANDING_BUCKET) -> DataFrame:
    """Landing archives as the listing shows them: '<bucket>/data/<name>.zip' (any case)."""
    key = F.col("object_key")
    rest = F.substring(key, 6, 1 << 30)
    return objects.where((F.col("bucket") == bucket) & key.startswith("data/")
                         & F.lower(key).endswith(".zip") & ~rest.contains("/")) \
        .select(F.concat_ws("/", "bucket", "object_key").alias("path"),
                F.col("size").alias("listed_size"))


def reconcile_listing_with_archives(spark: SparkSession, root: str,
                                    bucket: str = LANDING_BUCKET) -> DataFrame:
    """Landing archives in the listing against archives read from storage."""
    listed = listed_archives(listing(spark, root), bucket)
    read = read_table(spark, root, "landing_archives") \
        .select("path", F.col("length").alias("read_bytes"))
    joined = listed.join(read, "path", "full_outer")
    return joined.select(
        "path",
        F.col("listed_size").isNotNull().alias("listed"),
        F.col("read_bytes").isNotNull().alias("read"),
        "listed_size", "read_bytes",
        F.coalesce(F.col("listed_size") == F.col("read_bytes"), F.lit(False)).alias("size_match"))


def catalog_variant_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Registered partition values that differ only by case or surrounding spaces."""
    catalog = read_table(spark, root, "catalog_partitions").where(F.col("country").isNotNull())
    g = catalog.groupBy(norm_text("country").alias("norm")).agg(
        F.array_sort(F.collect_set("country")).alias("variants"),
        F.count(F.lit(1)).alias("n_partitions"),
        F.max(F.col("state") == "DEPRECATED").alias("any_deprecated"))
    return g.where(F.col("n_partitions") >= 2)


def observed_partitions(objects: DataFrame) -> DataFrame:
    """Partition directories seen in the listing, with files and bytes each."""
    files = objects.where(F.col("object_key").startswith(PARTITION_PREFIX))
    location = F.concat_ws("/", "bucket", parent_prefix("object_key"))
    return files.groupBy(location.alias("location")).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size").cast("bigint").alias("bytes"))


def partition_status(registered: DataFrame, observed: DataFrame) -> DataFrame:
    """Status per location: 'active' (both), 'deprecated' (registered only), 'new'."""
    reg = registered.select("location", F.col("country").alias("reg_country"),
                            F.lit(True).alias("is_registered"))
    obs = observed.withColumn("is_observed", F.lit(True))
    j = reg.join(obs, "location", "full_outer")
    status = F.when(F.col("is_registered") & F.col("is_observed"), "active") \
        .when(F.col("is_registered"), "deprecated").otherwise("new")
    country = F.when(F.col("is_registered"), F.col("reg_country")) \
        .otherwise(partition_value_of_key("location"))
    return j.select("location", country.alias("country"), status.alias("status"),
                    F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                    F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"))


def marked_registry(registered: DataFrame, status: DataFrame) -> DataFrame:
    """The partition registry with vanished partitions marked 'DEPRECATED'.

    Rows are never removed; partitions that have data again return to 'ACTIVE'.
    """
    s = status.select(F.col("location").alias("_loc"), F.col("status").alias("_status"))
    j = registered.join(s, registered["location"] == s["_loc"], "left")
    state = F.when(F.col("_status") == "deprecated", "DEPRECATED") \
        .when(F.col("_status") == "active", "ACTIVE").otherwise(F.col("state"))
    return j.select(*[state.alias(c) if c == "state" else F.col(c) for c in registered.columns])


def deprecate_missing(spark: SparkSession, root: str) -> DataFrame:
    """Registered partitions against partition directories seen in the bucket.

    The registry with its updated states is written to the run folder; no
    registered partition is dropped.
    """
    run = run_folder(spark, "deprecate")
    registered = read_table(spark, root, "catalog_partitions")
    status = stage(partition_status(registered, observed_partitions(listing(spark, root))),
                   f"{run}/status")
    marked_registry(registered, status).write.parquet(f"{run}/registry")
    return status
