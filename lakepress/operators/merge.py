"""Upsert of a batch of current rows into a table stored partitioned by a column.

Rows are matched on a key; a batch row wins when its version (file time, file,
line) is greater. Only partitions that gain, lose or change a row are
rewritten. Their new contents are first stored whole in a work folder, laid out as the
table is. Then each partition's folder takes the place of the old one, so rows are written
once and every other partition's files stay untouched; the old folders are kept in the work folder. A merge that was cut short during the swap is finished from the stored
contents when it is called again with the same work folder, so no row is lost.

The batch is computed once, and its rows are compared where they lie if they are already
together by the key. Of the target, only key, version and partition are
read in full; all columns are read for the touched partitions alone.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepress.functions.text import partition_value
from lakepress.operators.sinks import as_table_schema
from lakepress.session import join_small, stage

VERSION = ("file_modified_at", "source_file", "line_no")
# Up to so many replaced keys are sent to all tasks; rows that stay then need not move to meet them.
KEYS_TO_ALL_TASKS = 5_000_000


def _complete_attempt(spark: SparkSession, work: str) -> str | None:
    """Folder of an earlier attempt under ``work`` that stored all its contents."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work}/*/contents/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    return found[0].getPath().getParent().getParent().toString() if len(found) else None


def _in_partitions(rows: DataFrame, partition: str, values: list) -> DataFrame:
    """Rows of the given partition values, as a filter that prunes partitions."""
    chosen = F.col(partition).isin([v for v in values if v is not None])
    return rows.where(chosen | F.col(partition).isNull() if None in values else chosen)


def merge_into_partitioned(spark: SparkSession, target_path: str, batch: DataFrame, key: str,
                           partition: str, work: str) -> DataFrame:
    """Merge ``batch`` (one row per key) into the dataset at ``target_path``.

    ``work`` belongs to this batch alone: a second call with it finishes the
    first one. A partition that loses its last row keeps an empty file. Returns
    the merged dataset read back from ``target_path``.
    """
    schema = as_table_schema(batch.schema, [partition])
    columns = batch.columns
    read = lambda: spark.read.schema(schema).parquet(target_path)
    attempt = _complete_attempt(spark, work)
    if attempt is None:
        attempt = f"{work}/{uuid.uuid4().hex[:8]}"
        target = read()
        version = F.struct(*VERSION)
        new = batch.withColumn(partition, partition_value(partition))
        old = target.select(F.col(key).alias("_k"), version.alias("_old_version"),
                            F.col(partition).alias("_old_partition"))
        changes = stage(
            new.join(old, new[key] == old["_k"], "left")
            .where(F.col("_old_version").isNull() | (version > F.col("_old_version")))
            .drop("_old_version"), f"{attempt}/changes")
        touched = stage(
            changes.select(partition).unionByName(
                changes.where("_k IS NOT NULL").select(F.col("_old_partition").alias(partition)))
            .distinct(), f"{attempt}/touched")
        values = [r[0] for r in touched.collect()]  # one per partition
        if not values:
            return target.select(*columns)
        kept = join_small(
            _in_partitions(target, partition, values),
            changes.where("_k IS NOT NULL").select(F.col("_k").alias(key)), key, "left_anti", KEYS_TO_ALL_TASKS)
        (kept.select(*schema.fieldNames()).unionByName(changes.select(*schema.fieldNames()))
            .hint("rebalance", partition).write.mode("error").partitionBy(partition).parquet(f"{attempt}/contents"))
    _swap_in(spark, read(), attempt, target_path, partition)
    return read().select(*columns)


def _swap_in(spark: SparkSession, target: DataFrame, attempt: str, target_path: str,
             partition: str) -> None:
    """Put the stored folders of all touched partitions in the place of the old ones.

    What has been moved is no longer among the stored contents, so a swap that was cut
    short goes on where it stopped, and one that was finished does nothing.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    contents = path(f"{attempt}/contents")
    replaced = path(contents, "_replaced")
    fs = contents.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def stored() -> set[str]:
        return {s.getPath().getName() for s in fs.listStatus(contents) if s.isDirectory()} - {"_replaced"}

    def move(source, destination) -> None:
        if not fs.rename(source, destination):
            raise OSError(f"could not move {source.toString()} to {destination.toString()}")

    if not fs.exists(replaced):
        touched = spark.read.parquet(f"{attempt}/touched")
        filled = spark.read.schema(target.schema).parquet(contents.toString()).select(F.col(partition).alias("_p")).distinct()
        emptied = [r[0] for r in touched.join(
            filled, touched[partition].eqNullSafe(filled["_p"]), "left_anti").collect()]
        if emptied:
            files = _in_partitions(target, partition, emptied).select("_metadata.file_path").distinct().collect()
            nothing = spark.createDataFrame([], target.drop(partition).schema)
            for name in {unquote(r[0]).split("/")[-2] for r in files}:  # Spark reports paths as URLs
                nothing.write.mode("overwrite").parquet(f"{attempt}/contents/{name}")
        fs.mkdirs(replaced)
    for name in sorted(stored()):
        current = path(path(target_path), name)
        if fs.exists(current):
            move(current, path(replaced, name))
        move(path(contents, name), current)
