"""Parquet sinks: flat and partitioned writes, read-backs and the conversion job.

Partitioned writes use the ``rebalance`` hint on the partition keys: adaptive
execution then splits a hot partition value over several tasks (and files)
instead of sending all its rows to one task, and merges small ones. A full
reload uses static overwrite, so the whole dataset is replaced and no stale
partition survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakepress.session import stage
from lakepress.sources.csv_files import CsvTokens


def data_columns_first(df: DataFrame, *keys: str) -> DataFrame:
    """The same columns with the partition keys moved to the end, as tables hold them."""
    return df.select(*[c for c in df.columns if c not in keys], *keys)


def write_flat(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write every row and column as unpartitioned Parquet."""
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, keys, mode: str = "overwrite", clustered: bool = False) -> None:
    """Write Parquet split by ``keys``; overwrite replaces the whole dataset.

    Rows of a ``clustered`` frame already lie together by ``keys`` and aren't moved again.
    """
    keys = list(keys)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"partition columns not in the data: {missing}")
    ((df if clustered else df.hint("rebalance", *keys)).write.mode(mode)
       .option("partitionOverwriteMode", "static")
       .partitionBy(*keys).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     columns: list[str] | None = None) -> DataFrame:
    """Read a partitioned dataset with a declared schema (partition values stay text)."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or [f.name for f in schema.fields]))


def as_table_schema(schema: T.StructType, keys) -> T.StructType:
    """``schema`` with the partition keys moved last."""
    keys = list(keys)
    fields = [f for f in schema.fields if f.name not in keys]
    fields += [f for k in keys for f in schema.fields if f.name == k]
    return T.StructType(fields)


def sink_counts(spark: SparkSession, flat_path: str, partitioned_path: str,
                schema: T.StructType, key: str = "country") -> DataFrame:
    """Rows per key value read back from the flat and the partitioned sink."""
    flat = spark.read.schema(schema).parquet(flat_path) \
        .groupBy(F.when(F.col(key) != "", F.col(key)).alias(key)).count()
    part = read_partitioned(spark, partitioned_path, as_table_schema(schema, [key])) \
        .groupBy(key).count()
    return flat.select(F.lit("flat").alias("sink"), key, F.col("count").alias("n_rows")) \
        .unionByName(part.select(F.lit("partitioned").alias("sink"), key,
                                 F.col("count").alias("n_rows")))


def convert_files(spark: SparkSession, files: DataFrame, flat_path: str, partitioned_path: str,
                  rejects_path: str, work: str, mode: str = "overwrite",
                  key: str = "country") -> DataFrame:
    """Conversion job: CSV files (whole-file rows) to flat and partitioned Parquet.

    Fails before any write when no file has the partition column or a header
    maps two names to one column. Rejected records and non-UTF-8 files go to
    ``rejects_path``. Returns rows per sink and partition value, read back.
    """
    tokens = CsvTokens(files, work)
    names = tokens.column_names()
    if key.lower() not in names:
        raise ValueError(f"no '{key}' column in any CSV header: {names}")
    tokens.refuse_clashes()
    records = tokens.by_name(names)
    tokens.rejects().write.mode(mode).parquet(rejects_path)
    stored = stage(records, f"{work}/records")  # both sinks get the records of this run alone
    write_flat(stored, flat_path, mode)
    write_partitioned(stored, partitioned_path, [key], mode)
    return sink_counts(spark, flat_path, partitioned_path, records.schema, key)
