"""Streaming sources with their schemas declared up front.

File streams never infer schemas: the archive stream uses the fixed layout of
the ``binaryFile`` source, and record streams take the schema of the table they
feed. Both pick up files in arrival order and remember processed files in the
query's checkpoint, so a restart continues where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def landing_stream(spark: SparkSession, path: str, glob: str = "*.zip",
                   max_files_per_trigger: int | None = None,
                   with_bytes: bool = True) -> DataFrame:
    """Rows ``(path, modification_time, length[, content])`` of arriving files.

    With ``with_bytes=False`` the file bytes are not read into rows; the
    archive steps then open each file from storage themselves.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA) \
        .option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(path).withColumnRenamed("modificationTime", "modification_time")
    return df if with_bytes else df.select("path", "modification_time", "length")


def record_stream(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files arriving under ``path``, read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
