"""Queries and jobs over the extracted CSV files: by-name and positional reads,
rejects, the per-file ledger, header layouts and names, schema evolution and
the conversion job that writes flat and country-partitioned Parquet.

Each query takes ``(spark, root)`` with ``root`` holding ``csv_files.parquet``
(whole-file rows as a ``binaryFile`` scan of the CSV zone returns them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepress.functions.text import snake_name
from lakepress.operators import catalog, sinks
from lakepress.session import read_table, run_folder, stage
from lakepress.sources.csv_files import DECLARED_HEADER, CsvTokens


def csv_tokens(spark: SparkSession, root: str, name: str) -> CsvTokens:
    return CsvTokens(read_table(spark, root, "csv_files"), run_folder(spark, name))


def read_csv_by_name(spark: SparkSession, root: str) -> DataFrame:
    """All extracted CSV files as one dataset, columns aligned by header name."""
    return csv_tokens(spark, root, "read_by_name").by_name()


def read_csv(spark: SparkSession, root: str, header_line: str = DECLARED_HEADER) -> DataFrame:
    """Positional read of the files whose header line is exactly ``header_line``.

    Files with any other header are not read, so values can never shift between
    columns; the column names come from that header, normalised.
    """
    tokens = csv_tokens(spark, root, "read_positional")
    names = [n.strip(" ").lower() for n in header_line.split(",")]
    names = ["_".join(part for part in n.split(" ") if part) for n in names]
    matching = tokens.readable_files().where(F.col("header_line") == header_line) \
        .select("path")
    recs = tokens.records().where("accepted").join(matching, "path", "left_semi")
    return recs.select("path", "record_no", *(
        F.when(F.col("fields")[i] != "", F.col("fields")[i]).alias(n)
        for i, n in enumerate(names)))


def csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Non-UTF-8 files and ragged records, written next to the converted output."""
    run = run_folder(spark, "csv_rejects")
    tokens = CsvTokens(read_table(spark, root, "csv_files"), run)
    return stage(tokens.rejects(), f"{run}/rejects")


def csv_file_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Outcome, header layout and record counts of every extracted file."""
    return csv_tokens(spark, root, "csv_ledger").ledger().drop("modification_time")


def layouts(ledger: DataFrame) -> DataFrame:
    """Distinct header layouts with files, records, first/last seen and missing names."""
    with_header = ledger.where(F.col("header").isNotNull())
    all_names = sorted(r[0] for r in with_header.select(F.explode(F.split("header", ",")))
                       .distinct().collect())
    g = with_header.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_records").cast("bigint").alias("n_records"),
        F.min("modification_time").alias("first_seen"),
        F.max("modification_time").alias("last_seen"))
    union = F.array(*(F.lit(n) for n in all_names)) if all_names else F.array().cast("array<string>")
    return g.withColumn("missing", F.array_sort(F.array_except(union, F.split("header", ","))))


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Schema drift across extracted files, one row per distinct header layout."""
    return layouts(csv_tokens(spark, root, "header_layouts").ledger())


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Raw header names, their snake_case column, file counts and collisions."""
    files = csv_tokens(spark, root, "normalize_headers").readable_files()
    names = files.select("path", F.explode("raw_header").alias("raw_name")) \
        .withColumn("column_name", snake_name("raw_name"))
    per_file = names.groupBy("path", "column_name").agg(F.count(F.lit(1)).alias("n"))
    flagged = names.join(per_file, ["path", "column_name"]) \
        .withColumn("clash", F.col("n") >= 2)
    return flagged.groupBy("raw_name").agg(
        F.first("column_name").alias("column_name"),
        F.count_distinct("path").alias("n_files"),
        F.max("clash").alias("collides"))


def evolve_schema(spark: SparkSession, root: str, table: str = "sale_lake.evolving") -> DataFrame:
    """Two loads into one partitioned table; the second adds ``discount_code``.

    The first load takes files without that column, the second the files with
    it. Returns the table's columns with their types and null counts.
    """
    run = run_folder(spark, "evolve_schema")
    tokens = CsvTokens(read_table(spark, root, "csv_files"), run)
    names = tokens.column_names()
    heads = tokens.readable_files()
    has_new = F.array_contains("header", "discount_code")
    first_files = heads.where(~has_new).select("path")
    second_files = heads.where(has_new).select("path")
    first_names = [n for n in names if n != "discount_code"]
    first = tokens.by_name(names).join(first_files, "path", "left_semi")
    second = tokens.by_name(names).join(second_files, "path", "left_semi")
    location = f"{run}/table"
    first_df = sinks.data_columns_first(first.select("path", "record_no", *first_names), "country")
    sinks.write_partitioned(first_df, location, ["country"], mode="overwrite")
    catalog.register_table(spark, table, location, first_df.schema, ["country"], replace=True)
    second_df = sinks.data_columns_first(second, "country")
    catalog.evolve_table(spark, table, second_df.schema)
    sinks.write_partitioned(second_df.select(*spark.table(table).columns), location,
                            ["country"], mode="append")
    catalog.sync_partitions(spark, table)
    return catalog.column_profile(spark.table(table))


def convert_csv_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Conversion job over the extracted CSV files; rows per sink and country."""
    run = run_folder(spark, "convert")
    return sinks.convert_files(spark, read_table(spark, root, "csv_files"),
                               flat_path=f"{run}/parquet", partitioned_path=f"{run}/partitions",
                               rejects_path=f"{run}/rejects", work=run)
