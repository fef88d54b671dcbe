"""Command-line jobs, for spark-submit or ``python -m lakepress``.

    python -m lakepress convert --source_path s3a://b/data/csv/ \\
        --target_path s3a://b/data/parquet/ --partition_path s3a://b/data/partitions/ \\
        [--rejects_path ...] [--mode overwrite|append] [--table db.name]
    python -m lakepress extract --landing_path s3a://b/data/ --output_path s3a://b/run/
    python -m lakepress etl --landing_path s3a://b/data/ --output_path s3a://b/run/ \\
        [--table db.name]

``convert`` reads every '*.csv' file under the source path by header name and
writes it flat and partitioned by country, registering the table when one is
named. ``extract`` validates and extracts every '*.zip' archive under the
landing path. ``etl`` runs the whole flow and prints the per-country totals.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession


def _whole_files(spark: SparkSession, path: str, glob: str):
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(path)
            .withColumnRenamed("modificationTime", "modification_time"))


def _print(rows: DataFrame) -> None:
    """Every row on a line of its own, fetched one partition at a time."""
    print("\t".join(rows.columns))
    for row in rows.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))


def _listing(spark: SparkSession, path: str, glob: str):
    """Path, time and size of matching files; their bytes are read later, by the tasks."""
    return _whole_files(spark, path, glob).select("path", "modification_time", "length")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakepress")
    sub = parser.add_subparsers(dest="job", required=True)
    conv = sub.add_parser("convert")
    conv.add_argument("--source_path", required=True)
    conv.add_argument("--target_path", required=True)
    conv.add_argument("--partition_path", required=True)
    conv.add_argument("--rejects_path")
    conv.add_argument("--work_path")
    conv.add_argument("--mode", default="overwrite", choices=["overwrite", "append"])
    conv.add_argument("--table")
    ext = sub.add_parser("extract")
    ext.add_argument("--landing_path", required=True)
    ext.add_argument("--output_path", required=True)
    etl = sub.add_parser("etl")
    etl.add_argument("--landing_path", required=True)
    etl.add_argument("--output_path", required=True)
    etl.add_argument("--table", default="sale_lake.sales")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lakepress-{args.job}").getOrCreate()
    # Each run of these jobs has a folder of its own, so that a rerun finds no files in its way.
    output = "" if args.job == "convert" else f"{args.output_path.rstrip('/')}/{uuid.uuid4().hex}"
    if args.job == "convert":
        from lakepress.operators import catalog, sinks

        work = args.work_path or f"{args.target_path.rstrip('/')}_work/{uuid.uuid4().hex}"
        rejects = args.rejects_path or args.target_path.rstrip("/") + "_rejects"
        counts = sinks.convert_files(spark, _listing(spark, args.source_path, "*.csv"),
                                     args.target_path, args.partition_path, rejects, work,
                                     mode=args.mode)
        if args.table:
            schema = spark.read.parquet(args.target_path).schema
            catalog.register_table(spark, args.table, args.partition_path,
                                   sinks.as_table_schema(schema, ["country"]), ["country"],
                                   replace=True)
        _print(counts.orderBy("sink", "country"))
    elif args.job == "extract":
        from lakepress.operators.extract import extract_archives

        out = extract_archives(_listing(spark, args.landing_path, "*.zip"), output)
        _print(out["rejects"])
        print(f"extracted {out['ledger'].count()} files into {out['zone']}")
    else:
        from lakepress.plans.flow import run_sales_etl

        archives = _whole_files(spark, args.landing_path, "*.zip")
        _print(run_sales_etl(spark, archives, output, args.table).orderBy("country"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
