"""Queries and jobs over the landing archives: scan, directory listing, validation,
target resolution, extraction, duplicates and content-addressed originals.

Each takes ``(spark, root)`` with ``root`` holding ``landing_archives.parquet``
(whole-file rows as a ``binaryFile`` scan returns them). Jobs that write put
their output in a new run folder under the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepress.functions.text import base_name
from lakepress.operators.extract import (
    CSV_ZONE_PREFIX, accepted_members, archive_problems, copy_objects, csv_member_counts,
    extract_archives, resolve_targets, storage_key, write_winners,
)
from lakepress.operators.nested import extract_nested
from lakepress.plans.event_reports import filter_landing_objects
from lakepress.session import join_small, read_table, run_folder, stage
from lakepress.sources.archives import archive_entries, with_digest

LANDING_BUCKET = "acme-salesdrop-raw"
ARCHIVE_PREFIX = "archive"


def landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_archives")


def scan_archives(spark: SparkSession, root: str) -> DataFrame:
    """Landing objects named '*.zip' with their size and whether they hold a ZIP directory."""
    archives = landing(spark, root).where(F.col("path").endswith(".zip"))
    entries = archive_entries(archives, verify=False)
    return entries.groupBy("path").agg(
        F.first("modification_time").alias("modification_time"),
        F.first("n_bytes").alias("n_bytes"),
        F.first("readable").alias("is_zip"))


def list_members(spark: SparkSession, root: str) -> DataFrame:
    """Directory entries of every readable archive, in archive order."""
    entries = archive_entries(landing(spark, root), verify=False)
    return entries.where(F.col("member_index").isNotNull()).select(
        F.col("path").alias("archive"), "member_index", "member", "is_dir",
        "compressed_size", "size")


def archive_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Entries, CSV members and stored/expanded bytes per landing archive."""
    entries = archive_entries(landing(spark, root), verify=False)
    readable = F.first("readable")
    g = entries.groupBy("path").agg(
        readable.alias("readable"),
        F.count("member_index").alias("n"),
        F.count(F.when(~F.col("is_dir") & F.col("member").endswith(".csv"), 1)).alias("c"),
        F.sum("compressed_size").alias("st"), F.sum("size").alias("ex"))
    ok = F.col("readable")
    stored = F.when(ok, F.coalesce("st", F.lit(0))).cast("bigint")
    expanded = F.when(ok, F.coalesce("ex", F.lit(0))).cast("bigint")
    return g.select(
        "path", "readable",
        F.when(ok, F.col("n")).cast("bigint").alias("n_entries"),
        F.when(ok, F.col("c")).cast("bigint").alias("n_csv"),
        stored.alias("stored_bytes"), expanded.alias("expanded_bytes"),
        F.when(stored != 0, expanded / stored).cast("double").alias("ratio"))


def unsafe_and_hidden_members(spark: SparkSession, root: str) -> DataFrame:
    """Entries that need attention before extraction, with the first flag that applies."""
    m = list_members(spark, root)
    name = F.col("member")
    lower = F.lower(name)
    base = base_name(name)
    segments = F.split(name, "/")
    flag = (F.when(name.startswith("/") | F.array_contains(segments, ".."), "unsafe")
            .when(name.endswith("/"), "directory")
            .when(base.startswith("_") | base.startswith("."), "hidden")
            .when(lower.endswith(".zip"), "nested_archive")
            .when(lower.endswith(".gz"), "compressed")
            .when(~name.endswith(".csv"), "not_csv"))
    return m.select("archive", "member_index", "member", flag.alias("flag")) \
        .where(F.col("flag").isNotNull())


def quarantine_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives that must not be extracted, with a reason; copies go to a quarantine prefix."""
    run = run_folder(spark, "quarantine")
    archives = landing(spark, root)
    rejects = stage(archive_problems(archive_entries(archives, verify=True)), f"{run}/rejects")
    bad = join_small(archives, rejects.select("path"), "path", "left_semi")
    keyed = bad.withColumn("quarantine_key", storage_key("path"))
    stage(copy_objects(keyed, "quarantine_key", f"{run}/objects"), f"{run}/copied")
    return rejects


def member_targets(spark: SparkSession, root: str,
                   prefix: str | None = CSV_ZONE_PREFIX) -> DataFrame:
    """Target path of every extractable member and the one writer chosen per target."""
    entries = archive_entries(landing(spark, root), verify=True)
    t = resolve_targets(accepted_members(entries), prefix)
    return t.select(F.col("path").alias("archive"), "member_index", "member", "target",
                    "winner", "n_writers")


def extract_members(spark: SparkSession, root: str) -> DataFrame:
    """Write the winning member of every target into the CSV zone; ledger read back."""
    run = run_folder(spark, "extract")
    archives = landing(spark, root)
    entries = stage(archive_entries(archives, verify=True), f"{run}/entries")
    targets = resolve_targets(accepted_members(entries))
    return stage(write_winners(archives, targets, f"{run}/zone"), f"{run}/ledger")


def extract_nested_exports(spark: SparkSession, root: str) -> DataFrame:
    """Extract the landing archives and all archives inside them; one row per target written."""
    return extract_nested(landing(spark, root), run_folder(spark, "nested"))["ledger"]


def archive_content_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Landing objects with identical bytes, grouped by SHA-256."""
    a = landing(spark, root).select("path", F.sha2("content", 256).alias("sha256"),
                                    F.length("content").alias("n"))
    g = a.groupBy("sha256").agg(F.count(F.lit(1)).alias("n_copies"),
                                F.first("n").cast("bigint").alias("n_bytes"),
                                F.array_sort(F.collect_list("path")).alias("paths"))
    return g.where(F.col("n_copies") >= 2)


def archive_key_column(prefix: str = ARCHIVE_PREFIX):
    """'<prefix>/<sha256 of content>/<base name of path>'."""
    return F.concat_ws("/", F.lit(prefix), F.sha2("content", 256), base_name("path"))


def archive_keys(archives: DataFrame, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """source, sha256, archive_key ('<prefix>/<sha256>/<base name>') and n_bytes."""
    return with_digest(archives).select(
        F.col("path").alias("source"), "sha256",
        F.concat_ws("/", F.lit(prefix), "sha256", base_name("path")).alias("archive_key"), "n_bytes")


def archive_original_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Copy every landing original to its content-addressed key; ledger read back."""
    run = run_folder(spark, "originals")
    archives = landing(spark, root)
    to_copy = archives.select(archive_key_column().alias("archive_key"), "content")
    stage(copy_objects(to_copy, "archive_key", f"{run}/store"), f"{run}/copied")
    return stage(archive_keys(archives), f"{run}/ledger")


def archived_originals_check(spark: SparkSession, root: str,
                             bucket: str = LANDING_BUCKET) -> DataFrame:
    """Whether each landing original has a content-addressed copy of the right size."""
    expected = archive_keys(landing(spark, root)).select(
        F.col("source").alias("path"), "archive_key", "n_bytes")
    present = read_table(spark, root, "stored_objects") \
        .where((F.col("bucket") == bucket) & F.col("object_key").startswith(ARCHIVE_PREFIX + "/")) \
        .groupBy(F.col("object_key").alias("archive_key")).agg(F.max("size").alias("size"))
    j = expected.join(present, "archive_key", "left")
    return j.select("path", "archive_key", F.col("size").isNotNull().alias("archived"),
                    F.coalesce(F.col("size") == F.col("n_bytes"), F.lit(False)).alias("size_ok"))


def member_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and ragged CSV records per '.csv' member of every accepted archive."""
    archives = landing(spark, root)
    entries = archive_entries(archives, verify=True)
    accepted = entries.where(F.col("reason").isNull()).select("path").distinct()
    return csv_member_counts(join_small(archives, accepted, "path", "left_semi"))


def announced_archives(spark: SparkSession, root: str) -> DataFrame:
    """Landing archives named by a qualifying notification, each once."""
    announced = filter_landing_objects(spark, root).select(
        F.concat_ws("/", "bucket", "object_key").alias("path"))
    return join_small(landing(spark, root), announced.distinct(), "path", "left_semi")


def unzip_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Extraction job: announced, valid archives extracted into the CSV zone.

    Rejected archives go to a rejects table and write nothing; announced keys
    with no stored archive are recorded as well. Returns one row per member with
    its target, digest and whether it was extracted or superseded.
    """
    run = run_folder(spark, "unzip")
    return extraction(spark, root, run)["members"]


def extraction(spark: SparkSession, root: str, run: str) -> dict[str, DataFrame]:
    """Run the extraction job into ``run``; returns its stored outputs by name."""
    announced = filter_landing_objects(spark, root).select(
        F.concat_ws("/", "bucket", "object_key").alias("path"))
    missing = stage(announced.join(landing(spark, root).select("path"), "path", "left_anti"),
                    f"{run}/announced_missing")
    out = extract_archives(announced_archives(spark, root), run)
    out["announced_missing"] = missing
    return out
