"""Extraction of archives that no notification announced, into a CSV zone already in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepress.operators.extract import (
    accepted_members, archive_problems, copy_objects, resolve_targets, storage_key, write_winners,
)
from lakepress.plans.archive_jobs import landing
from lakepress.session import join_small, read_table, run_folder, stage
from lakepress.sources.archives import archive_entries
from lakepress.sources.events import event_records

RANK = ("modification_time", "path", "member_index")


def announced_uploads(events: DataFrame) -> DataFrame:
    """Paths of the archives whose multipart upload was announced."""
    key = F.col("object_key")
    return event_records(events).where(
        F.col("error").isNull() & (F.col("event_name") == "ObjectCreated:CompleteMultipartUpload")
        & key.startswith("data/") & key.endswith(".zip")).select(F.concat_ws("/", "bucket", "object_key").alias("path")).distinct()


def extract_into_zone(archives: DataFrame, in_place: DataFrame | None, zone: str, run: str) -> tuple[DataFrame, DataFrame]:
    """Extract ``archives`` into ``zone`` where they are newer than the files in place.

    ``in_place`` lists the zone's files (target, modification_time, path, member_index of
    the entries they came from). Returns one row per target of the archives with the
    entry it holds afterwards and its ``status`` ('kept', 'replaced' or 'added'), and the new list
    of the whole zone. Rejected archives are copied to ``quarantine`` and write nothing.
    """
    entries = stage(archive_entries(archives, verify=True), f"{run}/entries")
    rejects = stage(archive_problems(entries), f"{run}/rejects")
    bad = join_small(archives, rejects.select("path"), "path", "left_semi").withColumn("_key", storage_key("path"))
    stage(copy_objects(bad, "_key", f"{run}/quarantine"), f"{run}/quarantined")
    fresh = resolve_targets(accepted_members(entries)).where("winner").select("target", *RANK, "member", "size")
    old = F.struct(*[F.col(f"_old.{c}") for c in RANK])
    if in_place is None:
        compared = fresh.withColumn("status", F.lit("added"))
    else:
        rows = fresh.join(in_place.select("target", F.struct(*RANK).alias("_old")), "target", "left")
        kept = F.coalesce(old >= F.struct(*RANK), F.lit(False))
        compared = rows.select("target", *[F.when(kept, F.col(f"_old.{c}")).otherwise(F.col(c)).alias(c) for c in RANK],
                               "member", "size", F.when(kept, "kept").when(F.col("_old").isNotNull(), "replaced")
                               .otherwise("added").alias("status"))
    compared = stage(compared, f"{run}/compared")
    winners = compared.where("status != 'kept'").withColumn("winner", F.lit(True))
    stage(write_winners(archives, winners, zone), f"{run}/ledger")
    files = compared.select("target", *RANK)
    if in_place is not None:
        files = files.unionByName(in_place.join(compared.select("target"), "target", "left_anti").select("target", *RANK))
    return compared, stage(files, f"{run}/files")


def backfill_missed_archives(spark: SparkSession, root: str) -> DataFrame:
    """Targets of the archives that multipart notifications missed, and what extracting them changed."""
    run = run_folder(spark, "backfill")
    archives = landing(spark, root)
    announced = stage(announced_uploads(read_table(spark, root, "object_events")), f"{run}/announced")
    known = join_small(archives, announced, "path", "left_semi")
    _, in_place = extract_into_zone(known, None, f"{run}/zone", f"{run}/first")
    missed = join_small(archives, announced, "path", "left_anti")
    report, _ = extract_into_zone(missed, in_place, f"{run}/zone", f"{run}/missed")
    return report.select("target", F.col("path").alias("archive"), "member_index", "status")
