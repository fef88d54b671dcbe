"""Streaming extraction and ingestion of landing archives.

Archives (or the notifications announcing them) arrive in micro-batches. Each
batch validates its new archives, records their members in a member registry
(Parquet, one folder per batch id) and resolves the targets it touches against
every registered member of those targets, so the member of the latest archive
wins whatever order archives arrive in. Only members that win at that point
are written; a later winner overwrites the file of an earlier one. After a
batch that wrote something, the files it wrote are converted and the catalog
view refreshed (see :mod:`lakepress.streaming.conversion`).

A replayed batch rewrites its own registry folder and the same files, so it
changes nothing; archives already in the registry are never extracted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepress.operators.extract import (
    accepted_members, archive_problems, copy_objects, resolve_targets, storage_key, target_of,
    write_winners,
)
from lakepress.plans.event_reports import landing_objects, rejected_messages
from lakepress.plans.flow import table_totals
from lakepress.session import join_small
from lakepress.sources.archives import archive_entries
from lakepress.sources.events import event_records
from lakepress.streaming.conversion import IncrementalTable
from lakepress.streaming.jobs import _exists, _start


class ArchiveRegistry:
    """Member registry, rejects and CSV zone of one streaming extraction."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.entries = f"{self.root}/registry"
        self.rejects = f"{self.root}/rejects"
        self.zone = f"{self.root}/zone"

    def known_archives(self, before_batch: int) -> DataFrame | None:
        if not _exists(self.spark, self.entries):
            return None
        return self.spark.read.parquet(self.entries) \
            .where(F.col("batch_id") < before_batch).select("path").distinct()

    def extract(self, archives: DataFrame, batch_id: int) -> int:
        """Validate and extract new ``archives``; returns the number of files written."""
        known = self.known_archives(batch_id)
        if known is not None:
            archives = join_small(archives, known, "path", "left_anti")
        folder = f"{self.entries}/batch_id={batch_id}"
        archive_entries(archives, verify=True).write.mode("overwrite").parquet(folder)
        entries = self.spark.read.parquet(folder)
        rejects = archive_problems(entries)
        rejects.write.mode("overwrite").parquet(f"{self.rejects}/batch_id={batch_id}")
        bad = join_small(archives, rejects.select("path"), "path", "left_semi")
        copy_objects(bad.withColumn("quarantine_key", storage_key("path")), "quarantine_key",
                     f"{self.root}/quarantine").write.mode("overwrite") \
            .parquet(f"{self.root}/quarantined/batch_id={batch_id}")
        touched = accepted_members(entries).select(target_of("member").alias("_t")).distinct()
        everything = self.spark.read.parquet(self.entries).where(F.col("batch_id") <= batch_id)
        rivals = join_small(accepted_members(everything).drop("batch_id")
                            .withColumn("_t", target_of("member")), touched, "_t", "left_semi")
        targets = resolve_targets(rivals.drop("_t"))
        fresh = targets.join(entries.select("path").distinct(), "path", "left_semi")
        written = write_winners(archives, fresh, self.zone)
        written.write.mode("overwrite").parquet(f"{self.root}/ledger/batch_id={batch_id}")
        return self.spark.read.parquet(f"{self.root}/ledger/batch_id={batch_id}").count()

    def ledger(self, batch_id: int) -> DataFrame:
        """Files written by one batch."""
        return self.spark.read.parquet(f"{self.root}/ledger/batch_id={batch_id}")

    def ledgers(self, up_to: int) -> DataFrame:
        """Files written by all batches up to ``up_to``, with their batch id."""
        return self.spark.read.parquet(f"{self.root}/ledger").where(F.col("batch_id") <= up_to)

    def members(self) -> DataFrame:
        """Every member seen so far with its target, digest and final status."""
        everything = self.spark.read.parquet(self.entries)
        targets = resolve_targets(accepted_members(everything).drop("batch_id"))
        return targets.select(
            F.col("path").alias("archive"), "member_index", "member", "target", "size", "sha256",
            F.when(F.col("winner"), "extracted").otherwise("superseded").alias("status"))


def ingest_stream(archives: DataFrame, checkpoint: str, root: str, table: str) -> None:
    """Extract and convert landing archives as they arrive (whole-file rows).

    After each batch that wrote files, only those files are converted and the
    catalog view ``table`` is refreshed (see :mod:`lakepress.streaming.conversion`).
    """
    spark = archives.sparkSession
    registry = ArchiveRegistry(spark, root)
    output = IncrementalTable(spark, f"{root}/table", table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        zips = batch.where(F.regexp_extract("path", r"^[^/]*/(.*)$", 1).endswith(".zip"))
        if registry.extract(zips, batch_id):
            output.convert(registry.zone, registry.ledger(batch_id), registry.ledgers(batch_id),
                           batch_id)

    _start(archives.writeStream.foreachBatch(handle), checkpoint)


def ingested_totals(spark: SparkSession, table: str) -> DataFrame:
    """Per-country totals of the table a streaming ingestion keeps current."""
    return table_totals(spark, table)


def extract_from_events_stream(events: DataFrame, landing: DataFrame, checkpoint: str,
                               root: str, table: str | None = None) -> None:
    """Extract each announced landing archive once, as notifications arrive.

    ``landing`` is the (static) table of stored archives; a notification batch
    selects the archives its qualifying records name.
    """
    spark = events.sparkSession
    registry = ArchiveRegistry(spark, root)
    output = IncrementalTable(spark, f"{root}/table", table) if table else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejected_messages(batch).write.mode("overwrite") \
            .parquet(f"{root}/dead_letters/batch_id={batch_id}")
        announced = landing_objects(event_records(batch)).select(
            F.concat_ws("/", "bucket", "object_key").alias("path"))
        archives = join_small(landing, announced.distinct(), "path", "left_semi")
        if registry.extract(archives, batch_id) and output is not None:
            output.convert(registry.zone, registry.ledger(batch_id), registry.ledgers(batch_id),
                           batch_id)

    _start(events.writeStream.foreachBatch(handle), checkpoint)
