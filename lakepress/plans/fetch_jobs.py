"""Download jobs over the URL manifest: request checks, write conflicts, the fetch
itself and the split of its ledger into stored downloads and failures.

Each takes ``(spark, root)`` with ``root`` holding ``fetch_manifest.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepress.operators.fetch import fetch_urls, request_status, split_ledger
from lakepress.session import read_table, run_folder, stage


def manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_manifest")


def validate_fetch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every download request before anything is fetched."""
    return request_status(manifest(spark, root)).select("request_id", "status", "insecure")


def target_write_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Targets that several requests would write, with the request that wins."""
    m = manifest(spark, root).where(F.col("target").isNotNull() & (F.col("target") != ""))
    g = m.groupBy("target").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("url").alias("n_urls"),
        F.max(F.struct("requested_at", "request_id")).alias("w"),
        F.max("requested_at").alias("last_requested_at"))
    return g.where(F.col("n_requests") >= 2).select(
        "target", "n_requests", "n_urls", F.col("w.request_id").alias("winner_request_id"),
        "last_requested_at")


def fetch_to_landing(spark: SparkSession, root: str, opener=None) -> DataFrame:
    """Download every accepted request to its target; the fetch ledger, read back."""
    run = run_folder(spark, "fetch")
    ledger = fetch_urls(manifest(spark, root), f"{run}/landing", opener=opener)
    return stage(ledger, f"{run}/ledger")


def check_fetch_status(spark: SparkSession, root: str, fail: bool = False,
                       opener=None) -> DataFrame:
    """Failed downloads of a fetch run (or an error when ``fail`` and any failed)."""
    ledger = fetch_to_landing(spark, root, opener=opener)
    _, failures = split_ledger(ledger)
    if fail and failures.limit(1).count():
        raise RuntimeError("downloads failed; see the fetch ledger")
    return failures
