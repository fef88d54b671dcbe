"""Download-request checks against SQL, and fetching through a stand-in opener."""

from __future__ import annotations

import hashlib
import io
import os
import urllib.error

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from lakepress.operators.fetch import fetch_urls, split_ledger
from lakepress.plans import fetch_jobs as FJ
from lakepress.plans import fetch_sql as FS
from tests.compare import assert_same


@pytest.mark.parametrize("table_set", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("query,sql", [
    (FJ.validate_fetch_manifest, FS.VALIDATE_FETCH_MANIFEST_SQL),
    (FJ.target_write_conflicts, FS.TARGET_WRITE_CONFLICTS_SQL),
], ids=["validate_fetch_manifest", "target_write_conflicts"])
def test_matches_sql(spark, data_dir, table_set, query, sql):
    root = os.path.join(data_dir, table_set)
    assert_same(query(spark, root), root, sql) >= 0


class _Response(io.BytesIO):
    status = 200


def fake_opener(url, timeout, headers):
    # Stand-in for the network: made-up bodies for made-up hosts.
    if "missing" in url:
        raise urllib.error.HTTPError(url, 404, "not found", {}, None)
    return _Response(("body of " + url).encode())


def test_fetch_stores_bodies_and_reports_errors(spark, tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    manifest = spark.createDataFrame([
        (1, "https://a.example.test/x.zip", "bucket/data/x.zip"),
        (2, "https://a.example.test/missing.zip", "bucket/data/y.zip"),
        (3, "htps:/broken", "bucket/data/z.zip"),
    ], "request_id bigint, url string, target string") \
        .withColumn("requested_at", F.current_timestamp())
    landing = str(tmp_path / "landing")
    ledger = fetch_urls(manifest, landing, opener=fake_opener, parallelism=2).collect()
    by_id = {r.request_id: r for r in ledger}
    assert set(by_id) == {1, 2}
    body = b"body of https://a.example.test/x.zip"
    assert by_id[1].sha256 == hashlib.sha256(body).hexdigest() and by_id[1].n_bytes == len(body)
    assert open(os.path.join(landing, "bucket/data/x.zip"), "rb").read() == body
    assert by_id[2].http_status == 404 and by_id[2].error == "HTTP 404"
    assert not os.path.exists(os.path.join(landing, "bucket/data/y.zip"))
    stored, failed = split_ledger(spark.createDataFrame(ledger))
    assert stored.count() == 1 and failed.count() == 1


def test_fetch_file_urls_with_the_default_opener(spark, tmp_path):
    # A made-up export served from the local disk through a file:// URL.
    source = tmp_path / "export.zip"
    source.write_bytes(b"PK\x05\x06" + b"\x00" * 18)
    manifest = spark.createDataFrame(
        [(1, f"file://{source}", "bucket/data/export.zip"),
         (2, f"file://{tmp_path}/missing.zip", "bucket/data/missing.zip")],
        "request_id bigint, url string, target string") \
        .withColumn("requested_at", F.current_timestamp())
    landing = str(tmp_path / "landing")
    by_id = {r.request_id: r for r in fetch_urls(manifest, landing).collect()}
    assert by_id[1].error is None and by_id[1].http_status is None
    assert by_id[1].sha256 == hashlib.sha256(source.read_bytes()).hexdigest()
    assert open(os.path.join(landing, "bucket/data/export.zip"), "rb").read() == \
        source.read_bytes()
    assert by_id[2].error is not None and by_id[2].n_bytes is None
