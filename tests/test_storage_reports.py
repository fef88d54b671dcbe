"""Bucket-listing reports against their reference SQL."""

from __future__ import annotations

import os

import pytest

from lakepress.plans import storage_reports as SR
from lakepress.plans import storage_sql as SS
from tests.compare import assert_same

CASES = [
    (SR.partition_file_stats, SS.PARTITION_FILE_STATS_SQL),
    (SR.storage_usage_by_prefix, SS.STORAGE_USAGE_BY_PREFIX_SQL),
    (SR.multipart_objects, SS.MULTIPART_OBJECTS_SQL),
    (SR.stale_temp_objects, SS.STALE_TEMP_OBJECTS_SQL),
    (SR.reconcile_listing_with_archives, SS.RECONCILE_LISTING_WITH_ARCHIVES_SQL),
    (SR.catalog_variant_partitions, SS.CATALOG_VARIANT_PARTITIONS_SQL),
    (SR.deprecate_missing, SS.DEPRECATE_MISSING_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, table_set, query, sql):
    root = os.path.join(data_dir, table_set)
    assert assert_same(query(spark, root), root, sql) > 0


def test_registry_marks_without_dropping(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    registered = spark.read.parquet(f"{root}/catalog_partitions.parquet")
    status = SR.deprecate_missing(spark, root)
    marked = SR.marked_registry(registered, status)
    assert marked.count() == registered.count()
    states = {r.location: r.state for r in marked.collect()}
    for r in status.collect():
        if r.status == "deprecated":
            assert states[r.location] == "DEPRECATED"
        elif r.status == "active":
            assert states[r.location] == "ACTIVE"
