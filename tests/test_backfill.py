"""Archives that no notification announced, against a plain walk of all archives."""

from __future__ import annotations

import os

import pytest

from lakepress.plans import backfill
from lakepress.plans.archive_jobs import landing
from lakepress.session import read_table
from tests import archive_reference as ref


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_backfill_equals_all_archives_in_order(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    announced = {r.path for r in backfill.announced_uploads(read_table(spark, root, "object_events")).collect()}
    every = ref.targets(ref.load(root))
    best = {target: key for key, (_, target, winner, _) in every.items() if winner}
    known = {target for (path, _), (_, target, _, _) in every.items() if path in announced}
    want = sorted({(target, *best[target], "kept" if best[target][0] in announced else "replaced" if target in known else "added")
                   for (path, _), (_, target, _, _) in every.items() if path not in announced})
    assert sorted(map(tuple, backfill.backfill_missed_archives(spark, root).collect())) == want and want


def test_second_extraction_finds_nothing_to_write(spark, data_dir, tmp_path):
    archives = landing(spark, os.path.join(data_dir, "odd"))
    first, files = backfill.extract_into_zone(archives, None, f"{tmp_path}/zone", f"{tmp_path}/1")
    again, _ = backfill.extract_into_zone(archives, files, f"{tmp_path}/zone", f"{tmp_path}/2")
    assert first.where("status = 'added'").count() == again.where("status = 'kept'").count() == again.count() > 0
    assert spark.read.parquet(f"{tmp_path}/2/ledger").isEmpty()
