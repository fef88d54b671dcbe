"""Archive queries and jobs against a brute-force walk of the same archives."""

from __future__ import annotations

import hashlib
import os

import pytest

from lakepress.plans import archive_jobs as AJ
from tests import archive_reference as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_scan_archives(spark, root):
    got = {r.path: (r.n_bytes, r.is_zip) for r in AJ.scan_archives(spark, root).collect()}
    want = {a["path"]: (len(a["content"] or b""), ref.directory(a["content"]) is not None)
            for a in ref.load(root) if a["path"].endswith(".zip")}
    assert got == want


def test_list_members(spark, root):
    got = sorted(tuple(r) for r in AJ.list_members(spark, root).collect())
    want = []
    for a in ref.load(root):
        for i, info in enumerate(ref.directory(a["content"]) or []):
            want.append((a["path"], i, info.orig_filename, info.orig_filename.endswith("/"),
                         info.compress_size, info.file_size))
    assert got == sorted(want)


def test_quarantine(spark, root):
    got = {r.path: (r.reason, r.n_bytes) for r in AJ.quarantine_archives(spark, root).collect()}
    want = {}
    for a in ref.load(root):
        reason, _ = ref.check(a["content"])
        if reason:
            want[a["path"]] = (reason, len(a["content"] or b""))
    assert got == want


def test_member_targets(spark, root):
    got = {(r.archive, r.member_index): (r.member, r.target, r.winner, r.n_writers)
           for r in AJ.member_targets(spark, root).collect()}
    assert got == ref.targets(ref.load(root))


def test_extract_members_writes_exact_bytes(spark, root):
    ledger = AJ.extract_members(spark, root).collect()
    want = {t: (a, m) for (a, _), (m, t, w, _) in ref.targets(ref.load(root)).items() if w}
    assert {r.target: (r.archive, r.member) for r in ledger} == want
    contents = {a["path"]: a["content"] for a in ref.load(root)}
    import io
    import zipfile
    for r in ledger:
        data = zipfile.ZipFile(io.BytesIO(contents[r.archive])).read(r.member)
        assert r.size == len(data) and r.sha256 == hashlib.sha256(data).hexdigest()


def test_member_record_counts(spark, root):
    import csv
    import io
    import zipfile
    got = {(r.archive, r.member): (r.n_records, r.n_rejected)
           for r in AJ.member_record_counts(spark, root).collect()}
    want = {}
    for a in ref.load(root):
        reason, rows = ref.check(a["content"])
        if reason:
            continue
        zf = zipfile.ZipFile(io.BytesIO(a["content"]))
        for _, name, is_dir, _, _ in rows:
            if is_dir or not name.endswith(".csv"):
                continue
            try:
                text = zf.read(name).decode("utf-8").removeprefix("﻿")
            except UnicodeDecodeError:
                want[(a["path"], name)] = (0, 0)
                continue
            recs = [x for x in csv.reader(io.StringIO(text, newline="")) if x]
            width = len(recs[0]) if recs else 0
            good = sum(1 for x in recs[1:] if len(x) == width)
            want[(a["path"], name)] = (good, len(recs[1:]) - good)
    assert got == want


def test_unsafe_and_hidden_flags(spark, root):
    rows = AJ.unsafe_and_hidden_members(spark, root).collect()
    flags = {r.member: r.flag for r in rows}
    for member, flag in flags.items():
        if flag == "unsafe":
            assert member.startswith("/") or ".." in member.split("/")
        elif flag == "directory":
            assert member.endswith("/")
    assert all(not (m.endswith(".csv") and f == "not_csv") for m, f in flags.items())


def test_content_duplicates_and_originals(spark, root):
    archives = ref.load(root)
    by_sha: dict[str, list[str]] = {}
    for a in archives:
        by_sha.setdefault(hashlib.sha256(a["content"] or b"").hexdigest(), []).append(a["path"])
    want = {s: sorted(p) for s, p in by_sha.items() if len(p) >= 2}
    got = {r.sha256: list(r.paths) for r in AJ.archive_content_duplicates(spark, root).collect()}
    assert got == want
    ledger = AJ.archive_original_downloads(spark, root).collect()
    assert len(ledger) == len(archives)
    for r in ledger:
        assert r.archive_key == f"archive/{r.sha256}/{r.source.rsplit('/', 1)[-1]}"


def test_inventory(spark, root):
    got = {r.path: r for r in AJ.archive_inventory(spark, root).collect()}
    for a in ref.load(root):
        infos = ref.directory(a["content"])
        r = got[a["path"]]
        assert r.readable == (infos is not None)
        if infos is None:
            assert r.n_entries is None and r.stored_bytes is None
        else:
            assert r.n_entries == len(infos)
            assert r.expanded_bytes == sum(i.file_size for i in infos)


def test_unzip_on_arrival(spark, root):
    rows = AJ.unzip_on_arrival(spark, root).collect()
    statuses = {}
    for r in rows:
        statuses.setdefault(r.target, []).append(r.status)
    assert all(s.count("extracted") == 1 for s in statuses.values())


@pytest.mark.parametrize("query,sql", [
    (AJ.archive_content_duplicates, "ARCHIVE_CONTENT_DUPLICATES_SQL"),
    (AJ.archive_original_downloads, "ARCHIVE_ORIGINAL_DOWNLOADS_SQL"),
    (AJ.archived_originals_check, "ARCHIVED_ORIGINALS_CHECK_SQL"),
], ids=["archive_content_duplicates", "archive_original_downloads", "archived_originals_check"])
def test_matches_sql(spark, root, query, sql):
    from lakepress.plans import archive_sql
    from tests.compare import assert_same

    assert assert_same(query(spark, root), root, getattr(archive_sql, sql)) >= 0
