"""Archives inside archives, compared with a plain recursive reader."""

from __future__ import annotations

import datetime
import hashlib
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from lakepress.operators.nested import extract_nested
from lakepress.plans.archive_jobs import extract_nested_exports
from tests.archive_reference import check, load


def zipped(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, content in members.items():
            z.writestr(zipfile.ZipInfo(name), content)
    return out.getvalue()


def unpacked(content: bytes, place=(), inside=()):
    """(files, rejects) of an archive and all inside it, one after the other."""
    reason, rows = check(content)
    if reason:
        return [], [(place, reason)]
    files, rejects, inside = [], [], {*inside, content}
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        infos = z.infolist()
    for i, name, is_dir, size, digest in rows:
        if is_dir:
            continue
        files.append((name, (*place, i), size, digest))
        if name.endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                inner = z.read(infos[i])
            if inner not in inside:
                more = unpacked(inner, (*place, i), inside)
                files, rejects = files + more[0], rejects + more[1]
    return files, rejects


def expected(archives: list[dict]):
    best, rejects = {}, set()
    for a in archives:
        files, bad = unpacked(a["content"])
        rejects |= {(a["path"], place, reason) for place, reason in bad}
        for name, place, size, digest in files:
            rank = (a["modification_time"], a["path"], len(place), place)
            best[name] = max(best.get(name, (rank,)), (rank, size, digest))
    return {(f"data/csv/{n}", r[1], r[3], size, digest) for n, (r, size, digest) in best.items()}, rejects


# Made-up archives: copies, bad ones inside good ones, and names met on several levels.
LEAF = zipped({"x.csv": b"a\n1\n", "deep/é.csv": b"a\n2\n", "folder/": b""})
TWIN = zipped({"one.zip": LEAF, "two.zip": LEAF, "x.csv": b"a\n3\n"})
ARCHIVES = {
    "a.zip": zipped({"x.csv": b"old", "in/twin.zip": TWIN, "again.zip": TWIN,
                     "first.zip": zipped({"second.zip": zipped({"third.csv": b"a\n4\n"})})}),
    "b.zip": zipped({"in/bad.zip": b"no archive", "none.zip": b"", "UPPER.ZIP": LEAF, "up.zip": zipped({"../x.csv": b""})}),
    "c.zip": zipped({"only.csv": b"first", "in/twin.zip": b"replaced by no archive"}),
    "d.dat": zipped({"leaf.zip": LEAF, "empty.zip": zipped({})}),
    "e.zip": b"", "f.zip": zipped({"again.zip": TWIN})[:100],
}


@pytest.mark.parametrize("stored", [False, True])
def test_every_level_is_extracted(spark, tmp_path, stored):
    day = datetime.datetime(2026, 1, 1)
    rows = [{"path": f"{tmp_path}/{n}", "modification_time": day + datetime.timedelta(i % 3), "content": c}
            for i, (n, c) in enumerate(ARCHIVES.items())]
    for r in rows:
        with open(r["path"], "wb") as f:
            f.write(r["content"])
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "path string, modification_time timestamp, content binary")
    got = extract_nested(df.drop("content") if stored else df, f"{tmp_path}/run")
    ledger, rejects = expected(rows)
    assert {(r.target, r.archive, tuple(r.place), r.size, r.sha256) for r in got["ledger"].collect()} == ledger
    assert {(r.archive, tuple(r.place), r.reason) for r in got["rejects"].collect()} == rejects
    assert len(rejects) == 6 and max(len(place) for _, _, place, _, _ in ledger) == 3
    for target, _, _, _, digest in ledger:
        with open(os.path.join(got["zone"], target), "rb") as f:
            assert hashlib.sha256(f.read()).hexdigest() == digest
    none = extract_nested(df.where("false"), f"{tmp_path}/none")
    assert none["ledger"].isEmpty() and none["rejects"].isEmpty()


def test_copies_of_copies_do_not_multiply(spark, tmp_path):
    content = zipped({"x.csv": b"x"})
    for _ in range(6):  # 8**6 paths lead to the file
        content = zipped({f"{i}.zip": content for i in range(8)})
    df = spark.createDataFrame([("a.zip", content)], "path string, content binary").withColumn(
        "modification_time", F.to_timestamp(F.lit("2026-01-01")))
    got = {r.target: r.place for r in extract_nested(df, f"{tmp_path}/run")["ledger"].collect()}
    assert len(got) == 9 and got["data/csv/x.csv"] == [7] * 6 + [0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_archives(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {(r.target, r.archive, tuple(r.place), r.size, r.sha256) for r in extract_nested_exports(spark, root).collect()}
    assert got == expected([{**a, "content": a["content"]} for a in load(root)])[0]
