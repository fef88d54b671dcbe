"""Small hand-built inputs for the reading, extraction and notification rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from lakepress.operators import sinks
from lakepress.operators.extract import accepted_members, archive_problems, resolve_targets
from lakepress.sources.archives import archive_entries
from lakepress.sources.csv_files import CsvTokens

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def files_df(spark, items):
    rows = [(p, T0 + dt.timedelta(minutes=i), len(c), bytearray(c))
            for i, (p, c) in enumerate(items)]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_csv_rules(spark, tmp_path):
    # Made-up CSV files covering BOM, CRLF, quoting, ragged rows and bad encoding.
    items = [
        ("a.csv", b"\xef\xbb\xbfName,Country\r\nx,Kenya\r\n\"a \"\"b\"\", c\",\"Line\nBreak\"\r\n"),
        ("b.csv", b"Country,Name\nGermany,y\n3\n4,5,6\n,\n"),
        ("latin1.csv", "Name,Country\nCura\xe7ao,x\n".encode("latin-1")),
        ("header_only.csv", b"Name,Country\n"),
        ("empty.csv", b""),
        ("notes.txt", b"Name,Country\nq,r\n"),
    ]
    tokens = CsvTokens(files_df(spark, items), str(tmp_path))
    rows = {(r.path, r.record_no): (r.name, r.country)
            for r in tokens.by_name(["name", "country"]).collect()}
    assert rows == {
        ("a.csv", 1): ("x", "Kenya"),
        ("a.csv", 2): ('a "b", c', "Line\nBreak"),
        ("b.csv", 1): ("y", "Germany"),
        ("b.csv", 4): (None, None),
    }
    rejects = {(r.path, r.record_no): (r.reason, r.n_fields) for r in tokens.rejects().collect()}
    assert rejects == {("b.csv", 2): ("too_few", 1), ("b.csv", 3): ("too_many", 3),
                       ("latin1.csv", None): ("encoding", None)}
    ledger = {r.path: r for r in tokens.ledger().collect()}
    assert ledger["a.csv"].has_bom and ledger["a.csv"].crlf
    assert ledger["header_only.csv"].status == "header_only"
    assert ledger["empty.csv"].status == "empty"
    assert ledger["notes.txt"].status == "skipped_name"
    assert ledger["latin1.csv"].status == "not_utf8" and ledger["latin1.csv"].header is None


def test_conversion_refuses_missing_key_and_colliding_headers(spark, tmp_path):
    no_country = files_df(spark, [("a.csv", b"x,y\n1,2\n")])
    with pytest.raises(ValueError, match="country"):
        sinks.convert_files(spark, no_country, str(tmp_path / "f1"), str(tmp_path / "p1"),
                            str(tmp_path / "r1"), str(tmp_path / "w1"))
    clash = files_df(spark, [("a.csv", b"Order Id,order_id,Country\n1,2,K\n")])
    with pytest.raises(ValueError, match="two names"):
        sinks.convert_files(spark, clash, str(tmp_path / "f2"), str(tmp_path / "p2"),
                            str(tmp_path / "r2"), str(tmp_path / "w2"))
    assert not (tmp_path / "f1").exists() and not (tmp_path / "f2").exists()


def test_partition_values_survive(spark, tmp_path):
    values = ["Cote d'Ivoire", "A/B", "United Kingdom", "007", " Kenya", "Kenya ", "", None,
              "Trinidad & Tobago", "Curaçao"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, country string")
    path = str(tmp_path / "p")
    sinks.write_partitioned(df, path, ["country"])
    back = dict(sinks.read_partitioned(spark, path, sinks.as_table_schema(df.schema, ["country"]),
                                       df.columns).collect())
    assert back == {i: (v if v != "" else None) for i, v in enumerate(values)}


def test_archive_rules(spark):
    # Made-up archives: good, unsafe, corrupted, truncated, empty and not a ZIP at all.
    inner = zip_bytes({"x.csv": b"h\n2\n"})
    good = zip_bytes({"dir/": b"", "dir/a.csv": b"h\n1\n", "notes.txt": b"n",
                      "inner.zip": inner, "x.gz": b"\x1f\x8b..."})
    unsafe = zip_bytes({"ok.csv": b"h\n", "../x.csv": b"h\n"})
    absolute = zip_bytes({"/x.csv": b"h\n"})
    crc = bytearray(zip_bytes({"c.csv": b"h\n" + b"9" * 200}))
    pos = crc.find(b"PK\x03\x04")
    crc[pos + 14] ^= 0xFF  # flip a byte of the stored checksum in the local header
    cd = crc.find(b"PK\x01\x02")
    crc[cd + 16] ^= 0xFF  # and in the central directory
    items = [("b/good.zip", good), ("b/unsafe.zip", unsafe), ("b/abs.zip", absolute),
             ("b/crc.zip", bytes(crc)), ("b/trunc.zip", good[: len(good) // 2]),
             ("b/zero.zip", b""), ("b/html.zip", b"<html>error</html>"),
             ("b/none.zip", zip_bytes({})), ("b/later.zip", zip_bytes({"dir/a.csv": b"h\n3\n"}))]
    entries = archive_entries(files_df(spark, items), verify=True)
    problems = {r.path: r.reason for r in archive_problems(entries).collect()}
    assert problems == {"b/unsafe.zip": "unsafe_path", "b/abs.zip": "unsafe_path",
                        "b/crc.zip": "corrupt", "b/trunc.zip": "unreadable",
                        "b/zero.zip": "empty", "b/html.zip": "unreadable"}
    targets = {(r.path, r.member): (r.target, r.winner, r.n_writers)
               for r in resolve_targets(accepted_members(entries)).collect()}
    assert ("b/good.zip", "dir/") not in targets
    assert targets[("b/good.zip", "dir/a.csv")] == ("data/csv/dir/a.csv", False, 2)
    assert targets[("b/later.zip", "dir/a.csv")] == ("data/csv/dir/a.csv", True, 2)
    digest = {r.member: r.sha256 for r in entries.where(F.col("path") == "b/good.zip").collect()}
    assert digest["inner.zip"] == hashlib.sha256(inner).hexdigest()
    assert digest["x.gz"] == hashlib.sha256(b"\x1f\x8b...").hexdigest()


def test_landing_stream_ingests_each_archive_once(spark, tmp_path):
    from lakepress.streaming.extraction import ArchiveRegistry, ingest_stream
    from lakepress.streaming.sources import landing_stream

    # Made-up landing bucket: two exports arriving in two rounds, one member name shared.
    landing = tmp_path / "landing" / "bkt" / "data"
    landing.mkdir(parents=True)
    (landing / "a.zip").write_bytes(zip_bytes({"Kenya sales.csv": b"Country,Units\nKenya,2\n"}))
    root, table = str(tmp_path / "job"), "sale_lake.edge_stream"
    ingest_stream(landing_stream(spark, str(tmp_path / "landing"), with_bytes=False),
                  str(tmp_path / "ckpt"), root, table)
    (landing / "b.zip").write_bytes(zip_bytes({"Kenya sales.csv": b"Country,Units\nKenya,5\n",
                                               "Peru sales.csv": b"Country,Units\nPeru,1\n"}))
    for _ in range(2):
        ingest_stream(landing_stream(spark, str(tmp_path / "landing"), with_bytes=False),
                      str(tmp_path / "ckpt"), root, table)
    rows = sorted((r.country, r.units) for r in spark.table(table).collect())
    assert rows == [("Kenya", "5"), ("Peru", "1")]
    members = ArchiveRegistry(spark, root).members().collect()
    assert sorted((r.member, r.status) for r in members) == [
        ("Kenya sales.csv", "extracted"), ("Kenya sales.csv", "superseded"),
        ("Peru sales.csv", "extracted")]


def test_archives_read_by_path_match_rows(spark, tmp_path):
    from lakepress.operators.extract import extract_archives

    # Made-up landing objects, once as whole-file rows and once as stored files.
    items = [("a.zip", zip_bytes({"x.csv": b"h\n1\n", "d/": b""})),
             ("b.zip", zip_bytes({"x.csv": b"h\n2\n", "../y.csv": b"h\n"})),
             ("c.zip", b"not a zip"), ("e.zip", b"")]
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, data in items:
        (landing / name).write_bytes(data)
    listing = spark.read.format("binaryFile").load(str(landing)) \
        .select("path", F.col("modificationTime").alias("modification_time"), "length")
    by_path = extract_archives(listing, str(tmp_path / "p"))
    rows = files_df(spark, [(f"file:{landing}/{n}", d) for n, d in items])
    by_rows = extract_archives(rows, str(tmp_path / "r"))
    def key(df):
        return sorted((r.path.rsplit("/", 1)[-1], r.reason) for r in df.collect())
    # A file listing leaves out zero-byte objects; the listing reconciliation reports those.
    assert key(by_rows["rejects"]) == [
        ("b.zip", "unsafe_path"), ("c.zip", "unreadable"), ("e.zip", "empty")]
    assert key(by_path["rejects"]) == key(by_rows["rejects"])[:2]
    assert [(r.target, r.sha256) for r in by_path["ledger"].collect()] == \
        [(r.target, r.sha256) for r in by_rows["ledger"].collect()]
    assert (tmp_path / "p" / "zone" / "data" / "csv" / "x.csv").read_bytes() == b"h\n1\n"
    assert (tmp_path / "p" / "quarantine").exists()
