"""Stored archives are checked and extracted member by member, with the results of whole-file rows."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from lakepress.operators.extract import accepted_members, extract_archives, resolve_targets
from lakepress.sources.archives import archive_entries, deal_members


def test_stored_archives_equal_whole_file_rows(spark, tmp_path):
    many = io.BytesIO()
    with zipfile.ZipFile(many, "w", zipfile.ZIP_DEFLATED) as z:
        for i in range(60):  # made-up members of very different sizes
            z.writestr(f"{i} sales.csv", f"a,b\n{i},x\n" * (1 + i * i))
    other = io.BytesIO()
    with zipfile.ZipFile(other, "w") as z:
        z.writestr("1 sales.csv", "newer")
        z.writestr("folder/", "")
    broken = bytearray(other.getvalue())
    broken[broken.index(b"newer")] ^= 1
    unsafe = io.BytesIO()
    with zipfile.ZipFile(unsafe, "w") as z:
        z.writestr("../x.csv", "x")
    contents = {"a.zip": many.getvalue(), "b.zip": other.getvalue(), "c.zip": bytes(broken), "d.zip": b"",
                "e.zip": b"no archive", "f.zip": unsafe.getvalue()}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rows = spark.createDataFrame([(f"{tmp_path}/{n}", len(c), bytearray(c)) for n, c in contents.items()],
                                 "path string, length bigint, content binary").withColumn(
        "modification_time", F.to_timestamp(F.lit("2026-01-01")))
    stored = rows.drop("content")
    order = lambda df: sorted(map(str, df.drop("entry_error").collect()))
    assert order(archive_entries(stored, verify=True)) == order(archive_entries(rows, verify=True))

    a, b = (extract_archives(df, f"{tmp_path}/{name}") for df, name in ((rows, "rows"), (stored, "stored")))
    assert order(a["ledger"]) == order(b["ledger"]) and a["ledger"].count() == 60
    assert (tmp_path / "stored/zone/data/csv/1 sales.csv").read_text() == "newer"

    members = resolve_targets(accepted_members(archive_entries(stored.where(F.col("path").endswith("a.zip")), verify=True)))
    dealt = deal_members(members.select("path", "member_index", "size")).groupBy(F.spark_partition_id()).agg(
        F.sum("size").alias("size")).collect()
    total = sum(r["size"] for r in dealt)
    assert len(dealt) > 3 and max(r["size"] for r in dealt) < total / 2
