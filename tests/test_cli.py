"""The command-line conversion job over files on disk."""

from __future__ import annotations

from lakepress.__main__ import main


def test_convert_job(spark, tmp_path):
    src = tmp_path / "csv"
    src.mkdir()
    # Made-up sales rows in two header layouts.
    (src / "a.csv").write_bytes(b"Region,Country,Units\nEurope,France,3\nAsia,Japan,4\n")
    (src / "b.csv").write_bytes(b"country,units,region\nFrance,5,Europe\n,6,Asia\n")
    rc = main(["convert", "--source_path", str(src), "--target_path", str(tmp_path / "flat"),
               "--partition_path", str(tmp_path / "parts"), "--table", "sale_lake.cli_test"])
    assert rc == 0
    rows = {(r.country, r.units) for r in spark.table("sale_lake.cli_test").collect()}
    assert rows == {("France", "3"), ("Japan", "4"), ("France", "5"), (None, "6")}
