"""Awkward but legal inputs: odd line ends, long fields, hidden names, repeated runs."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from lakepress.__main__ import main
from lakepress.functions import filebytes
from lakepress.functions.text import partition_value_of_key
from lakepress.operators.fetch import fetch_urls


def records(content: bytes):
    return list(filebytes.scan_csv(filebytes.stream_opener(content))[-1])


def test_carriage_return_inside_a_field_ends_no_record():
    assert records(b"a,b\r\n1\r2,3\r\n\"x\r\ny\",z\r\n") == [["1\r2", "3"], ["x\r\ny", "z"]]


def test_long_fields_and_an_unclosed_quote_are_read():
    long = b"x" * 300_000
    assert records(b"a,b\n" + long + b",1\n\"open," + long) == [
        [long.decode(), "1"], ["open," + long.decode()]]


def test_header_longer_than_one_read():
    name = "n" * (filebytes.CHUNK + 10)
    status, _, crlf, line, header, _ = filebytes.scan_csv(
        filebytes.stream_opener(f"{name},b\r\n1,2\r\n".encode()))
    assert (status, crlf, line, header) == ("ok", True, f"{name},b", [name, "b"])


def test_appending_twice_keeps_both_sinks_equal(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_bytes(b"Country,Units\nFrance,3\n")  # made-up rows
    for _ in range(2):
        assert main(["convert", "--source_path", str(tmp_path / "csv"), "--target_path", str(tmp_path / "flat"),
                     "--partition_path", str(tmp_path / "parts"), "--mode", "append"]) == 0
    assert spark.read.parquet(str(tmp_path / "flat")).count() == 2
    assert spark.read.parquet(str(tmp_path / "parts")).count() == 2


def test_partition_value_is_the_first_in_the_key(spark):
    df = spark.createDataFrame([("data/country=Peru/country=Chile.parquet",)], "k string")
    assert df.select(partition_value_of_key("k")).first()[0] == "Peru"


def test_short_and_escaping_downloads_store_nothing(spark, tmp_path):
    class Short(io.BytesIO):
        status, headers = 200, {"Content-Length": "10"}

    def opener(url, timeout, headers):  # stands in for a server that drops the connection
        return Short(b"cut")

    manifest = spark.createDataFrame(
        [(1, "https://h/a.zip", "b/a.zip"), (2, "https://h/b.zip", "b/../../out.zip")],
        "request_id bigint, url string, target string").withColumn("requested_at", F.current_timestamp())
    ledger = fetch_urls(manifest, str(tmp_path / "landing"), opener=opener).collect()
    assert len(ledger) == 2 and all(r.error for r in ledger)
    assert not [p for p in tmp_path.rglob("*") if p.is_file()]
