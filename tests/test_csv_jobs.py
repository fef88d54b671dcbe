"""CSV reading, rejects, ledger and layouts against an independent RFC 4180 splitter."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from lakepress.plans import csv_jobs as CJ
from tests.csv_reference import read_file


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def files(root):
    return pq.read_table(f"{root}/csv_files.parquet").to_pylist()


def test_read_by_name_matches_reference(spark, root, files):
    df = CJ.read_csv_by_name(spark, root)
    cols = df.columns
    assert cols[:2] == ["path", "record_no"]
    got = sorted(tuple(r) for r in df.collect())
    want = []
    for f in files:
        status, header, data = read_file(f["path"], f["content"])
        for record_no, fields in data:
            if len(fields) != len(header):
                continue
            values = dict(zip(header, fields))
            want.append((f["path"], record_no,
                         *((values.get(c) or None) for c in cols[2:])))
    assert got == sorted(want)


def test_names_are_looked_up_once_per_file(spark, root):
    records = CJ.csv_tokens(spark, root, "lookup_check").by_name(["country", "revenue"])
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert "array_position" in plan and "array_position" not in plan.split("Join")[0]


def test_rejects_and_ledger(spark, root, files):
    rejects = {(r.path, r.record_no): (r.reason, r.n_fields)
               for r in CJ.csv_rejects(spark, root).collect()}
    ledger = {r.path: r for r in CJ.csv_file_ledger(spark, root).collect()}
    want_rejects = {}
    for f in files:
        status, header, data = read_file(f["path"], f["content"])
        if status == "not_utf8":
            want_rejects[(f["path"], None)] = ("encoding", None)
        bad = [(n, len(x)) for n, x in data if len(x) != len(header)]
        for n, width in bad:
            want_rejects[(f["path"], n)] = ("too_few" if width < len(header) else "too_many",
                                            width)
        row = ledger[f["path"]]
        assert row.status == status
        assert row.n_records == len(data) - len(bad)
        assert row.n_rejected == len(bad)
        assert row.header == (",".join(header) if header is not None else None)
        assert row.has_bom == (f["content"] or b"").startswith(b"\xef\xbb\xbf")
    assert rejects == want_rejects


def test_read_csv_positional_only_declared_layout(spark, root, files):
    df = CJ.read_csv(spark, root)
    paths = {r.path for r in df.select("path").distinct().collect()}
    for f in files:
        content = (f["content"] or b"").removeprefix(b"\xef\xbb\xbf")
        first = content.split(b"\n", 1)[0].rstrip(b"\r")
        if f["path"] in paths:
            assert first == CJ.DECLARED_HEADER.encode()


def test_header_layouts_and_names(spark, root):
    layouts = CJ.header_layouts(spark, root).collect()
    assert layouts and all(r.n_files >= 1 for r in layouts)
    names = {r.raw_name: r for r in CJ.normalize_headers(spark, root).collect()}
    assert names["Order Id"].column_name == "order_id"


def test_convert_csv_to_parquet_sinks_agree(spark, root, files):
    rows = CJ.convert_csv_to_parquet(spark, root).collect()
    flat = {r.country: r.n_rows for r in rows if r.sink == "flat"}
    part = {r.country: r.n_rows for r in rows if r.sink == "partitioned"}
    assert flat == part
    want = {}
    for f in files:
        status, header, data = read_file(f["path"], f["content"])
        for _, fields in data:
            if len(fields) == len(header):
                country = dict(zip(header, fields)).get("country") or None
                want[country] = want.get(country, 0) + 1
    assert flat == want


def test_evolve_schema_adds_column(spark, root):
    rows = [tuple(r) for r in CJ.evolve_schema(spark, root).collect()]
    names = [r[1] for r in rows]
    assert names == ["path", "record_no", "region", "product_type", "channel", "priority",
                     "order_date", "order_id", "ship_date", "units", "unit_price", "unit_cost",
                     "revenue", "discount_code", "country"]
    types = {r[1]: r[2] for r in rows}
    assert types["record_no"] == "bigint"
    assert all(t == "string" for n, t in types.items() if n != "record_no")


def test_evolve_refuses_type_change(spark, tmp_path):
    from pyspark.sql import types as T

    from lakepress.operators import catalog

    path = str(tmp_path / "t")
    spark.createDataFrame([("a", "x")], "v string, country string") \
        .write.partitionBy("country").parquet(path)
    schema = T.StructType([T.StructField("v", T.StringType()),
                           T.StructField("country", T.StringType())])
    catalog.register_table(spark, "sale_lake.typecheck", path, schema, ["country"], replace=True)
    bad = T.StructType([T.StructField("v", T.LongType())])
    with pytest.raises(TypeError):
        catalog.evolve_table(spark, "sale_lake.typecheck", bad)
    assert [f.dataType for f in spark.table("sale_lake.typecheck").schema.fields][0] == T.StringType()
