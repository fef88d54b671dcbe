"""Quality, duplicate, version and approximate queries."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from lakepress.plans import quality_sql as Q
from lakepress.plans import sales_quality as SQ
from lakepress.plans.sales_sql import DISTINCT_ORDERS_BY_COUNTRY_SQL, with_typed
from tests.compare import assert_same, duck

CASES = [
    (SQ.data_quality_profile, Q.DATA_QUALITY_PROFILE_SQL),
    (SQ.duplicate_record_groups, Q.DUPLICATE_RECORD_GROUPS_SQL),
    (SQ.conflicting_order_ids, Q.CONFLICTING_ORDER_IDS_SQL),
    (SQ.latest_order_versions, Q.LATEST_ORDER_VERSIONS_SQL),
    (SQ.country_spelling_variants, Q.COUNTRY_SPELLING_VARIANTS_SQL),
    (SQ.partition_skew_report, Q.PARTITION_SKEW_REPORT_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, table_set, query, sql):
    root = os.path.join(data_dir, table_set)
    assert assert_same(query(spark, root), root, sql) > 0


def test_approx_distinct_orders_within_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.country: (r.n_rows, r.approx_orders)
           for r in SQ.approx_distinct_orders_by_country(spark, root).collect()}
    _, exact = duck(root, DISTINCT_ORDERS_BY_COUNTRY_SQL)
    assert len(got) == len(exact)
    for country, n_rows, n_distinct in exact:
        g_rows, g_approx = got[country]
        assert g_rows == n_rows
        assert abs(g_approx - n_distinct) <= 0.05 * n_distinct


def test_approx_quantiles_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.product_type: r for r in SQ.approx_revenue_quantiles_by_product(spark, root).collect()}
    _, rows = duck(root, with_typed(
        "SELECT product_type, list_sort(list(CAST(revenue AS DOUBLE))) FROM typed_sales "
        "WHERE revenue IS NOT NULL GROUP BY 1"))
    assert len(got) == len(rows)
    for product, values in rows:
        r = got[product]
        n = len(values)
        assert r.n_rows == n
        for q, v in ((25, r.p25), (50, r.p50), (75, r.p75), (99, r.p99)):
            want = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (product, q, v)
            assert min(abs(k - want) for k in ranks) <= 0.01 * n


def test_sample_revenue_estimate(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = SQ.approx_country_revenue_from_sample(spark, root).collect()
    _, exact = duck(root, with_typed(
        "SELECT region, CAST(SUM(revenue) AS DOUBLE), COUNT(*) FROM typed_sales GROUP BY 1"))
    by_region = {r.region: r for r in got}
    assert set(by_region) == {e[0] for e in exact}
    for region, total, n in exact:
        if n >= 100_000:
            assert abs(by_region[region].est_revenue - total) <= 0.05 * abs(total)


def test_stratified_sample(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    k = 7
    first = SQ.sample_orders_per_country(spark, root, k=k, seed=5)
    again = SQ.sample_orders_per_country(spark, root, k=k, seed=5)
    rows = first.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    keys = [(r.source_file, r.line_no) for r in rows]
    assert len(keys) == len(set(keys))
    raw = spark.read.parquet(f"{root}/order_records.parquet")
    stratum = F.when(F.col("country") != "", F.col("country"))
    sizes = {r[0]: r[1] for r in raw.dropDuplicates(["source_file", "line_no"])
             .groupBy(stratum).count().collect()}
    picked = {}
    for r in rows:
        s = r.country if r.country != "" else None
        picked[s] = picked.get(s, 0) + 1
    assert picked == {s: min(k, n) for s, n in sizes.items()}
