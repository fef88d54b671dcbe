"""Sales reports against their reference SQL, on a regular and an odd table set."""

from __future__ import annotations

import os

import pytest

from lakepress.plans import sales_reports as R
from lakepress.plans import sales_sql as S
from tests.compare import assert_same

CASES = [
    (R.typed_sales_view, S.TYPED_SALES_VIEW_SQL),
    (R.country_totals, S.COUNTRY_TOTALS_SQL),
    (R.region_country_rollup, S.REGION_COUNTRY_ROLLUP_SQL),
    (R.top_countries_per_year, S.TOP_COUNTRIES_PER_YEAR_SQL),
    (R.monthly_revenue_by_region, S.MONTHLY_REVENUE_BY_REGION_SQL),
    (R.product_margin_by_year, S.PRODUCT_MARGIN_BY_YEAR_SQL),
    (R.shipping_delay_by_priority, S.SHIPPING_DELAY_BY_PRIORITY_SQL),
    (R.channel_mix_by_country, S.CHANNEL_MIX_BY_COUNTRY_SQL),
    (R.revenue_rank_within_region, S.REVENUE_RANK_WITHIN_REGION_SQL),
    (R.yoy_growth_by_country, S.YOY_GROWTH_BY_COUNTRY_SQL),
    (R.running_revenue_by_country, S.RUNNING_REVENUE_BY_COUNTRY_SQL),
    (R.order_size_bands, S.ORDER_SIZE_BANDS_SQL),
    (R.sales_cube_region_product_year, S.SALES_CUBE_REGION_PRODUCT_YEAR_SQL),
    (R.weekday_order_pattern, S.WEEKDAY_ORDER_PATTERN_SQL),
    (R.priority_mix_by_region, S.PRIORITY_MIX_BY_REGION_SQL),
    (R.distinct_products_per_country, S.DISTINCT_PRODUCTS_PER_COUNTRY_SQL),
    (R.revenue_pareto_countries, S.REVENUE_PARETO_COUNTRIES_SQL),
    (R.late_arriving_orders, S.LATE_ARRIVING_ORDERS_SQL),
    (R.ship_before_order_rows, S.SHIP_BEFORE_ORDER_ROWS_SQL),
    (R.validate_sales_rows, S.VALIDATE_SALES_ROWS_SQL),
    (R.revenue_mismatch_rows, S.REVENUE_MISMATCH_ROWS_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, table_set, query, sql):
    root = os.path.join(data_dir, table_set)
    if not os.path.isdir(root):
        pytest.skip(f"no {table_set} tables")
    assert assert_same(query(spark, root), root, sql) > 0
