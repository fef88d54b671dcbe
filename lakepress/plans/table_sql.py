"""Reference SQL for the sales-table jobs, runnable in DuckDB.

Each constant states what the job of the same name in
:mod:`lakepress.plans.table_jobs` returns once its writes are read back.
"""

from lakepress.plans.quality_sql import LATEST_ORDER_VERSIONS_SQL
from lakepress.plans.sales_sql import with_typed

WRITE_PARQUET_SQL = "SELECT * FROM order_records"

WRITE_PARTITIONED_SQL = """
SELECT source_file, line_no, file_modified_at, region, NULLIF(country, '') AS country,
       product_type, channel, priority, order_date, order_id, ship_date, units, unit_price,
       unit_cost, revenue
FROM order_records
"""

CONVERT_FAN_OUT_SQL = with_typed("""
SELECT sink, n_rows, total_revenue
FROM (SELECT COUNT(*) AS n_rows, CAST(SUM(revenue) AS DOUBLE) AS total_revenue FROM typed_sales) t,
     (VALUES ('flat'), ('partitioned')) s(sink)
""")

FULL_RELOAD_SQL = """
SELECT mode, CAST(run AS INTEGER) AS run, n * k AS n_rows
FROM (SELECT COUNT(*) AS n FROM order_records) t,
     (VALUES ('overwrite', 1, 1), ('overwrite', 2, 1), ('append', 1, 1), ('append', 2, 2)) m(mode, run, k)
"""

SYNC_PARTITIONS_SQL = """
WITH p AS (SELECT NULLIF(country, '') AS country, file_modified_at FROM order_records)
SELECT country, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE file_modified_at < TIMESTAMPTZ '2026-04-01 00:00:00+00') = 0 AS new
FROM p GROUP BY country
"""

QUERY_PARTITION_SQL = with_typed("""
SELECT product_type, COUNT(DISTINCT order_id) AS n_orders,
       CAST(SUM(revenue) AS DOUBLE) AS total_revenue
FROM typed_sales WHERE country = 'Germany' GROUP BY product_type
""")

CRAWL_PARTITIONED_OUTPUT_SQL = """
WITH o AS (SELECT NULLIF(country, '') AS country, COUNT(*) AS n_rows FROM order_records GROUP BY 1),
r AS (SELECT DISTINCT country FROM catalog_partitions
      WHERE database_name = 'sale_lake' AND table_name = 'partitions')
SELECT COALESCE(o.country, r.country) AS country, o.n_rows,
       CASE WHEN o.n_rows IS NOT NULL THEN 'ACTIVE' ELSE 'DEPRECATED' END AS state
FROM o FULL OUTER JOIN r ON o.country IS NOT DISTINCT FROM r.country
"""

MERGE_ORDER_CORRECTIONS_SQL = LATEST_ORDER_VERSIONS_SQL

EXPORT_COUNTRY_EXTRACTS_SQL = with_typed("""
SELECT country, COUNT(*) AS n_records, CAST(SUM(revenue) AS DOUBLE) AS total_revenue
FROM typed_sales GROUP BY country
""")

COMPACT_PARTITION_ROWS_SQL = """
SELECT NULLIF(country, '') AS country, COUNT(*) AS n_rows FROM order_records GROUP BY 1
"""
