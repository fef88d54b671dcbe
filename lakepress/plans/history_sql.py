"""Reference SQL for the history queries, runnable in DuckDB; the tests compare the two."""

from lakepress.plans.sales_sql import TYPED_SALES_SQL

_FIELDS = ("region, country, product_type, channel, priority, order_date, ship_date, units, unit_price, "
           "unit_cost, revenue")

ORDER_VERSION_HISTORY_SQL = f"""
WITH typed_sales AS ({TYPED_SALES_SQL}),
r AS (SELECT *, row({_FIELDS}) AS c, row_number() OVER w AS i, lag(row({_FIELDS})) OVER w AS p
      FROM typed_sales WHERE order_id IS NOT NULL
      WINDOW w AS (PARTITION BY order_id ORDER BY file_modified_at, source_file, line_no)),
v AS (SELECT *, sum(CASE WHEN i = 1 OR c IS DISTINCT FROM p THEN 1 ELSE 0 END)
                  OVER (PARTITION BY order_id ORDER BY i) AS version_no FROM r),
g AS (SELECT order_id, CAST(version_no AS INTEGER) AS version_no, min(file_modified_at) AS valid_from,
             count(*) AS n_rows, min(i) AS i FROM v GROUP BY ALL)
SELECT order_id, g.version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY g.version_no) AS valid_to, n_rows, {_FIELDS}
FROM g JOIN r USING (order_id, i)
"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH typed_sales AS ({TYPED_SALES_SQL}),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(file_modified_at)),
                                              max(file_modified_at), INTERVAL 1 MONTH)) AS DATE) AS m FROM order_records),
k AS (SELECT m, s.*, row_number() OVER (PARTITION BY m, order_id
                                        ORDER BY file_modified_at DESC, source_file DESC, line_no DESC) AS i
      FROM months JOIN typed_sales s ON file_modified_at < m + INTERVAL 1 MONTH WHERE order_id IS NOT NULL),
t AS (SELECT m, CAST(date_trunc('month', order_date) AS DATE) AS o, count(*) AS n, sum(revenue) AS r
      FROM k WHERE i = 1 AND order_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT months.m, f.o, coalesce(n, 0) AS n, r
      FROM (SELECT o, min(m) AS f FROM t GROUP BY o) f JOIN months ON months.m >= f.f LEFT JOIN t ON t.m = months.m AND t.o = f.o)
SELECT m AS report_month, o AS order_month, n AS n_orders, CAST(r AS DOUBLE) AS total_revenue,
       CAST(coalesce(r, 0) - coalesce(lag(r) OVER (PARTITION BY o ORDER BY m), 0) AS DOUBLE) AS change
FROM g
"""

PARTITION_STATE_HISTORY_SQL = """
WITH c AS (SELECT crawl_id, finished_at, found FROM crawl_runs WHERE status = 'SUCCEEDED' AND found IS NOT NULL),
s AS (SELECT DISTINCT crawl_id, finished_at, f.location AS location
      FROM (SELECT crawl_id, finished_at, unnest(found) AS f FROM c) u WHERE f.n_files > 0 AND f.location IS NOT NULL),
r AS (SELECT location, min(t) AS since FROM (SELECT location, registered_at AS t FROM catalog_partitions
      UNION ALL SELECT location, finished_at FROM s) u GROUP BY location)
SELECT location, (SELECT max(finished_at) FROM s WHERE s.location = r.location) AS last_active_at,
       (SELECT min(finished_at) FROM c WHERE finished_at > since
        AND NOT EXISTS (SELECT 1 FROM s WHERE s.location = r.location AND s.crawl_id = c.crawl_id)) AS first_deprecated_at
FROM r
"""

REPAIR_COUNTRY_PARTITIONS_SQL = f"""
WITH typed_sales AS ({TYPED_SALES_SQL}),
s AS (SELECT *, NULLIF(trim(country, ' '), '') AS t FROM typed_sales),
n AS (SELECT lower(t) AS k, t, count(*) AS n FROM s WHERE t IS NOT NULL GROUP BY ALL),
c AS (SELECT k, t AS name FROM n QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, encode(t)) = 1)
SELECT name AS country, count(*) AS n_rows, count(DISTINCT country) AS n_spellings,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue
FROM s LEFT JOIN c ON k = lower(t) GROUP BY name
"""

# The files of the table depend on how it is compacted, so they are left out here.
APPEND_MONTHLY_LOADS_SQL = """
WITH a AS (SELECT CAST(date_trunc('month', file_modified_at) AS DATE) AS month, NULLIF(country, '') AS country,
                  count(*) AS n_added FROM order_records GROUP BY ALL)
SELECT month, country, n_added, CAST(sum(n_added) OVER w AS BIGINT) AS n_table_rows, row_number() OVER w = 1 AS is_new
FROM a WINDOW w AS (PARTITION BY country ORDER BY month)
"""

FILE_WITHDRAWAL_IMPACT_SQL = f"""
WITH typed_sales AS ({TYPED_SALES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_modified_at DESC, source_file DESC, line_no DESC) AS i
      FROM typed_sales WHERE order_id IS NOT NULL),
current_rows AS (SELECT * FROM r WHERE i = 1),
following AS (SELECT r.order_id, arg_min(coalesce(r.revenue, 0), r.i) AS revenue
              FROM r JOIN current_rows c ON r.order_id = c.order_id AND r.source_file <> c.source_file GROUP BY 1)
SELECT f.source_file, count(c.order_id) FILTER (WHERE n.order_id IS NULL) AS n_removed, count(n.order_id) AS n_reverted,
       CAST(coalesce(sum(coalesce(n.revenue, 0) - coalesce(c.revenue, 0)), 0) AS DOUBLE) AS revenue_change
FROM (SELECT DISTINCT source_file FROM order_records) f LEFT JOIN current_rows c USING (source_file)
LEFT JOIN following n ON n.order_id = c.order_id GROUP BY 1
"""
