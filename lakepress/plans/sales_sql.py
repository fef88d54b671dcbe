"""Reference SQL for the sales reports, runnable in DuckDB over the raw tables.

Each constant states in plain SQL what the report of the same name in
:mod:`lakepress.plans.sales_reports` returns; the tests compare the two. The
typed view is spelled out once as ``TYPED_SALES_SQL`` and used as a CTE.
"""

TYPED_SALES_SQL = r"""
SELECT source_file, line_no, file_modified_at,
  NULLIF(region, '') AS region, NULLIF(country, '') AS country,
  NULLIF(product_type, '') AS product_type, NULLIF(channel, '') AS channel,
  NULLIF(priority, '') AS priority,
  CASE WHEN regexp_full_match(trim(order_id), '[0-9]+')
       THEN TRY_CAST(trim(order_id) AS BIGINT) END AS order_id,
  CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(TRY_STRPTIME(trim(order_date), '%Y-%m-%d') AS DATE) END AS order_date,
  CASE WHEN regexp_full_match(trim(ship_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(TRY_STRPTIME(trim(ship_date), '%Y-%m-%d') AS DATE) END AS ship_date,
  CASE WHEN regexp_full_match(trim(units), '-?[0-9]+')
       THEN TRY_CAST(trim(units) AS BIGINT) END AS units,
  CASE WHEN regexp_full_match(trim(unit_price), '-?[0-9]+([.][0-9]{1,2})?')
       THEN TRY_CAST(trim(unit_price) AS DECIMAL(18,2)) END AS unit_price,
  CASE WHEN regexp_full_match(trim(unit_cost), '-?[0-9]+([.][0-9]{1,2})?')
       THEN TRY_CAST(trim(unit_cost) AS DECIMAL(18,2)) END AS unit_cost,
  CASE WHEN regexp_full_match(trim(revenue), '-?[0-9]+([.][0-9]{1,2})?')
       THEN TRY_CAST(trim(revenue) AS DECIMAL(18,2)) END AS revenue
FROM order_records
"""


def with_typed(body: str) -> str:
    """Prefix ``body`` with the typed view as CTE ``typed_sales``."""
    body = body.strip()
    if body[:4].upper() == "WITH":
        return f"WITH typed_sales AS ({TYPED_SALES_SQL}),\n{body[4:]}"
    return f"WITH typed_sales AS ({TYPED_SALES_SQL})\n{body}"


TYPED_SALES_VIEW_SQL = with_typed("""
SELECT source_file, line_no, region, country, product_type, channel, priority,
       order_id, order_date, ship_date, units, unit_price, unit_cost, revenue
FROM typed_sales
""")

COUNTRY_TOTALS_SQL = with_typed("""
SELECT country, COUNT(*) AS n_rows, CAST(SUM(units) AS BIGINT) AS total_units,
       CAST(SUM(revenue) AS DOUBLE) AS total_revenue
FROM typed_sales GROUP BY country
""")

REGION_COUNTRY_ROLLUP_SQL = with_typed("""
SELECT CASE GROUPING(region, country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'all' END
         AS level,
       region, country, COUNT(*) AS n_rows, CAST(SUM(revenue) AS DOUBLE) AS total_revenue
FROM typed_sales GROUP BY ROLLUP (region, country)
""")

TOP_COUNTRIES_PER_YEAR_SQL = with_typed("""
SELECT order_year, country, CAST(total AS DOUBLE) AS total_revenue, CAST(rnk AS INTEGER) AS rnk
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_year
                                   ORDER BY total DESC NULLS LAST, country ASC NULLS LAST) AS rnk
      FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, country, SUM(revenue) AS total
            FROM typed_sales WHERE order_date IS NOT NULL GROUP BY 1, 2) yearly) ranked
WHERE rnk <= 3
""")

MONTHLY_REVENUE_BY_REGION_SQL = with_typed("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, region, COUNT(*) AS n_rows,
       CAST(SUM(units) AS BIGINT) AS total_units, CAST(SUM(revenue) AS DOUBLE) AS total_revenue
FROM typed_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
""")

PRODUCT_MARGIN_BY_YEAR_SQL = with_typed("""
SELECT order_year, product_type, n_rows, CAST(revenue AS DOUBLE) AS revenue,
       CAST(cost AS DOUBLE) AS cost, CAST(revenue - cost AS DOUBLE) AS profit,
       CASE WHEN revenue = 0 THEN NULL
            ELSE CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_type, COUNT(*) AS n_rows,
             SUM(revenue) AS revenue, SUM(units * unit_cost) AS cost
      FROM typed_sales
      WHERE order_date IS NOT NULL AND units IS NOT NULL AND unit_cost IS NOT NULL
        AND revenue IS NOT NULL
      GROUP BY 1, 2) t
""")

SHIPPING_DELAY_BY_PRIORITY_SQL = with_typed("""
WITH d AS (SELECT priority, ship_date - order_date AS delay FROM typed_sales
           WHERE order_date IS NOT NULL AND ship_date IS NOT NULL),
r AS (SELECT priority, delay,
             ROW_NUMBER() OVER (PARTITION BY priority ORDER BY delay) AS pos,
             COUNT(*) OVER (PARTITION BY priority) AS n FROM d)
SELECT priority, COUNT(*) AS n_rows, CAST(MIN(delay) AS INTEGER) AS min_delay,
       CAST(MAX(delay) AS INTEGER) AS max_delay, AVG(delay) AS avg_delay,
       CAST(MIN(CASE WHEN 2 * pos >= n THEN delay END) AS INTEGER) AS median_delay,
       COUNT(*) FILTER (WHERE delay < 0) AS n_negative,
       COUNT(*) FILTER (WHERE delay > 30) AS n_over_30
FROM r GROUP BY priority
""")

CHANNEL_MIX_BY_COUNTRY_SQL = with_typed("""
WITH c AS (SELECT country, revenue,
                  CASE lower(trim(channel)) WHEN 'online' THEN 'online'
                       WHEN 'offline' THEN 'offline' ELSE 'unknown' END AS ch
           FROM typed_sales)
SELECT country,
       COUNT(*) FILTER (WHERE ch = 'online') AS n_online,
       COUNT(*) FILTER (WHERE ch = 'offline') AS n_offline,
       COUNT(*) FILTER (WHERE ch = 'unknown') AS n_unknown,
       CAST(SUM(revenue) FILTER (WHERE ch = 'online') AS DOUBLE) AS online_revenue,
       CAST(SUM(revenue) FILTER (WHERE ch = 'offline') AS DOUBLE) AS offline_revenue,
       CASE WHEN COUNT(*) FILTER (WHERE ch IN ('online', 'offline')) = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE ch = 'online')
                 / CAST(COUNT(*) FILTER (WHERE ch IN ('online', 'offline')) AS DOUBLE) END
         AS online_share
FROM c GROUP BY country
""")

REVENUE_RANK_WITHIN_REGION_SQL = with_typed("""
WITH t AS (SELECT region, country, SUM(revenue) AS total FROM typed_sales
           WHERE region IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, SUM(total) OVER (PARTITION BY region) AS region_total FROM t)
SELECT region, country, CAST(total AS DOUBLE) AS total_revenue,
       CAST(ROW_NUMBER() OVER (PARTITION BY region
                               ORDER BY total DESC NULLS LAST, country ASC NULLS LAST)
            AS INTEGER) AS rnk,
       CASE WHEN region_total IS NULL OR region_total = 0 THEN NULL
            ELSE CAST(total AS DOUBLE) / CAST(region_total AS DOUBLE) END AS share
FROM s
""")

YOY_GROWTH_BY_COUNTRY_SQL = with_typed("""
WITH t AS (SELECT country, CAST(year(order_date) AS INTEGER) AS order_year,
                  SUM(revenue) AS total
           FROM typed_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.country, a.order_year, CAST(a.total AS DOUBLE) AS total_revenue,
       CAST(b.total AS DOUBLE) AS prev_revenue,
       CASE WHEN b.total IS NULL OR b.total = 0 THEN NULL
            ELSE CAST(a.total - b.total AS DOUBLE) / CAST(b.total AS DOUBLE) END AS growth
FROM t a LEFT JOIN t b
  ON a.country IS NOT DISTINCT FROM b.country AND b.order_year = a.order_year - 1
""")

RUNNING_REVENUE_BY_COUNTRY_SQL = with_typed("""
WITH m AS (SELECT country, CAST(date_trunc('month', order_date) AS DATE) AS month,
                  COALESCE(SUM(revenue), 0) AS month_revenue
           FROM typed_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT country, month, CAST(month_revenue AS DOUBLE) AS month_revenue,
       CAST(SUM(month_revenue) OVER (PARTITION BY country ORDER BY month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DOUBLE) AS running_revenue
FROM m
""")

ORDER_SIZE_BANDS_SQL = with_typed("""
SELECT CASE WHEN units < 1 THEN 'negative' WHEN units < 10 THEN '1-9'
            WHEN units < 100 THEN '10-99' WHEN units < 1000 THEN '100-999'
            WHEN units < 10000 THEN '1000-9999' ELSE '10000+' END AS band,
       CASE lower(trim(channel)) WHEN 'online' THEN 'online' WHEN 'offline' THEN 'offline'
            ELSE 'unknown' END AS channel,
       COUNT(*) AS n_rows, CAST(SUM(units) AS BIGINT) AS total_units,
       CAST(SUM(revenue) AS DOUBLE) AS total_revenue
FROM typed_sales WHERE units IS NOT NULL GROUP BY 1, 2
""")

SALES_CUBE_REGION_PRODUCT_YEAR_SQL = with_typed("""
SELECT CAST(GROUPING(region, product_type, order_year) AS INTEGER) AS grouping_id,
       region, product_type, order_year, COUNT(*) AS n_rows,
       CAST(SUM(units) AS BIGINT) AS total_units, CAST(SUM(revenue) AS DOUBLE) AS total_revenue
FROM (SELECT region, product_type, CAST(year(order_date) AS INTEGER) AS order_year, units, revenue
      FROM typed_sales WHERE order_date IS NOT NULL) t
GROUP BY CUBE (region, product_type, order_year)
""")

WEEKDAY_ORDER_PATTERN_SQL = with_typed("""
WITH w AS (SELECT region, CAST(isodow(order_date) AS INTEGER) AS weekday, COUNT(*) AS n_rows,
                  CAST(SUM(revenue) AS DOUBLE) AS total_revenue
           FROM typed_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT region, weekday, n_rows, total_revenue,
       n_rows / CAST(SUM(n_rows) OVER (PARTITION BY region) AS DOUBLE) AS share_of_region
FROM w
""")

PRIORITY_MIX_BY_REGION_SQL = with_typed("""
WITH p AS (SELECT region, COALESCE(NULLIF(upper(trim(priority)), ''), 'unknown') AS priority,
                  COUNT(*) AS n_rows
           FROM typed_sales GROUP BY 1, 2)
SELECT region, priority, n_rows,
       n_rows / CAST(SUM(n_rows) OVER (PARTITION BY region) AS DOUBLE) AS share
FROM p
""")

DISTINCT_PRODUCTS_PER_COUNTRY_SQL = with_typed("""
SELECT country, COUNT(DISTINCT product_type) AS n_products, MIN(order_date) AS first_order,
       MAX(order_date) AS last_order, COUNT(DISTINCT year(order_date)) AS n_years
FROM typed_sales GROUP BY country
""")

REVENUE_PARETO_COUNTRIES_SQL = with_typed("""
WITH t AS (SELECT country, COALESCE(SUM(revenue), 0) AS total FROM typed_sales GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY total DESC, country ASC NULLS LAST) AS rnk,
             SUM(total) OVER (ORDER BY total DESC, country ASC NULLS LAST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(total) OVER () AS grand FROM t)
SELECT country, CAST(total AS DOUBLE) AS total_revenue, CAST(rnk AS INTEGER) AS rnk,
       CASE WHEN grand = 0 THEN NULL ELSE CAST(cum AS DOUBLE) / CAST(grand AS DOUBLE) END
         AS cum_share,
       CASE WHEN grand = 0 THEN NULL
            ELSE CAST(cum - total AS DOUBLE) / CAST(grand AS DOUBLE) < 0.8 END AS in_top_80
FROM r
""")

LATE_ARRIVING_ORDERS_SQL = with_typed("""
WITH t AS (SELECT order_date, CAST(timezone('UTC', file_modified_at) AS DATE) AS arrived
           FROM typed_sales WHERE order_date IS NOT NULL)
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(date_trunc('month', arrived) AS DATE) AS source_month, COUNT(*) AS n_rows,
       CAST(MIN(arrived - order_date) AS INTEGER) AS min_lag_days,
       CAST(MAX(arrived - order_date) AS INTEGER) AS max_lag_days
FROM t GROUP BY 1, 2
""")

SHIP_BEFORE_ORDER_ROWS_SQL = with_typed("""
SELECT country, CAST(year(order_date) AS INTEGER) AS order_year, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE ship_date < order_date) AS n_early,
       CAST(MIN(ship_date - order_date) AS INTEGER) AS worst_days
FROM typed_sales WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE ship_date < order_date) > 0
""")

VALIDATE_SALES_ROWS_SQL = with_typed("""
SELECT source_file, line_no,
       CASE WHEN order_id IS NULL THEN 'no_order_id' WHEN country IS NULL THEN 'no_country'
            WHEN order_date IS NULL THEN 'bad_order_date'
            WHEN units IS NULL OR units < 1 THEN 'bad_units'
            WHEN unit_price IS NULL OR revenue IS NULL THEN 'bad_amount' END AS reason
FROM typed_sales
""")

REVENUE_MISMATCH_ROWS_SQL = with_typed("""
SELECT source_file, line_no, order_id,
       CAST(units * unit_price AS DECIMAL(38,2)) AS expected,
       CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(revenue - units * unit_price AS DECIMAL(38,2)) AS difference
FROM typed_sales
WHERE units IS NOT NULL AND unit_price IS NOT NULL AND revenue IS NOT NULL
  AND revenue <> units * unit_price
""")

DISTINCT_ORDERS_BY_COUNTRY_SQL = with_typed("""
SELECT country, COUNT(*) AS n_rows, COUNT(DISTINCT order_id) AS approx_orders
FROM typed_sales GROUP BY country
""")
