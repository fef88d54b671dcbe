"""Reference SQL for the quality and version queries, runnable in DuckDB.

Each constant states what the query of the same name in
:mod:`lakepress.plans.sales_quality` returns; the tests compare the two.
"""

from lakepress.plans.sales_sql import TYPED_SALES_SQL

RAW_FIELDS = (
    "region", "country", "product_type", "channel", "priority", "order_date",
    "order_id", "ship_date", "units", "unit_price", "unit_cost", "revenue",
)
_TYPED_CHECK = {
    "order_id": "regexp_full_match(trim(v), '[0-9]+') AND TRY_CAST(trim(v) AS BIGINT) IS NOT NULL",
    "order_date": "regexp_full_match(trim(v), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                  "AND TRY_STRPTIME(trim(v), '%Y-%m-%d') IS NOT NULL",
    "units": "regexp_full_match(trim(v), '-?[0-9]+') AND TRY_CAST(trim(v) AS BIGINT) IS NOT NULL",
    "money": "regexp_full_match(trim(v), '-?[0-9]+([.][0-9]{1,2})?') "
             "AND TRY_CAST(trim(v) AS DECIMAL(18,2)) IS NOT NULL",
}
_CHECK_OF = {"order_id": "order_id", "order_date": "order_date", "ship_date": "order_date",
             "units": "units", "unit_price": "money", "unit_cost": "money", "revenue": "money"}


def _profile_part(name: str) -> str:
    check = _CHECK_OF.get(name)
    invalid = ("0" if check is None else
               f"COUNT(*) FILTER (WHERE v IS NOT NULL AND trim(v) <> '' AND NOT ({_TYPED_CHECK[check]}))")
    return (f"SELECT '{name}' AS column_name, COUNT(*) AS n_rows, COUNT(*) - COUNT(v) AS n_null, "
            f"COUNT(*) FILTER (WHERE trim(v) = '') AS n_empty, CAST({invalid} AS BIGINT) AS n_invalid, "
            f"COUNT(DISTINCT v) AS n_distinct, CAST(MAX(length(v)) AS INTEGER) AS max_length "
            f"FROM (SELECT {name} AS v FROM order_records) t")


DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_part(n) for n in RAW_FIELDS)

_FIELD_LIST = ", ".join(RAW_FIELDS)
_HASH_INPUT = ", ".join(f"coalesce({f}, chr(0))" for f in RAW_FIELDS)

DUPLICATE_RECORD_GROUPS_SQL = f"""
SELECT sha256(concat_ws(chr(31), {_HASH_INPUT})) AS row_hash, order_id,
       COUNT(*) AS n_copies, COUNT(DISTINCT source_file) AS n_files,
       MIN(file_modified_at) AS first_file_modified_at,
       MAX(file_modified_at) AS last_file_modified_at
FROM order_records GROUP BY {_FIELD_LIST} HAVING COUNT(*) >= 2
"""

_DIFFERS = ", ".join(
    f"CASE WHEN COUNT(DISTINCT {f}) + MAX(CASE WHEN {f} IS NULL THEN 1 ELSE 0 END) > 1 "
    f"THEN '{f}' END" for f in RAW_FIELDS)

CONFLICTING_ORDER_IDS_SQL = f"""
WITH t AS (SELECT CASE WHEN regexp_full_match(trim(order_id), '[0-9]+')
                       THEN TRY_CAST(trim(order_id) AS BIGINT) END AS oid, {_FIELD_LIST}
           FROM order_records)
SELECT oid AS order_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT sha256(concat_ws(chr(31), {_HASH_INPUT}))) AS n_versions,
       list_sort(list_filter([{_DIFFERS}], lambda x: x IS NOT NULL)) AS differing
FROM t WHERE oid IS NOT NULL GROUP BY oid
HAVING COUNT(DISTINCT sha256(concat_ws(chr(31), {_HASH_INPUT}))) >= 2
"""

LATEST_ORDER_VERSIONS_SQL = f"""
WITH typed_sales AS ({TYPED_SALES_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
                                   ORDER BY file_modified_at DESC, source_file DESC,
                                            line_no DESC) AS rn
      FROM typed_sales WHERE order_id IS NOT NULL)
SELECT order_id, source_file, line_no, file_modified_at, region, country, product_type,
       channel, priority, order_date, ship_date, units, unit_price, unit_cost, revenue
FROM r WHERE rn = 1
"""

PARTITION_SKEW_REPORT_SQL = """
WITH p AS (SELECT NULLIF(country, '') AS country, COUNT(*) AS n_rows FROM order_records GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY n_rows DESC, country ASC NULLS LAST) AS rank_desc,
             SUM(n_rows) OVER (ORDER BY n_rows DESC, country ASC NULLS LAST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(n_rows) OVER () AS total FROM p)
SELECT country, n_rows, n_rows / CAST(total AS DOUBLE) AS share,
       CAST(rank_desc AS INTEGER) AS rank_desc, cum / CAST(total AS DOUBLE) AS cum_share
FROM r
"""

COUNTRY_SPELLING_VARIANTS_SQL = """
WITH v AS (SELECT lower(trim(country)) AS norm, country, COUNT(*) AS n_rows FROM order_records
           WHERE country IS NOT NULL AND trim(country) <> '' GROUP BY 1, 2),
c AS (SELECT *, COUNT(*) OVER (PARTITION BY norm) AS n_variants FROM v)
SELECT norm, country, n_rows, n_variants FROM c WHERE n_variants >= 2
"""

