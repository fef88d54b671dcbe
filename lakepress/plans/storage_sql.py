"""Reference SQL for the bucket-listing reports, runnable in DuckDB.

Each constant states what the report of the same name in
:mod:`lakepress.plans.storage_reports` returns; the tests compare the two.
"""

_LISTING = "(SELECT DISTINCT * FROM stored_objects)"
_VALUE = ("CASE WHEN split_part(split_part({k}, 'country=', 2), '/', 1) "
          "<> '__HIVE_DEFAULT_PARTITION__' "
          "THEN url_decode(replace(split_part(split_part({k}, 'country=', 2), '/', 1), '+', '%2B')) END")

PARTITION_FILE_STATS_SQL = f"""
SELECT {_VALUE.format(k='object_key')} AS country, COUNT(*) AS n_files,
       CAST(SUM(size) AS BIGINT) AS total_bytes,
       COUNT(*) FILTER (WHERE size < 1048576) AS n_small,
       COUNT(*) FILTER (WHERE size = 0) AS n_empty, MAX(size) AS largest
FROM {_LISTING} o WHERE starts_with(object_key, 'data/partitions/country=')
GROUP BY 1
"""

STORAGE_USAGE_BY_PREFIX_SQL = f"""
SELECT bucket,
       CASE WHEN split_part(object_key, '/', 1) = 'data'
                 AND length(object_key) - length(replace(object_key, '/', '')) >= 2
            THEN 'data/' || split_part(object_key, '/', 2)
            ELSE split_part(object_key, '/', 1) END AS zone,
       storage_class, COUNT(*) AS n_objects, CAST(SUM(size) AS BIGINT) AS total_bytes,
       COUNT(*) FILTER (WHERE size = 0) AS n_empty, MAX(last_modified) AS last_modified
FROM {_LISTING} o GROUP BY 1, 2, 3
"""

MULTIPART_OBJECTS_SQL = f"""
SELECT bucket, object_key, size,
       CAST(regexp_extract(etag, '-([0-9]+)$', 1) AS INTEGER) AS parts,
       size / CAST(regexp_extract(etag, '-([0-9]+)$', 1) AS DOUBLE) AS avg_part_bytes
FROM {_LISTING} o WHERE regexp_matches(etag, '-[0-9]+$')
"""

STALE_TEMP_OBJECTS_SQL = f"""
SELECT bucket, object_key, size, last_modified,
       CASE WHEN starts_with(object_key, 'tmp/') THEN 'temporary' ELSE 'empty' END AS reason
FROM {_LISTING} o
WHERE last_modified < TIMESTAMPTZ '2026-06-01 00:00:00+00'
  AND (starts_with(object_key, 'tmp/') OR size = 0)
"""

RECONCILE_LISTING_WITH_ARCHIVES_SQL = f"""
WITH l AS (SELECT bucket || '/' || object_key AS path, size AS listed_size FROM {_LISTING} o
           WHERE bucket = 'acme-salesdrop-raw' AND starts_with(object_key, 'data/')
             AND ends_with(lower(object_key), '.zip') AND strpos(substr(object_key, 6), '/') = 0),
r AS (SELECT path, length AS read_bytes FROM landing_archives)
SELECT COALESCE(l.path, r.path) AS path, l.path IS NOT NULL AS listed, r.path IS NOT NULL AS read,
       listed_size, read_bytes, COALESCE(listed_size = read_bytes, false) AS size_match
FROM l FULL OUTER JOIN r ON l.path = r.path
"""

CATALOG_VARIANT_PARTITIONS_SQL = """
SELECT lower(trim(country)) AS norm, list_sort(list(DISTINCT country)) AS variants,
       COUNT(*) AS n_partitions, bool_or(state = 'DEPRECATED') AS any_deprecated
FROM catalog_partitions WHERE country IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""

DEPRECATE_MISSING_SQL = f"""
WITH o AS (SELECT bucket || '/' || regexp_extract(object_key, '^(.*)/[^/]*$', 1) AS location,
                  COUNT(*) AS n_files, CAST(SUM(size) AS BIGINT) AS bytes
           FROM {_LISTING} s WHERE starts_with(object_key, 'data/partitions/country=')
           GROUP BY 1)
SELECT COALESCE(c.location, o.location) AS location,
       CASE WHEN c.location IS NOT NULL THEN c.country ELSE {_VALUE.format(k='o.location')} END
         AS country,
       CASE WHEN c.location IS NOT NULL AND o.location IS NOT NULL THEN 'active'
            WHEN c.location IS NOT NULL THEN 'deprecated' ELSE 'new' END AS status,
       COALESCE(o.n_files, 0) AS n_files, COALESCE(o.bytes, 0) AS bytes
FROM catalog_partitions c FULL OUTER JOIN o ON c.location = o.location
"""
