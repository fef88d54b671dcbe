"""Reference SQL for the archive queries that need no ZIP decoding, runnable in DuckDB.

Each constant states what the query of the same name in
:mod:`lakepress.plans.archive_jobs` returns; the tests compare the two.
"""

_KEYS = """
SELECT path AS source, sha256(content) AS sha256,
       'archive/' || sha256(content) || '/' || regexp_extract(path, '[^/]*$') AS archive_key,
       CAST(octet_length(content) AS BIGINT) AS n_bytes
FROM landing_archives
"""

ARCHIVE_CONTENT_DUPLICATES_SQL = """
SELECT sha256(content) AS sha256, COUNT(*) AS n_copies,
       CAST(MIN(octet_length(content)) AS BIGINT) AS n_bytes, list_sort(list(path)) AS paths
FROM landing_archives GROUP BY 1 HAVING COUNT(*) >= 2
"""

ARCHIVE_ORIGINAL_DOWNLOADS_SQL = _KEYS

ARCHIVED_ORIGINALS_CHECK_SQL = f"""
WITH k AS ({_KEYS}),
p AS (SELECT object_key, MAX(size) AS size FROM stored_objects
      WHERE bucket = 'acme-salesdrop-raw' AND starts_with(object_key, 'archive/')
      GROUP BY object_key)
SELECT k.source AS path, k.archive_key, p.object_key IS NOT NULL AS archived,
       COALESCE(p.size = k.n_bytes, false) AS size_ok
FROM k LEFT JOIN p ON p.object_key = k.archive_key
"""
