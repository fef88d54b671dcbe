"""Reference SQL for the download-request checks, runnable in DuckDB."""

VALIDATE_FETCH_MANIFEST_SQL = """
WITH c AS (SELECT *, CASE WHEN url IS NULL OR NOT regexp_matches(url, '^(https|http|file)://.+', 's')
                         THEN 'bad_url'
                         WHEN target IS NULL OR target = '' THEN 'no_target'
                         WHEN contains(target, '//') OR ends_with(target, '/') THEN 'bad_target'
                    END AS first_status
           FROM fetch_manifest),
b AS (SELECT target, max((requested_at, request_id)) AS best FROM c
      WHERE first_status IS NULL GROUP BY target)
SELECT request_id,
       COALESCE(first_status,
                CASE WHEN (requested_at, request_id) < b.best THEN 'superseded' ELSE 'ok' END)
         AS status,
       COALESCE(starts_with(url, 'http://'), false) AS insecure
FROM c LEFT JOIN b USING (target)
"""

TARGET_WRITE_CONFLICTS_SQL = """
SELECT target, COUNT(*) AS n_requests, COUNT(DISTINCT url) AS n_urls,
       arg_max(request_id, (requested_at, request_id)) AS winner_request_id,
       MAX(requested_at) AS last_requested_at
FROM fetch_manifest WHERE target IS NOT NULL AND target <> ''
GROUP BY target HAVING COUNT(*) >= 2
"""
