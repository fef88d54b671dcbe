"""Reference SQL for the notification queries, runnable in DuckDB.

Each constant states what the query of the same name in
:mod:`lakepress.plans.event_reports` returns; the tests compare the two.
"""


def parsed_sql(source: str = "object_events") -> str:
    """Flattened records of ``source`` (message_id, received_at, body), rejects included."""
    return f"""
    WITH src AS (
      SELECT message_id, received_at, body,
             TRY(CAST(json_extract(body, '$.Records') AS JSON[])) AS recs
      FROM {source}),
    good AS (
      SELECT message_id, received_at,
             CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS record_index,
             unnest(recs) AS r
      FROM src WHERE len(recs) > 0),
    flat AS (
      SELECT message_id, received_at, record_index,
             r->>'$.eventName' AS event_name,
             TRY_CAST(r->>'$.eventTime' AS TIMESTAMPTZ) AS event_time,
             r->>'$.s3.bucket.name' AS bucket,
             r->>'$.s3.object.key' AS raw_key,
             TRY_CAST(r->>'$.s3.object.size' AS BIGINT) AS size,
             r->>'$.s3.object.sequencer' AS sequencer
      FROM good),
    decoded AS (
      SELECT *,
             CASE WHEN NOT regexp_matches(raw_key,
                         '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
                  THEN TRY(url_decode(replace(raw_key, '+', ' '))) END AS object_key
      FROM flat)
    SELECT message_id, received_at, record_index, event_name, event_time, bucket, object_key,
           size, CASE WHEN raw_key IS NOT NULL AND object_key IS NULL THEN 'bad_key' END AS error,
           sequencer
    FROM decoded
    UNION ALL
    SELECT message_id, received_at, NULL, NULL, NULL, NULL, NULL, NULL, 'no_records', NULL
    FROM src WHERE recs IS NULL OR len(recs) = 0
    """


PARSE_OBJECT_EVENTS_SQL = f"""
SELECT message_id, received_at, record_index, event_name, event_time, bucket, object_key,
       size, error
FROM ({parsed_sql()}) p
"""

_QUALIFYING = f"""
SELECT * FROM ({parsed_sql()}) p
WHERE error IS NULL AND bucket = 'acme-salesdrop-raw' AND starts_with(event_name, 'ObjectCreated:')
  AND starts_with(object_key, 'data/') AND ends_with(object_key, '.zip')
"""

FILTER_LANDING_OBJECTS_SQL = f"""
SELECT bucket, object_key, COUNT(*) AS n_records, MIN(event_time) AS first_event_time
FROM ({_QUALIFYING}) q GROUP BY 1, 2
"""

_FIRST = """
SELECT message_id, MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at,
       COUNT(*) AS n_deliveries, arg_min(body, received_at) AS body
FROM object_events GROUP BY message_id
"""

DEDUPE_EVENT_DELIVERIES_SQL = _FIRST

LATE_EVENT_RECORDS_SQL = f"""
SELECT message_id, record_index, object_key, event_time, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT)
         AS delay_seconds
FROM ({parsed_sql(f"(SELECT message_id, first_received_at AS received_at, body FROM ({_FIRST}) f)")}) p
WHERE error IS NULL AND epoch_us(received_at) - epoch_us(event_time) > 3600000000
"""

EVENT_NAME_MIX_BY_PREFIX_SQL = f"""
SELECT bucket,
       CASE WHEN split_part(object_key, '/', 1) = 'data'
                 AND length(object_key) - length(replace(object_key, '/', '')) >= 2
            THEN 'data/' || split_part(object_key, '/', 2)
            ELSE split_part(object_key, '/', 1) END AS prefix,
       event_name, COUNT(*) AS n_records, COUNT(DISTINCT object_key) AS n_keys
FROM ({parsed_sql()}) p WHERE error IS NULL GROUP BY 1, 2, 3
"""

LATEST_OBJECT_STATE_SQL = f"""
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY bucket, object_key
                                        ORDER BY upper(sequencer) DESC NULLS LAST,
                                                 event_time DESC NULLS LAST,
                                                 event_name DESC NULLS LAST) AS rn
           FROM ({parsed_sql()}) p WHERE error IS NULL)
SELECT bucket, object_key, COALESCE(NOT starts_with(event_name, 'ObjectRemoved:'), true) AS exists,
       CASE WHEN COALESCE(NOT starts_with(event_name, 'ObjectRemoved:'), true) THEN size END AS size,
       event_time AS last_event_time
FROM r WHERE rn = 1
"""

REJECTED_EVENT_MESSAGES_SQL = """
WITH m AS (SELECT message_id, body,
                  CASE WHEN NOT json_valid(body) THEN 'invalid_json'
                       WHEN TRY(len(CAST(json_extract(body, '$.Records') AS JSON[]))) IS NULL
                         OR TRY(len(CAST(json_extract(body, '$.Records') AS JSON[]))) = 0
                       THEN 'no_records' END AS reason
           FROM object_events)
SELECT message_id, reason, COUNT(*) AS n_deliveries, left(body, 200) AS body_prefix
FROM m WHERE reason IS NOT NULL GROUP BY message_id, body, reason
"""

RECONCILE_ANNOUNCED_ARCHIVES_SQL = f"""
WITH a AS (SELECT DISTINCT bucket || '/' || object_key AS path FROM ({_QUALIFYING}) q),
s AS (SELECT DISTINCT path FROM landing_archives
      WHERE strpos(path, '/') > 0
        AND starts_with(substr(path, strpos(path, '/') + 1), 'data/')
        AND ends_with(substr(path, strpos(path, '/') + 1), '.zip'))
SELECT COALESCE(a.path, s.path) AS path,
       CASE WHEN s.path IS NULL THEN 'announced_missing' ELSE 'not_announced' END AS issue
FROM a FULL OUTER JOIN s ON a.path = s.path
WHERE a.path IS NULL OR s.path IS NULL
"""
