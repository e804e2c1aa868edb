"""DuckDB SQL equivalents of the queries in :mod:`ferryline.queries.statements`."""

from ferryline.queries.changes_sql import CHANGE_EVENTS_CTE
from ferryline.queries.shared_sql import json_of_type, trimmed

_LOG_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{3} [+-]([01]\d|2[0-3])"
)
_EXECUTION_PATTERN = r"(?s)duration: +(\d+\.\d+) +ms +execute +[^ :]+: +(.*)"
_PHASE_PREFIX_PATTERN = (
    r"(?i)^\s*duration:\s*\d+\.\d+\s*ms\s*(bind|execute|parse)\s*(<unnamed>|S_\d+):"
)

_LOG_CTE = f"""
WITH entries AS (
    SELECT line_id, server_name, line_text, {json_of_type("line_text")} AS entry,
           entry ->> 'message' AS message, entry ->> 'timestamp' AS stamp,
           if(regexp_full_match(stamp, '{_LOG_TIME_PATTERN}'),
              try_cast(stamp[:23] AS TIMESTAMP) - to_hours(try_cast(stamp[25:] AS INT)), NULL)
               AS logged_at,
           (entry ->> 'error_severity') IN ('ERROR', 'FATAL', 'PANIC') AS is_error
    FROM pg_log_lines WHERE entry IS NOT NULL
),
executions AS (
    SELECT DISTINCT server_name, line_text, lower(entry ->> 'remote_host') AS userhost,
           regexp_extract(message, '{_EXECUTION_PATTERN}', 1)::DOUBLE AS millis,
           {trimmed(f"regexp_extract(message, '{_EXECUTION_PATTERN}', 2)")} AS statement
    FROM entries WHERE regexp_full_match(message, '{_EXECUTION_PATTERN}')
)"""

PG_LOG_LOAD = f"""{_LOG_CTE}
SELECT line_id, server_name, logged_at, entry ->> 'user' AS username, entry ->> 'dbname' AS dbname,
       entry ->> 'remote_host' AS remote_host, (entry ->> 'pid')::BIGINT AS pid,
       entry ->> 'session_id' AS session_id, (entry ->> 'line_num')::BIGINT AS line_num,
       entry ->> 'ps' AS ps, entry ->> 'vxid' AS vxid, entry ->> 'error_severity' AS error_severity,
       message, entry ->> 'detail' AS detail, entry ->> 'application_name' AS application_name,
       (entry ->> 'query_id')::BIGINT AS query_id, if(is_error, message, NULL) AS error_text
FROM entries
WHERE [] = [name FOR name IN ['timestamp', 'user', 'dbname', 'remote_host', 'session_id', 'ps',
                              'vxid', 'error_severity', 'message', 'detail', 'application_name']
            IF json_type(entry, name) NOT IN ('VARCHAR', 'NULL')]
  AND [] = [name FOR name IN ['pid', 'line_num', 'query_id']
            IF json_type(entry, name) <> 'NULL' AND (
                json_type(entry, name) NOT IN ('BIGINT', 'UBIGINT')
                OR try_cast(json_extract_string(entry, name) AS BIGINT) IS NULL)]
"""

PG_LATEST_FILE = """
SELECT * FROM (
    SELECT server_name, file_name, max(file_modified) AS file_modified, count(*) AS line_count,
           min(line_id) AS first_line_id, max(line_id) AS last_line_id
    FROM pg_log_lines WHERE file_name LIKE 'postgresql-%' AND file_name LIKE '%.json.json'
    GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY server_name ORDER BY file_modified DESC, file_name DESC) = 1
"""

PG_DUPLICATE_EXPIRY = f"""{_LOG_CTE.replace("WITH", "WITH RECURSIVE", 1)},
lines AS MATERIALIZED (
    SELECT line_id, logged_at, entry ->> 'ps' AS ps,
           date_trunc('second', logged_at + INTERVAL 1100 MILLISECOND) AS forgotten_at,
           dense_rank() OVER (
               ORDER BY server_name, entry ->> 'session_id', entry ->> 'pid', entry ->> 'vxid',
                        {trimmed(f"regexp_replace(message, '{_PHASE_PREFIX_PATTERN}', '')")}) AS group_no
    FROM entries
    WHERE message IS NOT NULL
      AND (entry ->> 'ps') IN ('BIND', 'SELECT', 'INSERT', 'UPDATE', 'DELETE', 'TRUNCATE')
),
timed AS MATERIALIZED (
    SELECT *, row_number() OVER (own ORDER BY logged_at, line_id) AS place,
           count(*) OVER own AS size
    FROM lines WHERE logged_at IS NOT NULL WINDOW own AS (PARTITION BY group_no)
),
successors AS MATERIALIZED (
    SELECT a.*, min(b.place) AS next_place, min(b.logged_at) AS next_at
    FROM timed a LEFT JOIN timed b
      ON b.group_no = a.group_no AND b.place > a.place
     AND (b.logged_at >= a.forgotten_at OR a.ps <> 'BIND' AND (
              b.ps <> a.ps OR b.logged_at >= a.logged_at + INTERVAL 100 MILLISECOND))
    GROUP BY ALL
),
kept AS (
    SELECT * FROM successors WHERE place = 1
    UNION ALL
    SELECT s.* FROM kept k JOIN successors s ON s.group_no = k.group_no AND s.place = k.next_place
)
SELECT line_id, logged_at, coalesce(next_place, size + 1) - place - 1 AS suppressed,
       least(forgotten_at, next_at) AS held_until
FROM kept
UNION ALL SELECT line_id, NULL, 0, NULL FROM lines WHERE logged_at IS NULL
"""

PG_STATEMENT_STATS = f"""{_LOG_CTE}
SELECT md5(statement) AS statement_md5,
       coalesce(nullif(upper(regexp_extract(
           statement, '(?i)^(SELECT|INSERT|UPDATE|DELETE|TRUNCATE)')), ''), 'OTHER')
           AS statement_kind,
       count(*) AS calls, sum(millis) AS total_ms, max(millis) AS max_ms,
       count(DISTINCT userhost) AS hosts
FROM executions GROUP BY statement
"""

PG_SIMPLE_FEED = f"""{_LOG_CTE},
texts AS (
    SELECT line_id, if(contains(message, ': '),
                       {trimmed("message[strpos(message, ': ') + 2:]")}, message) AS sql_text
    FROM entries WHERE coalesce(entry ->> 'application_name', '') NOT LIKE '%Debezium%'
)
SELECT line_id, upper(sql_text[:6]) AS statement_kind, sql_text FROM texts
WHERE statement_kind IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE')
  AND NOT regexp_matches(sql_text, '(?i)pg_catalog|pg_replication_slots')
"""

PG_ERROR_WINDOWS = f"""{_LOG_CTE}
SELECT server_name,
       time_bucket(INTERVAL 15 MINUTE, logged_at) - to_minutes(minutes_back) AS window_start,
       count(*) AS line_count, count(*) FILTER (is_error) AS error_count,
       error_count / line_count AS error_share
FROM (SELECT DISTINCT server_name, line_text, logged_at, is_error,
             unnest([0, 15, 30, 45]) AS minutes_back
      FROM entries WHERE logged_at IS NOT NULL)
GROUP BY 1, 2 HAVING error_count > 0
"""

STATEMENT_PARITY = rf"""{_LOG_CTE},
calls AS (
    SELECT true AS is_source, sql_text AS statement
    FROM (SELECT DISTINCT session_id, audit_ts, scn, sql_text, sql_bind FROM audit_trail)
    WHERE sql_text IS NOT NULL
    UNION ALL SELECT false, statement FROM executions
)
SELECT trim(regexp_replace(regexp_replace(
           lower(statement), '''[^'']*''|[$:]\w+|\b\d+\b', '?', 'g'), '[\t-\r ]+', ' ', 'g'), ' ')
           AS shape,
       count(*) FILTER (is_source) AS source_calls, count(*) FILTER (NOT is_source) AS target_calls,
       CASE WHEN target_calls = 0 THEN 'source_only' WHEN source_calls = 0 THEN 'target_only'
            WHEN source_calls = target_calls THEN 'same_count' ELSE 'other_count' END AS status
FROM calls GROUP BY shape
"""

AUDIT_RECENT_BY_HOST = """
SELECT upper(a.userhost) AS userhost, row_number() OVER (PARTITION BY upper(a.userhost)
           ORDER BY audit_ts DESC, scn DESC NULLS LAST, entry_id DESC)::INT AS place,
       entry_id, audit_ts, action_name, sql_text
FROM (SELECT DISTINCT * FROM audit_trail) a
WHERE obj_owner = 'SHOP' AND action_name IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE')
  AND a.userhost <> '' AND sql_text <> ''
QUALIFY place <= 100
"""

AUDIT_READ_SINCE = """
SELECT DISTINCT entry_id, audit_ts, scn, action_name, first(audit_ts) OVER newest AS new_mark_ts,
       first(coalesce(scn, 0)) OVER newest AS new_mark_scn
FROM audit_trail
WHERE audit_ts > TIMESTAMP '2025-03-06 03:00:00'
   OR (audit_ts = TIMESTAMP '2025-03-06 03:00:00' AND scn > 0)
WINDOW newest AS (ORDER BY audit_ts DESC, coalesce(scn, 0) DESC)
"""

AUDIT_TABLE_USAGE = r"""
SELECT obj_owner, obj_name,
       count(*) FILTER (action_name = 'SELECT') AS selects,
       count(*) FILTER (action_name = 'INSERT') AS inserts,
       count(*) FILTER (action_name = 'UPDATE') AS updates,
       count(*) FILTER (action_name = 'DELETE') AS deletes,
       count(DISTINCT lower(userhost)) AS hosts, count(DISTINCT session_id) AS sessions,
       max(audit_ts) FILTER (action_name <> 'SELECT') AS last_write
FROM (SELECT DISTINCT * FROM audit_trail)
WHERE obj_owner IS NOT NULL AND obj_name IS NOT NULL
  AND action_name IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE')
  AND NOT regexp_matches(coalesce(sql_text, ''), '(?i)v\$|dba_')
GROUP BY ALL
"""

AUDIT_CHANGE_LINK = rf"""{CHANGE_EVENTS_CTE}
SELECT topic, msg_offset, count(a.entry_id) AS causes, min(a.entry_id) AS entry_id,
       first(userhost ORDER BY a.entry_id) AS userhost,
       first(username ORDER BY a.entry_id) AS username
FROM events LEFT JOIN (SELECT DISTINCT * FROM audit_trail) a
  ON scn = try_cast(regexp_extract(body ->> '$.source.scn', '^[+-]?\d+$') AS BIGINT)
 AND obj_owner = (body ->> '$.source.schema') AND obj_name = table_name AND action_name = operation
WHERE connector = 'oracle' GROUP BY topic, msg_offset
"""
