"""DuckDB reference SQL for the queries in :mod:`ferryline.queries.changes`."""

from ferryline.queries.shared_sql import SYNC_CHANGES_CTE, json_of_type, trimmed

# CTEs for deduplicated, parseable messages, their change events and before/after image fields.
CHANGE_EVENTS_CTE = f"""
WITH messages AS (
    SELECT topic, msg_offset, msg_ts, msg_key, {json_of_type("msg_value")} AS body,
           body ->> 'op' AS op, body ->> '$.source.connector' AS connector,
           body ->> '$.source.table' AS table_name
    FROM (SELECT DISTINCT * FROM change_messages) WHERE body IS NOT NULL
),
events AS (
    SELECT *, coalesce(nullif(table_name, ''), 'Unknown Table') AS table_label,
           CASE op WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' ELSE 'DELETE' END AS operation,
           if(json_type(body, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT'),
              try_cast(body ->> '$.source.ts_ms' AS BIGINT), NULL) AS ts_ms
    FROM messages WHERE op IN ('c', 'u', 'd')
),
fields AS (
    SELECT * EXCLUDE (body), body -> image -> name AS value, value ->> '$' AS text
    FROM (SELECT *, unnest(json_keys(body -> image)) AS name,
                 generate_subscripts(json_keys(body -> image), 1) AS place
          FROM (SELECT topic, msg_offset, op, body, unnest(['before', 'after']) AS image
                FROM messages))
)"""

_IS_APPLICATION = (
    "(starts_with(topic, 'oracle.SHOP.') OR starts_with(topic, 'postgres.public.'))"
)

_MATCHES_CTE = f"""{CHANGE_EVENTS_CTE},
matchable AS (
    SELECT topic, msg_offset, connector, lower(table_name) AS table_name, op, ts_ms,
           coalesce({json_of_type("msg_key")} ->> 'ID', {json_of_type("msg_key")} ->> 'id')
               AS row_id
    FROM events
    WHERE connector IN ('oracle', 'postgresql') AND table_name IS NOT NULL
      AND row_id IS NOT NULL AND ts_ms IS NOT NULL
),
matches AS (
    SELECT s.topic AS source_topic, s.msg_offset AS source_offset, t.topic AS target_topic,
           t.msg_offset AS target_offset, table_name, op, row_id, t.ts_ms - s.ts_ms AS gap_ms
    FROM matchable s JOIN matchable t USING (table_name, op, row_id)
    WHERE s.connector = 'oracle' AND t.connector = 'postgresql'
      AND abs(t.ts_ms::HUGEINT - s.ts_ms) <= 2000
)"""

CHANGE_FEED = f"""{CHANGE_EVENTS_CTE},
dated AS (
    SELECT *, if((op IN ('c', 'u') OR (op = 'd' AND image = 'before'))
                 AND regexp_matches(name, '(?i)DATE|TIMESTAMP|ALLOCATED_YMD|POST_TERM_(FROM|TO)')
                 AND json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND try_cast(text AS DOUBLE) BETWEEN 0 AND 2147483647000000,
                 try_cast(floor(try_cast(text AS DOUBLE)) AS BIGINT), NULL) AS micros
    FROM fields
),
shown AS (
    SELECT topic, msg_offset, image, name, name || '=' || CASE
        WHEN micros = 0 THEN ''
        WHEN micros > 0 THEN strftime(make_timestamp(micros), '%Y-%m-%d %H:%M:%S.%g.')
                             || printf('%03d', micros % 1000)
        ELSE coalesce(text, 'null') END AS pair
    FROM dated
)
SELECT topic, msg_offset, op, connector, table_name,
       coalesce(string_agg(pair, '|' ORDER BY name) FILTER (image = 'before'),
                min('') FILTER (json_type(body, 'before') = 'OBJECT')) AS before_text,
       coalesce(string_agg(pair, '|' ORDER BY name) FILTER (image = 'after'),
                min('') FILTER (json_type(body, 'after') = 'OBJECT')) AS after_text
FROM messages LEFT JOIN shown USING (topic, msg_offset) WHERE {_IS_APPLICATION} GROUP BY ALL
"""

CHANGE_ROUTE = f"""{CHANGE_EVENTS_CTE},
users AS (
    SELECT * FROM fields WHERE lower(name) IN ('update_user_id', 'delete_user_id')
    QUALIFY place = min(place) OVER (PARTITION BY topic, msg_offset, image, lower(name))
),
actors AS (
    SELECT topic, msg_offset, lower(first(text ORDER BY image, lower(name) DESC)) AS actor
    FROM users WHERE json_type(value) = 'VARCHAR' AND text <> '' GROUP BY ALL
)
SELECT subscriber_id, topic, msg_offset, actor
FROM messages LEFT JOIN actors USING (topic, msg_offset)
JOIN feed_subscribers ON actor IS NULL OR actor = lower(watch_name)
WHERE feed = 'changes' AND {_IS_APPLICATION}
"""

CHANGE_PAIRS_STREAM = f"{_MATCHES_CTE} SELECT * FROM matches"

CHANGE_UNMATCHED = f"""{_MATCHES_CTE}
SELECT * EXCLUDE (ts_ms) FROM matchable
WHERE (topic, msg_offset) NOT IN (SELECT source_topic, source_offset FROM matches
                                  UNION ALL SELECT target_topic, target_offset FROM matches)
"""

CHANGE_OVERDUE_ALERTS = f"""{_MATCHES_CTE},
partners AS (
    SELECT own.*, m.msg_ts AS partner_ts
    FROM (SELECT source_topic, source_offset, target_topic, target_offset FROM matches
          UNION ALL SELECT target_topic, target_offset, source_topic, source_offset FROM matches
         ) own (topic, msg_offset, partner_topic, partner_offset)
    JOIN messages m ON (m.topic, m.msg_offset) = (partner_topic, partner_offset)
    QUALIFY row_number() OVER (PARTITION BY own.topic, own.msg_offset
                               ORDER BY m.msg_ts, partner_topic, partner_offset) = 1
)
SELECT topic, msg_offset, matchable.connector, msg_ts + INTERVAL 10 SECOND AS deadline,
       if(partner_ts IS NULL, 'missing', 'late') AS status,
       partner_topic, partner_offset, partner_ts
FROM matchable JOIN messages USING (topic, msg_offset) LEFT JOIN partners USING (topic, msg_offset)
WHERE deadline < (SELECT max(msg_ts) FROM change_messages) AND (partner_ts <= deadline) IS NOT TRUE
"""

CHANGE_FEED_RETENTION = """
SELECT topic, msg_ts::DATE AS msg_day, sum(copies)::BIGINT AS deliveries,
       count(*) FILTER (is_kept) AS kept,
       coalesce(sum(strlen(msg_value)) FILTER (is_kept), 0)::BIGINT AS kept_bytes,
       min(msg_offset) FILTER (is_kept) AS first_offset,
       max(msg_offset) FILTER (is_kept) AS last_offset
FROM (SELECT *, msg_ts >= max(msg_ts) OVER () - INTERVAL 24 HOUR AS is_kept
      FROM (SELECT *, count(*) AS copies FROM change_messages GROUP BY ALL))
GROUP BY topic, msg_day
"""

CHANGE_PAIR_FIELDS = f"""{_MATCHES_CTE},
nearest AS (
    SELECT source_topic, source_offset, target_topic, target_offset FROM matches
    QUALIFY row_number() OVER (PARTITION BY source_topic, source_offset
                               ORDER BY abs(gap_ms), target_topic, target_offset) = 1
),
shown AS (
    SELECT topic, msg_offset, image, lower(name) AS field_name,
           if(text = '', '<<EMPTY>>', {trimmed("text")}) AS display
    FROM fields QUALIFY place = min(place) OVER (PARTITION BY topic, msg_offset, image, lower(name))
),
sides AS (
    SELECT nearest.*, field_name, 'source_' || image AS part, display
    FROM nearest JOIN shown ON topic = source_topic AND msg_offset = source_offset
    UNION ALL
    SELECT nearest.*, field_name, 'target_' || image, display
    FROM nearest JOIN shown ON topic = target_topic AND msg_offset = target_offset
)
SELECT source_topic, source_offset, field_name, target_topic, target_offset,
       coalesce(min(display) FILTER (part = 'source_before'), '<<NULL>>') AS source_before,
       coalesce(min(display) FILTER (part = 'target_before'), '<<NULL>>') AS target_before,
       coalesce(min(display) FILTER (part = 'source_after'), '<<NULL>>') AS source_after,
       coalesce(min(display) FILTER (part = 'target_after'), '<<NULL>>') AS target_after,
       source_before = target_before AND source_after = target_after AS is_match
FROM sides GROUP BY 1, 2, 3, 4, 5
"""

CHANGE_FIELDS = f"""{CHANGE_EVENTS_CTE},
shown AS (SELECT *, if(text = '', '<<EMPTY>>', text) AS display FROM fields)
SELECT topic, msg_offset, name AS field_name, operation, table_label AS table_name,
       coalesce(min(display) FILTER (image = 'before'), '<<NULL>>') AS before_value,
       coalesce(min(display) FILTER (image = 'after'), '<<NULL>>') AS after_value,
       before_value <> after_value AS is_different
FROM events JOIN shown USING (topic, msg_offset) GROUP BY 1, 2, 3, 4, 5
"""

CHANGE_RECENT_TIMELINE = f"""{CHANGE_EVENTS_CTE}
SELECT connector, row_number() OVER (PARTITION BY connector
           ORDER BY msg_ts DESC, topic DESC, msg_offset DESC)::INT AS place,
       topic, msg_offset, msg_ts, operation, table_label AS table_name
FROM events WHERE connector IN ('oracle', 'postgresql') QUALIFY place <= 100
"""

CHANGE_RATE_WINDOWS = f"""{CHANGE_EVENTS_CTE}
SELECT topic, date_trunc('hour', msg_ts) AS window_start, count(*) FILTER (op = 'c') AS inserts,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes
FROM events GROUP BY ALL
"""

CHANGE_CAPTURE_FILTER = r"""
SELECT topic,
       (topic LIKE 'oracle.%' AND NOT regexp_matches(topic[8:], '(?i)\.TMP_|\.SYS_TEMP_|\$_'))
       OR (topic LIKE 'postgres.%' AND topic[10:] ILIKE 'public%') AS captured,
       count(*) AS deliveries, count(DISTINCT msg_offset) AS messages,
       count(DISTINCT msg_offset) FILTER (msg_value IS NULL) AS tombstones,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM change_messages GROUP BY topic
"""

CHANGE_CURRENT_STATE = f"""{CHANGE_EVENTS_CTE},
latest AS (
    SELECT topic, msg_key, max(msg_offset) AS last_offset, count(*) AS change_count
    FROM events WHERE msg_key IS NOT NULL GROUP BY ALL HAVING arg_max(op, msg_offset) <> 'd'
)
SELECT latest.*,
       first(text ORDER BY place) FILTER (lower(name) = 'status') AS row_status,
       first(text ORDER BY place) FILTER (lower(name) = 'amount') AS amount,
       first(text ORDER BY place) FILTER (lower(name) = 'memo') AS memo
FROM latest
LEFT JOIN fields ON fields.topic = latest.topic AND msg_offset = last_offset AND image = 'after'
GROUP BY ALL
"""

CHANGE_CHAIN_BREAKS = f"""{CHANGE_EVENTS_CTE},
steps AS (
    SELECT topic, msg_offset, op, lag(msg_offset) OVER history AS previous_offset,
           lag(op) OVER history AS previous_op
    FROM events WHERE msg_key IS NOT NULL
    WINDOW history AS (PARTITION BY topic, msg_key ORDER BY msg_offset)
),
clashes AS (
    SELECT DISTINCT steps.topic, steps.msg_offset, true AS clashes
    FROM steps
    JOIN fields now ON now.topic = steps.topic AND now.msg_offset = steps.msg_offset
    JOIN fields was ON was.topic = steps.topic AND was.msg_offset = previous_offset
    WHERE now.image = 'before' AND was.image = 'after' AND now.name = was.name
      AND now.value::VARCHAR <> was.value::VARCHAR
)
SELECT topic, msg_offset, previous_offset,
       CASE WHEN op = 'c' THEN if(previous_op <> 'd', 'insert_on_live', NULL)
            WHEN previous_op = 'd' THEN 'change_on_deleted'
            WHEN clashes.clashes THEN 'before_differs' END AS finding
FROM steps LEFT JOIN clashes USING (topic, msg_offset) WHERE finding IS NOT NULL
"""

CHANGE_HOT_KEYS = """
SELECT topic, msg_key, count(*) AS deliveries, sum(count(*)) OVER ()::BIGINT AS total_deliveries
FROM change_messages WHERE msg_key IS NOT NULL GROUP BY topic, msg_key
QUALIFY deliveries * 100 >= total_deliveries
"""

SYNC_APPLY = f"""
WITH {SYNC_CHANGES_CTE}
SELECT product_id, product_name, msg_offset AS last_offset FROM sync_changes
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY product_id) AND op <> 'd'
"""

SYNC_INTO_LOADED_TABLE = f"""
WITH {SYNC_CHANGES_CTE},
judged AS (
    SELECT *, (op = 'c') = coalesce(
                  lag(nullif(op, 'u') IGNORE NULLS) OVER (PARTITION BY product_id
                                                          ORDER BY msg_offset) = 'c',
                  product_id IN (SELECT product_id FROM product_target)) AS is_conflict
    FROM sync_changes
),
totals AS (
    SELECT product_id, count(*) FILTER (NOT is_conflict) AS applied,
           count(*) FILTER (is_conflict) AS conflicts,
           count(*) FILTER (op <> 'u' AND NOT is_conflict) > 0 AS is_renewed,
           arg_max({{'op': op, 'name': product_name}}, msg_offset) FILTER (NOT is_conflict) latest
    FROM judged GROUP BY product_id
),
old_rows AS (
    SELECT product_id, product_name, price, true AS is_old FROM product_target
    WHERE product_id NOT IN (SELECT product_id FROM totals WHERE is_renewed)
)
SELECT product_id, coalesce(is_old, latest.op <> 'd', false) AS present,
       CASE WHEN latest IS NULL THEN product_name WHEN present THEN latest.name END AS product_name,
       price, coalesce(applied, 0) AS applied, coalesce(conflicts, 0) AS conflicts
FROM old_rows FULL JOIN totals USING (product_id)
"""

SYNC_UNUSABLE_MESSAGES = f"""
WITH {SYNC_CHANGES_CTE}
SELECT DISTINCT msg_offset, msg_ts,
       CASE WHEN msg_value IS NULL THEN 'tombstone'
            WHEN {json_of_type("msg_value")} IS NULL THEN 'unreadable'
            WHEN op IN ('c', 'u', 'd') THEN 'bad_id' ELSE 'unknown_op' END AS problem
FROM sync_messages JOIN sync_payloads USING (msg_offset, msg_ts)
ANTI JOIN sync_changes USING (msg_offset)
"""

SYNC_HISTORY = f"""
WITH {SYNC_CHANGES_CTE}
SELECT product_id, count(*) FILTER (op <> 'd') OVER history AS version_no, product_name,
       msg_offset AS from_offset, lead(msg_offset) OVER history AS to_offset,
       msg_ts AS valid_from, lead(msg_ts) OVER history AS valid_to,
       lead(op) OVER history AS closed_by
FROM sync_changes WINDOW history AS (PARTITION BY product_id ORDER BY msg_offset)
QUALIFY op <> 'd'
"""

SYNC_STATE_AS_OF = f"""
SELECT product_id, as_of_offset, product_name, version_no, from_offset, valid_from, to_offset
FROM ({SYNC_HISTORY}),
     (SELECT (min(msg_offset) + max(msg_offset)) >> 1 AS as_of_offset FROM sync_messages)
WHERE from_offset <= as_of_offset AND (to_offset IS NULL OR to_offset > as_of_offset)
"""

CHANGE_TRANSACTIONS = f"""{CHANGE_EVENTS_CTE},
counted AS (
    SELECT connector, body ->> '$.source.txId' AS tx_id, count(*) FILTER (op = 'c') AS c,
           count(*) FILTER (op = 'u') AS u, count(*) FILTER (op = 'd') AS d,
           string_agg(DISTINCT topic, ',' ORDER BY topic) AS topics,
           min(msg_ts) AS first_at, max(msg_ts) AS last_at
    FROM events
    WHERE connector IN ('oracle', 'postgresql')
      AND json_type(body, '$.source.txId') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
    GROUP BY ALL
),
markers AS (
    SELECT 'postgresql' AS connector, body ->> 'id' AS tx_id,
           max_by(body ->> 'event_count', msg_offset)::BIGINT AS declared_events
    FROM messages
    WHERE topic = 'postgres.transaction' AND (body ->> 'status') = 'END'
      AND json_type(body, '$.id') = 'VARCHAR'
      AND json_type(body, '$.event_count') IN ('BIGINT', 'UBIGINT')
    GROUP BY 2
)
SELECT connector, tx_id, coalesce(c, 0) AS inserts, coalesce(u, 0) AS updates,
       coalesce(d, 0) AS deletes, topics, first_at, last_at, declared_events,
       declared_events = inserts + updates + deletes AS is_complete
FROM counted FULL JOIN markers USING (connector, tx_id)
"""

CHANGE_TYPED_TABLES = f"""{CHANGE_EVENTS_CTE},
imaged AS (
    SELECT topic, msg_offset, if(op = 'd', 'before', 'after') AS image,
           count(*) OVER (PARTITION BY topic) AS table_rows
    FROM events WHERE json_type(body -> if(op = 'd', 'before', 'after')) = 'OBJECT'
),
cells AS (
    SELECT topic, msg_offset, table_rows, lower(name) AS column_name, text,
           if(json_type(value) IN ('BIGINT', 'UBIGINT'), try_cast(text AS BIGINT), NULL) AS number,
           json_type(value) = 'BOOLEAN' AS is_boolean
    FROM imaged JOIN fields USING (topic, msg_offset, image)
    QUALIFY row_number() OVER (PARTITION BY topic, msg_offset, column_name ORDER BY place) = 1
)
SELECT topic, column_name,
       CASE count(text) WHEN 0 THEN 'string' WHEN count(number) THEN 'bigint'
            WHEN count_if(is_boolean) THEN 'boolean' ELSE 'string' END AS column_type,
       table_rows, count(text) AS filled_rows,
       min(msg_offset) FILTER (text IS NOT NULL) AS first_offset,
       if(column_type = 'bigint', min(number), NULL) AS min_number,
       if(column_type = 'bigint', max(number), NULL) AS max_number
FROM cells GROUP BY topic, column_name, table_rows
"""
