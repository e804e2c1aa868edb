"""DuckDB SQL equivalents of the queries in :mod:`ferryline.queries.schemas`."""

_CATALOG_CTE = """
WITH RECURSIVE tables AS (
    SELECT DISTINCT schema_id, table_name FROM catalog_columns WHERE side = 'source'
),
paired_columns AS (
    SELECT c.* REPLACE (t.table_name AS table_name),
           upper(data_type) IN ('CHAR', 'VARCHAR2') AS is_sized,
           CASE upper(data_type)
               WHEN 'VARCHAR2' THEN 'character varying' WHEN 'CHAR' THEN 'character'
               WHEN 'BLOB' THEN 'bytea' WHEN 'RAW' THEN 'bytea'
               WHEN 'DATE' THEN 'timestamp without time zone'
               WHEN 'TIMESTAMP(6)' THEN 'timestamp without time zone'
               WHEN 'TIMESTAMP(6) WITH TIME ZONE' THEN 'timestamp with time zone'
               WHEN 'NUMBER' THEN CASE
                   WHEN data_scale > 0 THEN 'numeric' WHEN data_precision <= 4 THEN 'smallint'
                   WHEN data_precision <= 9 THEN 'integer' WHEN data_precision <= 18 THEN 'bigint'
                   ELSE 'numeric' END
               ELSE 'text' END AS target_type
    FROM catalog_columns c JOIN tables t ON c.schema_id = t.schema_id
     AND lower(c.table_name) = lower(t.table_name)
     AND c.table_name = if(side = 'source', t.table_name, lower(t.table_name))
),
partitions AS (
    SELECT DISTINCT schema_id, side, table_name FROM catalog_columns WHERE parent_table IS NOT NULL
),
declared_keys AS (
    SELECT * FROM catalog_keys k
    WHERE key_kind <> 'R' OR NOT EXISTS (
        SELECT 1 FROM partitions p WHERE p.schema_id = k.schema_id AND p.side = k.side
           AND (p.table_name = k.table_name OR p.table_name = k.ref_table))
),
paired_keys AS (
    SELECT k.* REPLACE (t.table_name AS table_name, upper(column_name) AS column_name)
    FROM declared_keys k JOIN tables t ON k.schema_id = t.schema_id
     AND lower(k.table_name) = lower(t.table_name)
     AND k.table_name = if(side = 'source', t.table_name, lower(t.table_name))
),
column_findings AS (
    SELECT * FROM (
        SELECT schema_id, table_name, s.column_name AS source_column,
               t.column_name AS target_column,
               unnest([if(t.side IS NULL, 'source_only', NULL),
                       if(s.side IS NULL, 'target_only', NULL),
                       if(s.target_type <> t.data_type, 'type', NULL),
                       if(s.is_sized AND t.side IS NOT NULL
                          AND coalesce(s.data_length, 0) <> coalesce(t.data_length, 0),
                          'length', NULL)]) AS finding
        FROM (SELECT *, lower(column_name) AS name FROM paired_columns WHERE side = 'source') s
        FULL JOIN (SELECT *, lower(column_name) AS name FROM paired_columns WHERE side = 'target') t
        USING (schema_id, table_name, name))
    WHERE finding IS NOT NULL
),
not_null_findings AS (
    SELECT schema_id, table_name, lower(column_name) AS column_name,
           min(side) FILTER (not_null) AS required_in,
           if(count(DISTINCT side) = 2, 'nullable', 'absent') AS other_side
    FROM paired_columns GROUP BY 1, 2, 3 HAVING count(DISTINCT side) FILTER (not_null) = 1
),
index_lists AS (
    SELECT schema_id, table_name, side, key_name,
           upper(key_name) || if(side = 'source', '_IDX', '') AS name,
           string_agg(column_name, ',' ORDER BY key_position) AS listed,
           list_sort(list(DISTINCT column_name)) AS members
    FROM paired_keys WHERE key_kind = 'I' GROUP BY ALL
),
index_findings AS (
    SELECT schema_id, table_name, s.key_name AS source_index, t.key_name AS target_index,
           CASE WHEN t.side IS NULL THEN 'source_only' WHEN s.side IS NULL THEN 'target_only'
                ELSE 'columns' END AS finding,
           s.listed AS source_columns, t.listed AS target_columns
    FROM (FROM index_lists WHERE side = 'source') s
    FULL JOIN (FROM index_lists WHERE side = 'target') t USING (schema_id, table_name, name)
    WHERE s.members IS DISTINCT FROM t.members
),
foreign_keys AS (
    SELECT DISTINCT schema_id, table_name, side,
           string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS key_columns,
           upper(k.ref_table) AS ref_table
    FROM paired_keys k WHERE key_kind = 'R' AND k.ref_table IS NOT NULL
    GROUP BY schema_id, table_name, side, key_name, k.ref_table
),
foreign_key_findings AS (
    SELECT k.*, CASE WHEN bool_or(o.key_columns = k.key_columns) THEN 'other_table'
                     WHEN bool_or(o.ref_table = k.ref_table) THEN 'other_columns'
                     ELSE 'missing' END AS finding
    FROM foreign_keys k LEFT JOIN foreign_keys o
      ON o.schema_id = k.schema_id AND o.table_name = k.table_name AND o.side <> k.side
    GROUP BY k.schema_id, k.table_name, k.side, k.key_columns, k.ref_table
    HAVING count(*) FILTER (o.key_columns = k.key_columns AND o.ref_table = k.ref_table) = 0
),
primary_keys AS (
    SELECT schema_id, table_name,
           coalesce(list(column_name ORDER BY key_position, column_name)
                    FILTER (side = 'source'), []) AS s,
           coalesce(list(column_name ORDER BY key_position, column_name)
                    FILTER (side = 'target'), []) AS t
    FROM tables LEFT JOIN (FROM paired_keys WHERE key_kind = 'P') USING (schema_id, table_name)
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT schema_id, table_name, ref_table FROM catalog_keys
    WHERE side = 'source' AND key_kind = 'R' AND ref_table <> table_name
      AND (schema_id, table_name) IN (FROM tables) AND (schema_id, ref_table) IN (FROM tables)
)"""

SCHEMA_COLUMN_DIFF = f"{_CATALOG_CTE} SELECT * FROM column_findings"
SCHEMA_NOT_NULL_DIFF = f"{_CATALOG_CTE} SELECT * FROM not_null_findings"
SCHEMA_INDEX_DIFF = f"{_CATALOG_CTE} SELECT * FROM index_findings"
SCHEMA_FOREIGN_KEY_DIFF = f"{_CATALOG_CTE} SELECT * FROM foreign_key_findings"

INDEX_COLUMN_LISTS = f"""{_CATALOG_CTE}
SELECT schema_id, table_name, side, key_name AS index_name, listed AS column_list FROM index_lists
"""

SCHEMA_PRIMARY_KEY_DIFF = f"""{_CATALOG_CTE}
SELECT schema_id, table_name,
       coalesce(array_to_string(s, ','), '') AS source_key,
       coalesce(array_to_string(t, ','), '') AS target_key,
       CASE WHEN len(s) <> len(t) THEN 'length' WHEN s <> t THEN 'position' ELSE 'match' END
           AS status,
       if(status = 'position', list_min([i FOR i IN range(1, len(s) + 1) IF s[i] <> t[i]]),
          NULL)::INT AS first_difference
FROM primary_keys
"""

SCHEMA_COMPARE = f"""{_CATALOG_CTE},
checked AS (
    SELECT schema_id, table_name,
           (schema_id, table_name) NOT IN (SELECT schema_id, table_name FROM column_findings)
               AS columns_ok,
           (schema_id, table_name) NOT IN (SELECT schema_id, table_name FROM not_null_findings)
               AS not_null_ok,
           (schema_id, table_name) NOT IN (SELECT schema_id, table_name FROM index_findings)
               AS indexes_ok,
           (schema_id, table_name) NOT IN (SELECT schema_id, table_name FROM foreign_key_findings)
               AS foreign_keys_ok,
           s = t AS primary_key_ok
    FROM primary_keys
)
SELECT *, if(columns_ok AND not_null_ok AND indexes_ok AND foreign_keys_ok AND primary_key_ok,
             'OK', 'ERROR') AS status
FROM checked
"""

SCHEMA_TYPE_MAPPING = f"""{_CATALOG_CTE}
SELECT schema_id, table_name, column_name, target_type,
       if(is_sized, data_length, NULL) AS target_length,
       target_type = 'text' AND upper(data_type) <> 'CLOB' AS is_fallback
FROM paired_columns WHERE side = 'source'
"""

FOREIGN_KEY_COLUMNS = f"""{_CATALOG_CTE}
SELECT schema_id, side, table_name, key_name, key_position, column_name, ref_table,
       (SELECT r.column_name FROM catalog_keys r
        WHERE r.key_kind IN ('P', 'U') AND r.schema_id = k.schema_id AND r.side = k.side
          AND r.table_name = k.ref_table AND r.key_name = k.ref_key_name
          AND r.key_position = k.key_position
        ORDER BY r.key_kind LIMIT 1) AS ref_column
FROM declared_keys k WHERE key_kind = 'R'
"""

COMPARE_COLUMN_LISTS = f"""{_CATALOG_CTE},
shared AS (
    SELECT schema_id, table_name, list_intersect(
               list(lower(column_name)) FILTER (side = 'source'),
               coalesce(list(lower(column_name)) FILTER (side = 'target'), [])) AS common
    FROM paired_columns GROUP BY ALL
),
lists AS (
    SELECT *, [lower(name) FOR name IN s] AS key_names,
           [name FOR name IN common IF name NOT IN ('update_datetime', 'seq_no')] AS wanted
    FROM shared JOIN primary_keys USING (schema_id, table_name)
)
SELECT schema_id, table_name, len(common)::INT AS common_count,
       coalesce(array_to_string(list_sort(list_distinct(wanted || key_names)), ','), '')
           AS compare_columns,
       len(key_names) > 0 AND list_has_all(common, key_names) AS comparable
FROM lists
"""

COPY_BATCH_SIZES = """
SELECT schema_id, table_name, count(*)::INT AS column_count,
       string_agg(lower(column_name), ',' ORDER BY ordinal_no, lower(column_name)) AS column_list,
       bool_or(upper(data_type) IN ('CLOB', 'LONGTEXT')) AS has_large_text,
       least(589815 // (10 * column_count), if(has_large_text, 100, 20000))::INT AS batch_size
FROM catalog_columns WHERE side = 'source' GROUP BY schema_id, table_name
"""

TABLE_LOAD_ORDER = f"""{_CATALOG_CTE},
ancestors AS (
    SELECT * FROM links
    UNION
    SELECT a.schema_id, a.table_name, l.ref_table
    FROM ancestors a JOIN links l ON l.schema_id = a.schema_id AND l.table_name = a.ref_table
),
blocked AS (
    SELECT schema_id, table_name FROM ancestors WHERE (schema_id, ref_table) IN (
        SELECT schema_id, table_name FROM ancestors WHERE table_name = ref_table)
),
chains AS (
    SELECT *, 0 AS steps FROM tables ANTI JOIN links USING (schema_id, table_name)
    UNION
    SELECT l.schema_id, l.table_name, steps + 1
    FROM (FROM links ANTI JOIN blocked USING (schema_id, table_name)) l
    JOIN chains c ON l.schema_id = c.schema_id AND l.ref_table = c.table_name
)
SELECT schema_id, table_name, count(DISTINCT ref_table)::INT AS parents, max(steps) AS load_wave
FROM tables
LEFT JOIN links USING (schema_id, table_name) LEFT JOIN chains USING (schema_id, table_name)
GROUP BY ALL
"""

TABLE_MIGRATION_GROUPS = f"""{_CATALOG_CTE},
neighbours AS (FROM links UNION SELECT schema_id, ref_table, table_name FROM links),
reached AS (
    SELECT *, table_name AS other FROM tables
    UNION
    SELECT r.schema_id, r.table_name, n.ref_table
    FROM reached r JOIN neighbours n ON n.schema_id = r.schema_id AND n.table_name = r.other
)
SELECT schema_id, table_name, min(other) AS group_name, count(*) AS group_size
FROM reached GROUP BY ALL
"""

CATALOG_LOAD_RULES = f"""
SELECT schema_id, table_name, rule_kind, column_name AS rule_name, column_name AS rule_columns,
       CASE WHEN rule_kind = 'max_length' AND data_type IN ('character', 'character varying')
            THEN data_length
            WHEN rule_kind = 'integer_bits'
            THEN 8 << list_position(['smallint', 'integer', 'bigint'], data_type)
            WHEN rule_kind = 'integer_digits' AND data_type = 'numeric'
            THEN data_precision - coalesce(data_scale, 0) END::BIGINT AS limit_value,
       NULL::VARCHAR AS ref_table, NULL::VARCHAR AS ref_columns
FROM catalog_columns,
     unnest(['not_null', 'max_length', 'integer_bits', 'integer_digits']) AS kinds(rule_kind)
WHERE side = 'target' AND if(rule_kind = 'not_null', not_null, limit_value IS NOT NULL)
UNION ALL
SELECT schema_id, table_name, if(key_kind = 'P', 'primary_key', 'unique'), key_name,
       string_agg(column_name, ',' ORDER BY key_position), NULL, NULL, NULL
FROM catalog_keys WHERE side = 'target' AND key_kind IN ('P', 'U') GROUP BY 1, 2, 3, 4
UNION ALL
SELECT schema_id, table_name, 'foreign_key', key_name,
       string_agg(column_name, ',' ORDER BY key_position), NULL, min(ref_table),
       if(count(ref_column) = count(*), string_agg(ref_column, ',' ORDER BY key_position), NULL)
FROM ({FOREIGN_KEY_COLUMNS}) WHERE side = 'target' GROUP BY 1, 2, 4
"""
