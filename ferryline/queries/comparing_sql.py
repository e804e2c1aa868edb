"""DuckDB reference SQL for the queries in :mod:`ferryline.queries.comparing`."""

from ferryline.queries.shared_sql import SYNC_CHANGES_CTE, trimmed

_TEXT_COLUMNS = (
    "barcode",
    "product_name",
    "size_class",
    "update_user_id",
    "category_json",
    "note",
)
_EXACT_COLUMNS = (
    "shop_id",
    "parent_id",
    "price",
    "stock_qty",
    "on_sale",
    "release_date",
)
_CELL_VALUES = ", ".join(
    [
        *[f"('{name}', {trimmed(name)}, NULL::DOUBLE)" for name in _TEXT_COLUMNS],
        *[f"('{name}', {name}::VARCHAR, NULL)" for name in _EXACT_COLUMNS],
        "('updated_at', strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), NULL)",
        "('weight_kg', NULL, weight_kg::DOUBLE)",
        "('tax_rate', NULL, tax_rate)",
    ]
)

# CTEs for each ID's diff status and the column comparisons for IDs that occur once on each side.
_COMPARISON_CTE = f"""
WITH loaded AS (SELECT product_id, count(*) AS target_rows FROM product_target GROUP BY ALL),
source_cells AS (SELECT product_id, unnest([{_CELL_VALUES}]) AS cell FROM product_source),
target_cells AS (SELECT product_id, unnest([{_CELL_VALUES}]) AS cell FROM product_target),
cells AS (
    SELECT s.product_id, s.cell[1] AS column_name, s.cell[2] AS source_text,
           t.cell[2] AS target_text, s.cell[3] AS source_number, t.cell[3] AS target_number,
           source_text IS DISTINCT FROM target_text
           OR (source_number IS DISTINCT FROM target_number AND NOT coalesce(
               abs(source_number - target_number) <= if(column_name = 'tax_rate', 1e-9, 1e-6),
               false)) AS differs
    FROM source_cells s
    JOIN target_cells t ON s.product_id = t.product_id AND s.cell[1] = t.cell[1]
    WHERE s.product_id IN (SELECT product_id FROM loaded WHERE target_rows = 1)
),
changed AS (
    SELECT product_id, string_agg(column_name, ',' ORDER BY column_name) AS diff_fields
    FROM cells WHERE differs GROUP BY ALL
),
ids AS (
    SELECT product_id,
           CASE WHEN product_source.product_id IS NULL THEN 'target_only'
                WHEN target_rows IS NULL THEN 'source_only'
                WHEN target_rows > 1 THEN 'repeated'
                WHEN diff_fields IS NOT NULL THEN 'changed' ELSE 'equal' END AS status,
           diff_fields, coalesce(target_rows, 0) AS target_rows
    FROM product_source FULL JOIN loaded USING (product_id) LEFT JOIN changed USING (product_id)
)"""

TABLE_DIFF = f"{_COMPARISON_CTE} SELECT * FROM ids WHERE status <> 'equal'"

TABLE_DIFF_SUMMARY = f"""{_COMPARISON_CTE}
SELECT (SELECT count(*) FROM product_source) AS source_rows,
       (SELECT count(*) FROM product_target) AS target_rows,
       count(*) FILTER (status = 'target_only') AS target_only_ids,
       count(*) FILTER (status = 'source_only') AS source_only_ids,
       count(*) FILTER (status = 'repeated') AS repeated_ids,
       count(*) FILTER (status = 'changed') AS changed_ids,
       count(*) FILTER (status = 'equal') AS equal_ids,
       equal_ids = count(*) AS is_identical
FROM ids
"""

TABLE_DIFF_VALUES = (
    f"{_COMPARISON_CTE} SELECT * EXCLUDE (differs) FROM cells WHERE differs"
)

TABLE_DIFF_BY_COLUMN = f"""{_COMPARISON_CTE}
SELECT column_name, count(product_id) AS compared, count(*) FILTER (differs) AS differing,
       count(*) FILTER (differs AND target_text IS NULL AND target_number IS NULL) AS lost,
       count(*) FILTER (differs AND source_text IS NULL AND source_number IS NULL) AS filled,
       differing - lost - filled AS altered
FROM (SELECT unnest({[*_TEXT_COLUMNS, *_EXACT_COLUMNS, "updated_at", "weight_kg", "tax_rate"]}) AS column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

TABLE_REPAIR_MERGE = f"""{_COMPARISON_CTE}
SELECT product_id, 'kept' AS action, product_name, price, stock_qty, updated_at
FROM product_target JOIN ids USING (product_id) WHERE status = 'equal'
UNION ALL
SELECT product_id, if(status = 'source_only', 'inserted', 'replaced'),
       product_name, price, stock_qty, updated_at
FROM product_source JOIN ids USING (product_id) WHERE status <> 'equal'
"""

_BOTH_SIDES = """(
    SELECT 'source' AS side, * FROM product_source
    UNION ALL BY NAME SELECT 'target' AS side, * FROM product_target
)"""
_SOURCE_COUNT = "count(*) FILTER (side = 'source')"
_TARGET_COUNT = "count(*) FILTER (side = 'target')"

TABLE_DIFF_BY_BUSINESS_KEY = f"""
WITH keyed AS (
    SELECT shop_id, {trimmed("barcode")} AS barcode,
           {_SOURCE_COUNT} AS source_rows, {_TARGET_COUNT} AS target_rows,
           concat_ws(',', if(count(DISTINCT [{trimmed("note")}]) > 1, 'note', NULL),
                          if(count(DISTINCT [price]) > 1, 'price', NULL),
                          if(count(DISTINCT [stock_qty]) > 1, 'stock_qty', NULL)) AS differing
    FROM {_BOTH_SIDES} WHERE on_sale GROUP BY 1, 2
)
SELECT * EXCLUDE (differing),
       CASE WHEN source_rows = 0 THEN 'target_only' WHEN target_rows = 0 THEN 'source_only'
            WHEN source_rows + target_rows > 2 THEN 'repeated'
            WHEN differing <> '' THEN 'changed' END AS status,
       if(status = 'changed', differing, NULL) AS diff_fields
FROM keyed WHERE status IS NOT NULL
"""

QUERY_DIFF = f"""
SELECT shop_id, size_class, product_name, price,
       {_SOURCE_COUNT} AS source_count, {_TARGET_COUNT} AS target_count
FROM {_BOTH_SIDES} WHERE stock_qty > 0 GROUP BY ALL HAVING source_count <> target_count
"""

VERIFY_COPY_COUNTS = f"""
SELECT shop_id, {_SOURCE_COUNT} AS source_rows, {_TARGET_COUNT} AS target_rows,
       source_rows = target_rows AS counts_match
FROM {_BOTH_SIDES} WHERE on_sale AND stock_qty > 0 GROUP BY shop_id
"""

ROW_HASHES = f"""
WITH texts AS (
    SELECT side, product_id, strftime(updated_at, '%Y-%m-%dT%H:%M:%SZ') AS stamp,
           [shop_id::VARCHAR, lower(hex({trimmed("barcode")})), stamp] AS key_parts,
           [product_id::VARCHAR, {trimmed("barcode")}, {trimmed("product_name")}, price::VARCHAR,
            stock_qty::VARCHAR, on_sale::VARCHAR, stamp, {trimmed("note")}] AS parts
    FROM {_BOTH_SIDES}
)
SELECT side, product_id,
       array_to_string([coalesce(part, 'NULL') FOR part IN key_parts], '|') AS key_text,
       sha256(array_to_string([coalesce(part, 'NULL') FOR part IN parts], '|')) AS row_hash
FROM texts
"""

MISSING_KEY_RUNS = f"""
WITH ids AS (
    SELECT product_id, if(min(side) = max(side), min(side) || '_only', 'both') AS status
    FROM {_BOTH_SIDES} GROUP BY product_id
),
starts AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (ORDER BY product_id) AS opens FROM ids
),
runs AS (SELECT *, sum(opens::INT) OVER (ORDER BY product_id) AS run FROM starts)
SELECT min(product_id) AS first_id, max(product_id) AS last_id, status, count(*) AS id_count
FROM runs WHERE status <> 'both' GROUP BY run, status
"""

CUTOVER_CHECK = f"""
WITH {SYNC_CHANGES_CTE},
latest AS (
    SELECT * FROM sync_changes QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY product_id)
),
caught_up AS (
    SELECT product_id, count(*) AS copies, min({trimmed("product_name")}) AS name
    FROM (SELECT product_id, product_name FROM product_target ANTI JOIN latest USING (product_id)
          UNION ALL SELECT product_id, product_name FROM latest WHERE op <> 'd')
    GROUP BY product_id
)
SELECT product_id,
       CASE WHEN product_source.product_id IS NULL THEN 'target_only'
            WHEN copies IS NULL THEN 'source_only' WHEN copies > 1 THEN 'repeated'
            WHEN name IS DISTINCT FROM {trimmed("product_name")} THEN 'name_differs' END AS status,
       product_id IN (SELECT product_id FROM latest) AS replayed
FROM product_source FULL JOIN caught_up USING (product_id) WHERE status IS NOT NULL
"""
