"""DuckDB reference SQL for the queries in :mod:`ferryline.queries.copying`."""

from ferryline.queries.shared_sql import json_of_type

COPY_TABLE_LIST = """
SELECT 1 AS list_no, 'product_source' AS source_table, 'product_copy' AS target_table,
       count(*) AS source_rows, count(*) AS copied_rows, 'Success' AS status
FROM product_source
UNION ALL SELECT 2, 'audit_trail', 'audit_trail', count(*), count(*), 'Success' FROM audit_trail
UNION ALL SELECT 3, 'no_such_table', 'no_such_table', 0, 0, 'Failed'
UNION ALL SELECT 4, 'orders', 'order_copy', count(*), count(*), 'Success' FROM orders
"""

MIGRATE_BY_KEY_RANGES = """
WITH span AS (
    SELECT min(scn) AS lowest, max(scn) AS highest,
           greatest(1, (highest::HUGEINT - lowest + 1) // 8) AS size, unnest(range(8)) AS range_no
    FROM audit_trail
),
ranges AS (
    SELECT range_no::INT AS range_no, (lowest + range_no * size)::BIGINT AS low_key,
           if(range_no = 7, highest, low_key + size - 1)::BIGINT AS high_key
    FROM span
)
SELECT ranges.*, count(entry_id) AS source_rows, count(entry_id) AS copied_rows
FROM ranges
LEFT JOIN audit_trail ON scn BETWEEN low_key AND high_key OR (scn IS NULL AND range_no = 0)
GROUP BY ALL
"""

MIGRATE_VIA_LOAD_FILES = "SELECT * EXCLUDE (label_raw) FROM product_source"

COPY_BACK_UPPER_CASE = """
WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(nullif(COLUMNS(*)::VARCHAR, '')) FROM product_target)
    ON COLUMNS(*) INTO NAME column_name VALUE null_values
)
SELECT ordinal_position::INT AS ordinal_no, upper(column_name) AS column_name,
       (SELECT count(*) FROM product_target) AS copied_rows, null_values
FROM nulls JOIN information_schema.columns USING (column_name)
WHERE table_name = 'product_target'
"""

COPY_WITH_REJECTS = """
WITH checked AS (
    SELECT product_id, barcode, nullif(concat_ws(',',
        if(product_name IS NULL, 'name_null', NULL),
        if(length(product_name) > 60, 'name_too_long', NULL),
        if(parent_id NOT IN (SELECT product_id FROM product_source), 'parent_missing', NULL),
        if(stock_qty NOT BETWEEN -32768 AND 32767, 'stock_out_of_range', NULL)), '') AS failed
    FROM product_source
),
judged AS (
    SELECT product_id, coalesce(failed, if(barcode IS NOT NULL AND product_id >
        min(product_id) OVER (PARTITION BY barcode, failed), 'barcode_taken', NULL)) AS reasons
    FROM checked
)
SELECT product_id, reasons IS NULL AS loaded, reasons FROM judged
"""

COPY_ISOLATING_REFUSALS = """
WITH RECURSIVE numbered AS (
    SELECT product_id, price, row_number() OVER (ORDER BY product_id) - 1 AS place,
           count(*) OVER () AS total
    FROM product_source
),
offered AS (
    SELECT product_id, price, place, place // 50000 * 50000 AS low,
           least(50000, total - low) AS size, 1 AS offers
    FROM numbered
    UNION ALL
    SELECT product_id, price, place, if(place < low + size // 2, low, low + size // 2),
           if(place < low + size // 2, size // 2, size - size // 2), offers + 1
    FROM (SELECT * FROM offered QUALIFY size > 1 AND bool_or(price < 0) OVER (PARTITION BY low))
)
SELECT product_id, price, coalesce(price >= 0, true) AS loaded, max(offers) AS offers
FROM offered GROUP BY product_id, price
"""

REJECT_CASCADE = """
WITH RECURSIVE rejected AS (
    SELECT product_id, product_id AS cause_id,
           if(product_name IS NULL, 'name_null', 'parent_missing') AS cause, 0 AS depth
    FROM product_source
    WHERE product_name IS NULL OR parent_id NOT IN (SELECT product_id FROM product_source)
    UNION ALL
    SELECT child.product_id, cause_id, cause, depth + 1
    FROM product_source child JOIN rejected ON child.parent_id = rejected.product_id
    WHERE child.product_name IS NOT NULL
)
SELECT * FROM rejected
"""

COPY_TRIAL_ROWS = """
SELECT product_id, barcode, product_name, price, updated_at
FROM product_source ORDER BY product_id LIMIT 500000
"""

COPY_RESUME_AFTER_STOP = """
SELECT product_id, count(*) AS copies, false AS appended FROM product_target GROUP BY product_id
UNION ALL
SELECT product_id, 1, true FROM product_source ANTI JOIN product_target USING (product_id)
"""

COPY_INCREMENTAL_UPSERT = """
WITH taken AS (SELECT * FROM product_source WHERE updated_at > TIMESTAMP '2025-03-03 00:00:00')
SELECT product_id, product_name, price, updated_at,
       if(product_id IN (SELECT product_id FROM product_target), 'updated', 'inserted') AS action
FROM taken
UNION ALL
SELECT product_id, product_name, price, updated_at, 'kept'
FROM product_target ANTI JOIN taken USING (product_id)
"""

INSERT_SCRIPT = """
SELECT product_id,
       'INSERT INTO PRODUCT (PRODUCT_ID, PRODUCT_NAME, PRICE, STOCK_QTY, ON_SALE, UPDATED_AT, NOTE)'
       || ' VALUES (' || product_id
       || ', ' || coalesce($$'$$ || replace(product_name, $$'$$, $$''$$) || $$'$$, 'NULL')
       || ', ' || coalesce(price::VARCHAR, 'NULL')
       || ', ' || coalesce(stock_qty::VARCHAR, 'NULL')
       || ', ' || coalesce($$'$$ || on_sale || $$'$$, 'NULL')
       || ', ' || coalesce($$TO_TIMESTAMP('$$ || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')
                           || $$', 'YYYY-MM-DD HH24:MI:SS.FF6')$$, 'NULL')
       || ', ' || coalesce($$'$$ || replace(note, $$'$$, $$''$$) || $$'$$, 'NULL')
       || ')' AS insert_sql
FROM product_source
"""

PAGE_BY_OFFSET = """
SELECT row_number() OVER (ORDER BY shop_id NULLS LAST, barcode NULLS LAST, product_id) AS row_no,
       product_id, shop_id, barcode, product_name
FROM product_source WHERE on_sale
QUALIFY row_no BETWEEN 101 AND 100100
"""

CASH_ROUND_PRICES = """
SELECT product_id, price,
       (if(price < 0, ceil(price * 20), round(price * 20)) * 0.05)::DECIMAL(12, 2) AS cash_price
FROM product_source
"""

LAST_CATEGORY = f"""
SELECT product_id, json_array_length(path)::INT AS path_length, path ->> '$[#-1]' AS last_category
FROM (SELECT product_id, {json_of_type("category_json", "ARRAY")} AS path FROM product_source)
"""
