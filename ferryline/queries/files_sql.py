"""DuckDB reference SQL for the queries in :mod:`ferryline.queries.files`."""

from ferryline.queries.shared_sql import json_of_type, trimmed

_BOOKS_CTE = f"""
WITH book_pages AS (
    SELECT line_id, {json_of_type("line_text", "ARRAY")} -> '$[*]' AS items
    FROM landing_lines WHERE file_name LIKE '%.json'
),
books AS (
    SELECT *, row_number() OVER (ORDER BY line_id, place) - 1 AS row_index
    FROM (SELECT line_id, unnest(items) AS book, generate_subscripts(items, 1) AS place
          FROM book_pages
          WHERE len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items))
)"""

BOOK_PAGES_TO_CSV = f"""{_BOOKS_CTE}
SELECT coalesce(book ->> 'id', '') AS book_id, coalesce(book ->> 'name', '') AS book_name,
       coalesce(book ->> 'jan', '') AS jan, coalesce(book ->> 'publisher', '') AS publisher
FROM books
"""

BOOK_BLOCKS_IN_ORDER = f"""{_BOOKS_CTE}
SELECT row_index, row_index // 10 AS block_no, line_id, book ->> 'id' AS book_id FROM books
"""

BOOK_PAGE_BY_NUMBER = f"""{_BOOKS_CTE}
SELECT request_no, row_index, book ->> 'id' AS book_id, book ->> 'name' AS book_name
FROM books JOIN (VALUES (1, 0, 9), (2, 50, 74), (3, 99900, 99999), (4, 0, 2), (5, 95, 144))
    requests (request_no, first_index, last_index) ON row_index BETWEEN first_index AND last_index
"""

# Build the Vietnamese character class by composing each vowel with the five tone marks.
_PHRASES_CTE = """
WITH letters AS (
    SELECT '[đăâêôơư' || string_agg(nfc_normalize(vowel || chr(tone)), '') || ']' AS pattern
    FROM (SELECT vowel, unnest([768, 769, 771, 777, 803]) AS tone
          FROM (SELECT unnest(string_split('a ă â e ê i o ô ơ u ư y', ' ')) AS vowel))
),
cells AS (
    SELECT *, regexp_matches(lower(cell_text), (SELECT pattern FROM letters)) AS flagged
    FROM sheet_cells
),
dictionary AS (
    SELECT * FROM glossary WHERE translated_text IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY source_text)
)"""

TRANSLATE_WORKBOOKS = rf"""{_PHRASES_CTE}
SELECT cell_id, regexp_replace(workbook, '\.xlsx', '_JP.xlsx') AS output_workbook,
       if(flagged, if(entry_id IS NULL, 'missing', 'translated'), 'skipped') AS outcome,
       if(outcome = 'translated', translated_text, cell_text) AS result_text
FROM cells LEFT JOIN dictionary ON source_text = cell_text
"""

GLOSSARY_REFRESH = f"""{_PHRASES_CTE}
SELECT source_text, translated_text, count(cell_id) AS hits,
       hits + coalesce(d.usage_count, 0) AS usage_count
FROM dictionary d LEFT JOIN cells ON source_text = cell_text AND flagged
GROUP BY source_text, translated_text, d.usage_count HAVING hits + coalesce(d.usage_count, 0) >= 2
"""

UNTRANSLATED_PHRASES = f"""{_PHRASES_CTE}
SELECT cell_text, count(*) AS cells, count(DISTINCT workbook) AS workbooks,
       min(cell_id) AS first_cell_id
FROM cells ANTI JOIN dictionary ON source_text = cell_text WHERE flagged GROUP BY cell_text
"""

CLEAN_TRANSLATIONS = f"""
WITH steps AS (
    SELECT *, {trimmed("translated_text")} AS bare,
           if(bare LIKE '「%」' AND source_text NOT LIKE '%「%' AND source_text NOT LIKE '%」%',
              bare[2:-2], bare) AS unwrapped
    FROM glossary
)
SELECT entry_id,
       if(unwrapped LIKE '"%' AND unwrapped LIKE '%"' AND source_text NOT LIKE '%"%',
          trim(unwrapped, '"'), unwrapped) AS cleaned_text,
       cleaned_text IS DISTINCT FROM translated_text AS was_changed
FROM steps
"""
