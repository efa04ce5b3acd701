"""DuckDB reference SQL for the merged tables in ``incremental``, computed over both inputs at once."""

from bindery.queries import shared_sql as sql

MERGED_BOOKS = f"""
SELECT book_id, text, num_lines,
       CASE WHEN last_src = 0 THEN 'kept' WHEN first_src = 1 THEN 'added' ELSE 'extended' END AS status
FROM {sql.books(sql.COMBINED_LINES)}
"""

MERGED_VOCABULARY = f"""
SELECT word, count(*) AS occurrences, count(*) FILTER (src = 1) AS added_occurrences,
       min(src) = 1 AS is_new
FROM {sql.plain_words(sql.COMBINED_LINES, "src")} GROUP BY word
"""
