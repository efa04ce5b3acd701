"""DuckDB reference SQL for the ``lines`` queries."""

from bindery.queries import shared_sql as sql

NUMBERED_UNION = f"""
SELECT src, file_id, line_no, row_number() OVER (ORDER BY src, file_id, line_no) AS line_index, line
FROM {sql.COMBINED_LINES}
"""

HEAD_LINES = """
SELECT row_number() OVER (ORDER BY file_id, line_no) AS line_index, file_id, line_no, line
FROM corpus_lines QUALIFY line_index <= 100000
"""

FILE_PROFILE = rf"""
SELECT src, file_id, count(*) AS num_lines,
       count(*) FILTER (regexp_full_match(line, '{sql.SPACE}*')) AS num_blank,
       count(*) FILTER (contains(line, 'isbn')) AS num_markers,
       count(*) FILTER (regexp_matches(line, '[A-Z]')) AS num_upper,
       count(*) FILTER (regexp_matches(line, '[^\x00-\x7f]')) AS num_non_ascii,
       sum(length(line))::BIGINT AS num_chars, max(length(line))::INT AS max_chars
FROM {sql.COMBINED_LINES} GROUP BY ALL
"""

MARKER_FLAGS = (
    "SELECT file_id, line_no, contains(line, 'isbn') AS is_book_start FROM corpus_lines"
)

MARKER_AUDIT = """
SELECT file_id, line_no, line,
       CASE WHEN NOT contains(line, 'isbn') THEN 'missed'
            WHEN NOT regexp_matches(line, '(^|[^a-z])isbn($|[^a-z])') THEN 'embedded'
            WHEN contains(lag(line) OVER (ORDER BY file_id, line_no), 'isbn') THEN 'repeat'
            ELSE 'plain' END AS kind
FROM corpus_lines QUALIFY regexp_matches(line, '[iI][sS][bB][nN]')
"""

FRAGMENTS = f"SELECT * FROM {sql.fragments('corpus_lines', 'file_id, line_no')}"

BOOK_IDS = f"""
SELECT file_id, line_no, contains(line, 'isbn') AS is_book_start, book_id
FROM {sql.with_book_ids(sql.CORPUS)}
"""

BOOKS = f"SELECT book_id, text, num_lines FROM {sql.books(sql.CORPUS)}"

BOOK_INDEX = f"""
SELECT book_id,
       min(file_id) AS first_file_id, first(line_no ORDER BY file_id, line_no) AS first_line_no,
       max(file_id) AS last_file_id, last(line_no ORDER BY file_id, line_no) AS last_line_no,
       first(line ORDER BY file_id, line_no) AS first_line,
       count(*) AS num_lines, count(DISTINCT file_id) AS num_files
FROM {sql.with_book_ids(sql.CORPUS)} GROUP BY book_id
"""

BOOK_SECTIONS = f"""
SELECT book_id, file_id, ((place - 1) // 200)::INT AS section_idx,
       string_agg(line, chr(10) ORDER BY line_no) AS text, count(*)::INT AS num_lines
FROM (SELECT *, row_number() OVER (PARTITION BY book_id, file_id ORDER BY line_no) AS place
      FROM {sql.with_book_ids(sql.CORPUS)})
GROUP BY ALL
"""

FEED_FILE_TEXTS = f"""
SELECT file_id, string_agg(line, ' ' ORDER BY line_no) AS text, count(*) AS num_lines
FROM {sql.CURRENT_LINES} GROUP BY file_id
"""
