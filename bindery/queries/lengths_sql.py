"""DuckDB reference SQL for the ``lengths`` queries."""

from bindery.queries import shared_sql as sql

_CORPUS_BOOKS = sql.cleaned(sql.books(sql.CORPUS))


def clean_lengths(books: str) -> str:
    """Build a query for each book's word count after cleaning."""
    return f"SELECT book_id, {sql.piece_count('text')} AS num_words FROM {sql.cleaned(books)}"


def histogram(lengths_query: str) -> str:
    """Build a query for a histogram of book lengths with up to 50 bins."""
    return f"""
        SELECT ((num_words - shortest) // width)::INT AS bin, (shortest + bin * width)::BIGINT AS lo,
               lo + width AS hi, count(*) AS num_books
        FROM (SELECT num_words, min(num_words) OVER () AS shortest,
                     (max(num_words) OVER () - shortest) // 50 + 1 AS width
              FROM ({lengths_query}) WHERE num_words IS NOT NULL)
        GROUP BY ALL"""


def top_ten_by_length(lengths_query: str) -> str:
    """Build a query for the ten longest books."""
    return f"""
        SELECT (row_number() OVER (ORDER BY num_words DESC, book_id) - 1)::INT AS rank, book_id, num_words
        FROM ({lengths_query}) WHERE num_words IS NOT NULL QUALIFY rank < 10"""


WORD_COUNTS = f"""
SELECT book_id, {sql.word_count("text")} AS num_words, {sql.piece_count("text")} AS num_pieces
FROM book_texts
"""

CLEAN_BOOK_LENGTHS = clean_lengths("book_texts")

LONG_BOOKS = f"""
SELECT book_id, text, {sql.word_count("text")} AS num_words FROM book_texts WHERE num_words >= 5000
"""

LENGTH_FREQUENCY = f"""
SELECT num_words, count(*) AS num_books FROM ({WORD_COUNTS}) WHERE num_words IS NOT NULL GROUP BY ALL
"""

LENGTH_HISTOGRAM = histogram(CLEAN_BOOK_LENGTHS)

TOP_BOOKS = top_ten_by_length(CLEAN_BOOK_LENGTHS)

TOP_BOOKS_PER_FILE = f"""
SELECT file_id,
       (row_number() OVER (PARTITION BY file_id ORDER BY num_words DESC, book_id) - 1)::INT AS rank,
       book_id, num_words
FROM (SELECT file_id, book_id, {sql.piece_count("text")} AS num_words FROM {_CORPUS_BOOKS})
QUALIFY rank < 10
"""

FRAGMENT_LENGTH_SUMMARY = f"""
SELECT count(*) AS num_fragments, coalesce(sum(num_words), 0)::BIGINT AS total_words,
       avg(num_words) AS mean_words, median(num_words)::DOUBLE AS median_words
FROM {sql.fragments(sql.COMBINED_LINES, "src")}
"""

LENGTH_PERCENTILES = f"""
WITH books AS (SELECT * FROM {_CORPUS_BOOKS}),
lengths(unit, num_words) AS (
    SELECT 'book', {sql.piece_count("text")} FROM books
    UNION ALL SELECT 'sentence', {sql.piece_count("sentence")} FROM {sql.full_stop_sentences("books")}
    UNION ALL SELECT 'fragment', num_words FROM {sql.fragments("corpus_lines", "file_id")}),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY unit) AS num_items,
           count(*) OVER (PARTITION BY unit ORDER BY num_words) AS reached
    FROM lengths)
SELECT unit, pct, num_items, min(num_words) AS num_words
FROM (SELECT *, unnest([1, 10, 25, 50, 75, 90, 99]) AS pct FROM (SELECT DISTINCT * FROM ranked))
WHERE 100 * reached >= pct * num_items GROUP BY ALL
"""
