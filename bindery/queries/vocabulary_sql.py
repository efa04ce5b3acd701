"""DuckDB reference SQL for the ``vocabulary`` queries that have exact results."""

from bindery.queries import shared_sql as sql
from bindery.queries.language_sql import LEMMATIZED_TOKENS

_BOOK_WORDS = sql.plain_words(sql.with_book_ids(sql.CORPUS), "book_id")
_TERM_COUNTS = rf"""
SELECT book_id, lower(token) AS term, count(*) AS occurrences
FROM {sql.tokens("book_texts", "book_id")} ANTI JOIN stop_words ON lower(token) = lower(word)
WHERE regexp_matches(token, '^\pL') GROUP BY ALL
"""

WORD_FREQUENCIES = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT book_id) AS num_books,
       row_number() OVER (ORDER BY count(*) DESC, word) AS rank
FROM {_BOOK_WORDS} GROUP BY word
"""

VOCABULARY_GROWTH = f"""
WITH words AS (SELECT *, min(book_id) OVER (PARTITION BY word) AS first_book FROM {_BOOK_WORDS})
SELECT *, sum(num_words) OVER (ORDER BY book_id)::BIGINT AS total_words,
       sum(new_words) OVER (ORDER BY book_id)::BIGINT AS total_unique_words
FROM (SELECT book_id, count(word) AS num_words,
             count(DISTINCT word) FILTER (first_book = book_id) AS new_words
      FROM (SELECT DISTINCT book_id FROM {sql.with_book_ids(sql.CORPUS)})
      LEFT JOIN words USING (book_id) GROUP BY book_id)
"""

NUMBERED_TERM_COUNTS = f"""
SELECT book_id, term, dense_rank() OVER (ORDER BY total DESC, term) - 1 AS term_id, occurrences
FROM (SELECT *, sum(occurrences) OVER (PARTITION BY term) AS total FROM ({_TERM_COUNTS}))
"""

BOOK_KEYWORDS = f"""
SELECT book_id,
       (row_number() OVER (PARTITION BY book_id ORDER BY round(score, 9) DESC, term) - 1)::INT AS rank,
       term, occurrences, score
FROM (SELECT *, occurrences * ln(
                count(DISTINCT book_id) OVER () / count(*) OVER (PARTITION BY term)) AS score
      FROM ({_TERM_COUNTS}))
QUALIFY rank < 10
"""

COLLOCATIONS = rf"""
WITH uses AS (
    SELECT book_id, lower(token) AS first_word,
           lead(lower(token)) OVER (PARTITION BY file_id, line_no, sent_idx ORDER BY token_idx) AS second_word
    FROM {sql.tokens(sql.with_book_ids(sql.CORPUS), "book_id, file_id, line_no", "line")}),
pairs AS (
    SELECT first_word, second_word, count(*) AS occurrences, count(DISTINCT book_id) AS num_books
    FROM uses WHERE regexp_matches(first_word, '^\pL') AND regexp_matches(second_word, '^\pL') GROUP BY ALL),
lifted AS (
    SELECT *, occurrences * sum(occurrences) OVER () / (sum(occurrences) OVER (PARTITION BY first_word)
              * sum(occurrences) OVER (PARTITION BY second_word)) AS lift
    FROM pairs)
SELECT * FROM lifted ANTI JOIN stop_words ON lower(word) IN (first_word, second_word)
WHERE occurrences >= 5 AND lift > 1
"""

CONCORDANCE = f"""
SELECT file_id, line_no, sent_idx, token_idx, book_id, lower(lemma) AS word,
       coalesce(string_agg(token, ' ') OVER (book ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '') AS left_context,
       token,
       coalesce(string_agg(token, ' ') OVER (book ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '') AS right_context
FROM ({LEMMATIZED_TOKENS}) JOIN {sql.with_book_ids(sql.CORPUS)} USING (file_id, line_no)
WINDOW book AS (PARTITION BY book_id ORDER BY file_id, line_no, sent_idx, token_idx)
QUALIFY word IN ('go', 'child', 'happy')
"""
