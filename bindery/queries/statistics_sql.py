"""DuckDB reference SQL for the ``statistics`` queries."""

from bindery.queries import shared_sql as sql

_CORPUS_BOOKS = sql.cleaned(sql.books(sql.CORPUS))

COLLECTION_STATISTICS = sql.statistics(sql.cleaned("book_texts"))
BOOK_COUNT = "SELECT count(*) AS num_books FROM book_texts"
SENTENCE_COUNT = f"SELECT num_sentences FROM ({COLLECTION_STATISTICS})"
WORD_COUNT = f"SELECT num_words FROM ({COLLECTION_STATISTICS})"
UNIQUE_WORD_COUNT = f"SELECT num_unique_words FROM ({COLLECTION_STATISTICS})"
MEAN_SENTENCE_LENGTH = f"SELECT mean_words_per_sentence FROM ({COLLECTION_STATISTICS})"
MEDIAN_SENTENCE_LENGTH = (
    f"SELECT median_words_per_sentence FROM ({COLLECTION_STATISTICS})"
)

STATISTICS_BY_LANGUAGE = sql.statistics(sql.cleaned("documents"), by="lang")

NONEMPTY_STATISTICS = sql.statistics(_CORPUS_BOOKS, drop_empty=True)

STATISTICS_BY_BOOK = f"""
SELECT * EXCLUDE (num_books) FROM ({sql.statistics(_CORPUS_BOOKS, by="book_id")})
"""

SENTENCE_LENGTH_DISTRIBUTION = f"""
SELECT *,
       sum(num_sentences) OVER (ORDER BY num_words) / sum(num_sentences) OVER () AS cumulative_share
FROM (SELECT {sql.piece_count("sentence")} AS num_words, count(*) AS num_sentences
      FROM {sql.full_stop_sentences(_CORPUS_BOOKS)} GROUP BY ALL)
"""
