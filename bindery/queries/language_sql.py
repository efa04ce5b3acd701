"""DuckDB reference SQL for the ``language`` queries that do not use a stemmer or model."""

from bindery.queries import shared_sql as sql

_BOOK_TOKENS = sql.tokens("book_texts", "book_id")
_LINE_TOKENS = sql.tokens("corpus_lines", "file_id, line_no", "line")
_LEMMAS = (
    "(SELECT lower(form) AS form, min(lemma) AS lemma FROM lemma_forms GROUP BY 1)"
)
_WORD_COUNTS = f"""(
    SELECT lower(token) AS word, count(*) AS freq FROM {_LINE_TOKENS}
    WHERE regexp_full_match(word, '[a-z]{{3,30}}') GROUP BY ALL)"""


def _best_spelling_candidates(words: str, dictionary: str) -> str:
    """Build a subquery for each word's most frequent dictionary match at edit distance 1.

    Words at that distance share a single-character deletion variant, which is used as the join key.
    """
    join_keys = "unnest(list_transform(range(length(word) + 1), lambda i: word[:i] || word[i + 2:]))"
    return f"""(
        SELECT w.word, k.word AS neighbour, k.freq AS neighbour_freq
        FROM (SELECT word, {join_keys} AS key FROM {words}) AS w
        JOIN (SELECT word, freq, {join_keys} AS key FROM {dictionary}) AS k USING (key)
        WHERE damerau_levenshtein(w.word, k.word) = 1
        QUALIFY row_number() OVER (PARTITION BY w.word ORDER BY k.freq DESC, k.word) = 1)"""


def _correct_tokens(tokens: str) -> str:
    return f"""
        WITH tokens AS (SELECT * FROM {tokens}),
        listed AS (
            SELECT lower(word) AS word, max(coalesce(freq, 0)) AS freq FROM spelling_words
            WHERE regexp_full_match(lower(word), '[a-z]+') GROUP BY 1),
        suspects AS (
            SELECT lower(token) AS word FROM tokens WHERE regexp_full_match(word, '[a-z]{{3,30}}')
            EXCEPT SELECT word FROM listed)
        SELECT tokens.*, coalesce(neighbour, token) AS corrected
        FROM tokens LEFT JOIN {_best_spelling_candidates("suspects", "listed")} ON lower(token) = word"""


SENTENCES = f"SELECT * FROM {sql.sentences('book_texts', 'book_id')}"

TOKENS = f"SELECT * FROM {_BOOK_TOKENS}"

DOCUMENT_LAYER = """
SELECT book_id, 0 AS sent_idx, 0 AS idx, text AS result FROM book_texts WHERE text IS NOT NULL
"""

CORRECTED_TOKENS = _correct_tokens(_LINE_TOKENS)

LEMMATIZED_TOKENS = f"""
SELECT tokens.*, coalesce(lemma, token) AS lemma
FROM {_LINE_TOKENS} AS tokens LEFT JOIN {_LEMMAS} ON lower(token) = form
"""

LEMMA_FREQUENCIES = rf"""
SELECT lower(coalesce(lemma, corrected)) AS lemma, count(*) AS occurrences,
       count(DISTINCT lower(token)) AS num_forms, count(DISTINCT book_id) AS num_books
FROM ({_correct_tokens(_BOOK_TOKENS)}) LEFT JOIN {_LEMMAS} ON lower(corrected) = form
WHERE regexp_matches(token, '^\pL') GROUP BY 1
"""

MISSPELLINGS = f"""
WITH words AS {_WORD_COUNTS},
rare AS (SELECT * FROM words WHERE freq < 5), common AS (SELECT * FROM words WHERE freq >= 5)
SELECT word, freq AS occurrences, neighbour AS correction, neighbour_freq AS correction_occurrences
FROM rare JOIN {_best_spelling_candidates("rare", "common")} USING (word)
"""

VARIANT_GROUPS = f"""
WITH RECURSIVE words AS {_WORD_COUNTS},
parents AS (
    SELECT word AS child, neighbour AS parent
    FROM words JOIN {_best_spelling_candidates("words", "words")} USING (word)
    WHERE neighbour_freq >= 2 * freq),
walks AS (
    SELECT word, freq, word AS reached, 0 AS steps FROM words
    UNION ALL SELECT word, freq, parent, steps + 1 FROM walks JOIN parents ON reached = child)
SELECT word, freq AS occurrences, arg_max(reached, steps) AS head_word, max(steps) AS num_steps
FROM walks GROUP BY ALL
"""
