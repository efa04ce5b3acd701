"""DuckDB reference SQL for the ``texts`` queries."""

from bindery.queries import shared_sql as sql

_SENTENCES = sql.full_stop_sentences(sql.cleaned("book_texts"))


def _deletions(lowercase: bool) -> str:
    matches = (
        f"regexp_extract_all({sql.normalized(lowercase)}, '{sql.WORD_OR_PHRASE}', 2)"
    )
    return f"SELECT book_id, unnest({matches}) AS phrase, {lowercase} AS lowered FROM book_texts"


DOCUMENT_TEXTS = "SELECT doc_id, text FROM documents"

SAMPLED_BOOKS = """
SELECT book_id, text FROM book_texts
WHERE ('0x' || md5('42:' || book_id)[:8])::BIGINT < 0.01 * 4294967296
"""

TRIMMED_TEXTS = f"""
SELECT book_id, trim(text, ' ') AS spaces_trimmed, {sql.trim_controls("text")} AS controls_trimmed
FROM book_texts
"""

LOWERCASE_TEXTS = "SELECT book_id, lower(text) AS text FROM book_texts"

COLLAPSED_TEXTS = (
    f"SELECT book_id, {sql.collapse_spaces('text')} AS text FROM book_texts"
)

STRIPPED_TEXTS = f"SELECT book_id, {sql.strip_phrases('text')} AS text FROM book_texts"

CLEAN_BOOKS = f"SELECT * FROM {sql.cleaned('book_texts')}"

CLEAN_LOWERCASE_BOOKS = f"SELECT * FROM {sql.cleaned('book_texts', lowercase=True)}"

BOILERPLATE_AUDIT = f"""
SELECT phrase, count(*) FILTER (NOT lowered) AS num_deleted,
       count(DISTINCT book_id) FILTER (NOT lowered) AS num_books,
       count(*) FILTER (lowered) AS num_deleted_lowercase
FROM (VALUES ('isbn'), ('copyright'), ('all rights reserved'), ('printed in the u.s.a')) AS p(phrase)
LEFT JOIN ({_deletions(False)} UNION ALL {_deletions(True)}) USING (phrase)
GROUP BY phrase
"""

SENTENCES = f"SELECT *, {sql.piece_count('sentence')} AS num_words FROM {_SENTENCES}"

SENTENCE_LENGTHS = f"SELECT * EXCLUDE (sentence) FROM ({SENTENCES})"

WORDS = f"""
SELECT * FROM {sql.exploded(_SENTENCES, "book_id, sent_idx", sql.pieces("sentence"), "word_idx", "word")}
"""
