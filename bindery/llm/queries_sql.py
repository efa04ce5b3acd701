"""DuckDB reference SQL for the exact queries in ``queries``, written for readability rather than scale."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _words_sql(
    text_expr: str = "coalesce(text, '')", word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> str:
    """Build a subquery that explodes each document into words, with the zero-based position in ``place``."""
    return f"""(
        SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word
        FROM (SELECT doc_id, regexp_extract_all({text_expr}, '{word_pattern}') AS words FROM documents))"""


def _phrase_sql(width: int) -> str:
    """Build SQL for the ``width``-word phrase starting at the current word, or null if too few words remain."""
    return " || ' ' || ".join(
        f"lead(word, {offset}) OVER in_text" for offset in range(width)
    )


def _in_flagged_phrase_sql(flag_col: str, width: int) -> str:
    """Build SQL that checks whether the current word is part of a flagged phrase."""
    return f"bool_or({flag_col}) OVER (in_text ROWS {width - 1} PRECEDING)"


_DOC_WINDOW_SQL = "WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)"

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY {_LOWERCASE_TEXT_SQL})
"""

DEDUPLICATED_WORDS = f"""
WITH phrases AS (SELECT *, {_phrase_sql(20)} AS phrase FROM {_words_sql()} {_DOC_WINDOW_SQL}),
flagged AS (
    SELECT *, phrase IS NOT NULL AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS seen
    FROM phrases),
judged AS (SELECT *, {_in_flagged_phrase_sql("seen", 20)} AS removed FROM flagged {_DOC_WINDOW_SQL})
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE words AS {_words_sql(_LOWERCASE_TEXT_SQL)},
shingles AS (
    SELECT doc_id, {_phrase_sql(4)} AS shingle FROM words {_DOC_WINDOW_SQL} QUALIFY shingle IS NOT NULL
    UNION SELECT doc_id, string_agg(word, ' ' ORDER BY place) FROM words GROUP BY doc_id HAVING count(*) < 4),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles AS x JOIN shingles AS y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM pairs JOIN sizes AS x ON a = x.doc_id JOIN sizes AS y ON b = y.doc_id
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)),
degrees AS (SELECT a AS doc_id, count(*) AS degree FROM links WHERE a != b GROUP BY a),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, coalesce(degree, 0) AS n_links
FROM reach JOIN sizes USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL
"""

# The columns of the quality report that do not depend on the fitted rules.
BASE_QUALITY_MEASURES = rf"""
WITH phrases AS (SELECT *, {_phrase_sql(3)} AS phrase FROM {_words_sql()} {_DOC_WINDOW_SQL}),
flagged AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS recurs FROM phrases),
judged AS (SELECT *, {_in_flagged_phrase_sql("recurs", 3)} AS repeated FROM flagged {_DOC_WINDOW_SQL}),
texts AS (
    SELECT doc_id, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\t-\r ]')) AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))
SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars, n_symbols,
       n_dup_lines, count(*) FILTER (repeated) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id, n_symbols, n_dup_lines
"""

_LICENSE_WORDS = _words_sql(_LOWERCASE_TEXT_SQL, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# The columns of the licence report that are derived from the base phrases.
BASE_LICENSE_POSITIONS = f"""
WITH places AS (
    SELECT *, CASE WHEN {_phrase_sql(4)} = 'under the mit license' THEN 'mit'
                   WHEN {_phrase_sql(4)} = 'apache license version 2' THEN 'apache-2'
                   WHEN {_phrase_sql(3)} = 'cc by nc' THEN 'cc-by-nc' END AS label
    FROM {_LICENSE_WORDS} {_DOC_WINDOW_SQL})
SELECT doc_id, count(word) AS n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""
