"""Shared DuckDB SQL builders that mirror the library's logic, favouring readability over scalability.

A ``table`` argument must be a table name or a parenthesized subquery.
"""

SPACE = r"[\t-\r ]"
_NON_SPACE = r"[^\t-\r ]"
_PHRASE = r"(?:isbn|copyright|all rights reserved|printed in the u\.s\.a)"
_WORD_PART = r"(?:[\pL\p{Nd}]\p{Mn}*|_)"
# DuckDB does not support regex lookaround. This pattern consumes whole words instead, so a phrase
# (group 2) only matches at word boundaries; groups 1 and 3 capture the words to keep.
WORD_OR_PHRASE = (
    rf"({_PHRASE}(?:\p{{Mn}}+|{_WORD_PART}){_WORD_PART}*)|({_PHRASE})|({_WORD_PART}+)"
)
_SENTENCE = rf"(?s){_NON_SPACE}.*?(?:[.!?]{SPACE}|\z)"
_TOKEN = rf"[\pL\pN]+(?:[''-][\pL\pN]+)*|{_NON_SPACE}"

CORPUS = "(SELECT 0 AS src, * FROM corpus_lines)"
COMBINED_LINES = (
    "(SELECT 0 AS src, * FROM corpus_lines UNION ALL SELECT 1, * FROM added_lines)"
)
CURRENT_LINES = """(
    SELECT * FROM line_feed WHERE file_id IS NOT NULL AND line_no IS NOT NULL AND line IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_id, line_no ORDER BY sent_at DESC NULLS LAST, delivery_id DESC) = 1)"""


def trim_controls(text: str) -> str:
    """Build an expression that trims leading and trailing characters up to U+0020."""
    return rf"regexp_replace({text}, '\A[\x00- ]+|[\x00- ]+\z', '', 'g')"


def collapse_spaces(text: str) -> str:
    """Build an expression that collapses each run of whitespace into a single space."""
    return f"regexp_replace({text}, '{SPACE}+', ' ', 'g')"


def strip_phrases(text: str) -> str:
    """Build an expression that removes boilerplate phrases matched at word boundaries."""
    return rf"regexp_replace({text}, '{WORD_OR_PHRASE}', '\1\3', 'g')"


def normalized(lowercase: bool = False) -> str:
    """Build an expression that normalizes the ``text`` column before boilerplate removal."""
    return collapse_spaces(
        f"lower({trim_controls('text')})" if lowercase else "trim(text, ' ')"
    )


def pieces(text: str) -> str:
    """Build an expression that splits the text on runs of whitespace."""
    return f"string_split({collapse_spaces(text)}, ' ')"


def piece_count(text: str) -> str:
    """Build an expression that counts the elements of ``pieces``, including empty strings."""
    return f"len({pieces(text)})::INT"


def word_count(text: str) -> str:
    """Build an expression that counts the elements of ``pieces``, excluding trailing empty strings."""
    return f"""(CASE WHEN regexp_full_match({text}, '{SPACE}+') THEN 0
        ELSE {piece_count(text)} - regexp_matches({text}, '{SPACE}$')::INT END)"""


def cleaned(table: str, lowercase: bool = False) -> str:
    """Build a subquery that cleans the table's ``text`` column."""
    return f"(SELECT * REPLACE ({strip_phrases(normalized(lowercase))} AS text) FROM {table})"


def exploded(
    table: str, keep_cols: str, list_expr: str, index_col: str, value_col: str
) -> str:
    """Build a subquery that explodes ``list_expr`` with a zero-based index, retaining ``keep_cols``."""
    return f"""(
        SELECT {keep_cols}, (generate_subscripts(items, 1) - 1)::INT AS {index_col}, unnest(items) AS {value_col}
        FROM (SELECT {keep_cols}, {list_expr} AS items FROM {table}))"""


def with_book_ids(table: str) -> str:
    """Build a subquery that assigns a ``book_id`` to each line."""
    running_marker_count = (
        "sum(contains(line, 'isbn')::INT) OVER (ORDER BY src, file_id, line_no)"
    )
    return f"(SELECT *, {running_marker_count}::BIGINT AS book_id FROM {table})"


def books(table: str) -> str:
    """Build a subquery that groups lines into uncleaned books, each with its starting file."""
    return f"""(
        SELECT book_id, string_agg(line, chr(10) ORDER BY src, file_id, line_no) AS text,
               count(*) AS num_lines, first(file_id ORDER BY src, file_id) AS file_id,
               min(src) AS first_src, max(src) AS last_src
        FROM {with_book_ids(table)} GROUP BY book_id HAVING text != '')"""


def fragments(table: str, key: str) -> str:
    """Build a subquery that splits lines into fragments with their word counts."""
    stripped_line = "regexp_replace(line, '(isbn-13)+$', '')"
    parts = f"CASE WHEN line = '' OR {stripped_line} != '' THEN string_split({stripped_line}, 'isbn-13') END"
    return f"""(
        SELECT *, {piece_count("text")} AS num_words
        FROM (SELECT {key}, frag_idx, {trim_controls("part")} AS text
              FROM {exploded(table, key, parts, "frag_idx", "part")}))"""


def plain_words(table: str, keep_cols: str) -> str:
    """Build a subquery that splits lines into non-empty words on full stops and whitespace."""
    return exploded(
        table, keep_cols, r"regexp_extract_all(line, '[^.\t-\r ]+')", "word_idx", "word"
    )


def full_stop_sentences(table: str, keep_cols: str = "book_id") -> str:
    """Build a subquery that splits texts into sentences on every full stop."""
    return exploded(table, keep_cols, "string_split(text, '.')", "sent_idx", "sentence")


def statistics(table: str, by: str | None = None, drop_empty: bool = False) -> str:
    """Build a query for the six corpus statistics of cleaned texts, optionally grouped by one column."""
    words = pieces("sentence")
    if drop_empty:
        words = f"list_filter({words}, lambda word: word != '')"
    group_prefix = f"{by}, " if by else ""
    return f"""
        WITH texts AS (SELECT {group_prefix} text FROM {table}),
        sentences AS (
            SELECT {group_prefix} {words} AS words
            FROM (SELECT {group_prefix} unnest(string_split(text, '.')) AS sentence FROM texts))
        SELECT {group_prefix} count(book) AS num_books, count(size) AS num_sentences,
               count(word) AS num_words, count(DISTINCT word) AS num_unique_words,
               avg(size) AS mean_words_per_sentence,
               quantile_disc(size, 0.5)::DOUBLE AS median_words_per_sentence
        FROM (SELECT {group_prefix} 1 AS book FROM texts
              UNION ALL BY NAME SELECT {group_prefix} len(words) AS size FROM sentences WHERE size > 0
              UNION ALL BY NAME SELECT {group_prefix} unnest(words) AS word FROM sentences)
        GROUP BY ALL"""


def sentences(table: str, key: str, column: str = "text") -> str:
    """Build a subquery that segments texts into sentences at terminal punctuation followed by whitespace."""
    sentence_list = f"""list_filter(
        list_transform(regexp_extract_all({column}, '{_SENTENCE}'), lambda s: {trim_controls("s")}),
        lambda s: s != '')"""
    return exploded(table, key, sentence_list, "sent_idx", "sentence")


def tokens(table: str, key: str, column: str = "text") -> str:
    """Build a subquery that tokenizes the output of ``sentences``."""
    token_list = f"regexp_extract_all(sentence, '{_TOKEN}')"
    return exploded(
        sentences(table, key, column),
        f"{key}, sent_idx",
        token_list,
        "token_idx",
        "token",
    )


def negated_tokens(table: str, key: str) -> str:
    """Build a subquery that adds a lowercase ``word`` and an ``is_negated`` flag to ``tokens``."""
    previous_token = f"lag(lower(token), 1, '') OVER (PARTITION BY {key}, sent_idx ORDER BY token_idx)"
    return f"""(
        SELECT *, lower(token) AS word, {previous_token} IN ('not', 'no', 'never') AS is_negated
        FROM {tokens(table, key)})"""


def sentence_sentiment(table: str, key: str) -> str:
    """Build a subquery for the sentiment score and label of each sentence from ``sentences``."""
    return f"""(
        SELECT {key}, sent_idx,
               coalesce(sum(CASE WHEN is_negated THEN -weight ELSE weight END), 0)::BIGINT AS score,
               CASE WHEN score >= 0 THEN 'positive' ELSE 'negative' END AS sentiment
        FROM {negated_tokens(table, key)}
        LEFT JOIN (SELECT lower(word) AS word, max(weight) AS weight FROM polarity_words GROUP BY 1)
        USING (word) GROUP BY {key}, sent_idx)"""


def with_first_sentiment(table: str, key: str) -> str:
    """Build a query that labels each text with the sentiment of its first sentence."""
    return f"""
        WITH texts AS (SELECT * FROM {table})
        SELECT texts.*, coalesce(sentiment, 'neutral') AS sentiment FROM texts
        LEFT JOIN (SELECT * FROM {sentence_sentiment("texts", key)} WHERE sent_idx = 0) USING ({key})"""
