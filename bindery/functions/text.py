"""Column expressions for text cleaning, word counting and splitting.

Whitespace in this module always means ASCII whitespace: U+0009 to U+000D and the space. Non-breaking
spaces and other Unicode separators are treated as ordinary characters.
"""

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substring,
    try_element_at,
    when,
    zeroifnull,
)

# The marker that starts a new book in a dump, and the delimiter that splits a line into fragments.
BOOK_MARKER = "isbn"
FRAGMENT_DELIMITER = "isbn-13"
# Legal boilerplate removed during cleaning.
BOILERPLATE = ("isbn", "copyright", "all rights reserved", "printed in the u.s.a")

WHITE_SPACE = "\t\n\x0b\x0c\r "

TrimMode = Literal["space", "control"]
_TRIMMED_CHARACTERS = {"space": " ", "control": "".join(map(chr, range(ord(" ") + 1)))}

# Word boundaries are explicit because \b differs between Java versions. Java lookbehinds count UTF-16 code
# units, and a letter may take two. A combining accent belongs to the preceding letter or digit.
_WORD_ACCENTS_PATTERN = r"(?=\p{Mn})(?<=[\p{L}\p{Nd}]{1,2})\p{Mn}++"
_NOT_AFTER_WORD = r"(?<![_\p{L}\p{Nd}]{1,2})"
_NOT_BEFORE_WORD = r"(?![_\p{L}\p{Nd}\p{Mn}])"


def as_column(column: Column | str) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(column) if isinstance(column, str) else column


def is_book_start(line: Column | str, marker: str = BOOK_MARKER) -> Column:
    """Return whether the line contains the marker (case-sensitive). A null line yields false."""
    return coalesce(as_column(line).contains(marker), lit(False))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~as_column(text).rlike(r"\S")


def trim_text(text: Column | str, mode: TrimMode = "space") -> Column:
    """Trim leading and trailing spaces, or all characters up to U+0020 with ``mode="control"``."""
    if mode not in _TRIMMED_CHARACTERS:
        raise ValueError(
            f"mode must be one of {sorted(_TRIMMED_CHARACTERS)}, not {mode!r}"
        )
    return btrim(text, lit(_TRIMMED_CHARACTERS[mode]))


def lowercase_text(text: Column | str) -> Column:
    """Lowercase the text using Unicode's default case mapping."""
    return lower(text)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace into a single space."""
    # The pattern skips single spaces, by far the most common case, to avoid needless replacements.
    return regexp_replace(text, r"\s(?:\s++|(?<! ))", " ")


def phrase_pattern(phrases: Sequence[str]) -> str:
    """Build a Java regex that matches any of the phrases at word boundaries.

    A lookbehind cannot span an unbounded number of combining accents, so the pattern also consumes a word's
    accents plus a following character that could start a phrase. That match is group 1, never a phrase.
    """
    if not phrases or not all(phrases):
        raise ValueError("phrases must be one or more non-empty strings")
    any_phrase = "|".join(re.escape(phrase) for phrase in phrases)
    initials = re.escape("".join(sorted({phrase[0] for phrase in phrases})))
    whole_phrase = (
        f"(?={any_phrase}){_NOT_AFTER_WORD}(?:{any_phrase}){_NOT_BEFORE_WORD}"
    )
    # The lookaheads reject almost every position before an expensive lookbehind is evaluated.
    return rf"(?=[{initials}\x{{300}}-\x{{10FFFF}}])(?:({_WORD_ACCENTS_PATTERN}[{initials}])|{whole_phrase})"


def strip_metadata(text: Column | str, phrases: Sequence[str] = BOILERPLATE) -> Column:
    """Remove whole-word matches of the phrases in a single pass, preserving surrounding spaces."""
    return regexp_replace(text, phrase_pattern(phrases), "$1")


def normalize_text(
    text: Column | str, trim: TrimMode = "space", lowercase: bool = False
) -> Column:
    """Trim, optionally lowercase, and collapse whitespace, without removing boilerplate."""
    trimmed = trim_text(text, trim)
    return normalize_whitespace(lowercase_text(trimmed) if lowercase else trimmed)


def clean_text(
    text: Column | str,
    trim: TrimMode = "space",
    lowercase: bool = False,
    phrases: Sequence[str] = BOILERPLATE,
) -> Column:
    """Normalize the text, then remove boilerplate. This can leave leading, trailing and double spaces."""
    return strip_metadata(normalize_text(text, trim, lowercase), phrases)


def split_on_periods(text: Column | str) -> Column:
    """Split on periods, without trimming or dropping empty strings."""
    return split(text, r"\.")


def split_on_whitespace(text: Column | str) -> Column:
    """Split on runs of whitespace. Leading or trailing whitespace yields an empty string at that end."""
    return split(text, r"\s+")


def split_count(text: Column | str) -> Column:
    """Count whitespace-separated parts, including empty ones: 3 for ``"a b "`` and 2 for ``" "``."""
    return array_size(split_on_whitespace(text))


def word_count(text: Column | str) -> Column:
    """Count words, ignoring trailing whitespace: 2 for ``"a b "`` and 0 for ``" "``.

    Leading whitespace still counts as one empty word, as does the empty string.
    """
    return word_count_from_split_count(text, split_count(text))


def word_count_from_split_count(text: Column | str, num_parts: Column) -> Column:
    """Derive ``word_count`` from a precomputed ``split_count`` without splitting the text again."""
    ends_in_space = substring(text, -1, 1).rlike(r"\s")
    return num_parts - when(~ends_in_space, 0).when(is_blank(text), 2).otherwise(1)


def extract_words(text: Column | str) -> Column:
    """Extract the non-empty words delimited by periods or whitespace, without normalizing them."""
    return regexp_extract_all(text, lit(f"[^.{WHITE_SPACE}]+"), 0)


def split_at_delimiter(
    line: Column | str, delimiter: str = FRAGMENT_DELIMITER
) -> Column:
    """Split on the ``delimiter`` regex and drop trailing empty strings.

    An empty line yields one empty string, and a line containing only delimiters yields an empty array.
    """
    line = as_column(line)
    parts = split(line, delimiter)
    last_non_empty = try_element_at(array_remove(parts, ""), lit(-1))
    slice_length = zeroifnull(
        size(parts) + 1 - array_position(reverse(parts), last_non_empty)
    )
    return when(~line.rlike(delimiter), array(line)).otherwise(
        F.slice(parts, 1, slice_length)
    )
