"""Sentence segmentation and tokenization for the linguistic annotation layers."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_extract_all

from bindery.functions.text import as_column

# Groups use possessive quantifiers; otherwise Java recurses per repetition and overflows on long matches.
SENTENCE_PATTERN = r"\S[^.!?]*(?:[.!?](?!\s)[^.!?]*)*+[.!?]?"
WORD_PATTERN = r"[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*+"
TOKEN_PATTERN = rf"{WORD_PATTERN}|\S"


def extract_raw_sentences(text: Column | str) -> Column:
    """Extract sentences, each ending at a ``.``, ``!`` or ``?`` before whitespace, or at the end of text."""
    return regexp_extract_all(text, lit(SENTENCE_PATTERN), 0)


def extract_first_raw_sentence(text: Column | str) -> Column:
    """Return the first sentence of ``extract_raw_sentences``, or an empty string if there is none."""
    return regexp_extract(text, SENTENCE_PATTERN, 0)


def tokens(text: Column | str) -> Column:
    """Tokenize into words (keeping inner apostrophes and hyphens) and single non-whitespace characters."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def extract_word_tokens(text: Column | str) -> Column:
    """Extract only the alphanumeric word ``tokens``."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def starts_with_letter(token: Column | str) -> Column:
    """Return whether the token starts with a Unicode letter."""
    return as_column(token).rlike(r"\A\p{L}")


def is_plain_word(
    word: Column | str, min_length: int = 1, max_length: int | None = None
) -> Column:
    """Return whether the word contains only the letters a-z and is within the length limits."""
    return as_column(word).rlike(rf"\A[a-z]{{{min_length},{max_length or ''}}}\z")
