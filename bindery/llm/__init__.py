"""Corpus preparation for language-model training: filtering, deduplication, tokenization and packing.

Every operator takes a DataFrame with ``doc_id`` (an integer document identifier) and ``text``, and follows
the same contract:

- Null text is treated as empty, and an empty input yields an empty result.
- Texts are never truncated, regardless of length.
- Other columns never affect the result. Columns added by an operator overwrite existing columns of the
  same name, and the rest pass through.

Each operator's docstring describes how it handles duplicate rows, ties and null IDs.
"""
