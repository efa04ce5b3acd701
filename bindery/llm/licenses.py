"""Licence notice detection using a positional index of rare words.

For each template, the index stores the words of its leading key phrase that are rarest in the corpus, along with
their offsets. Only those words are looked up in a document. Where all of a template's indexed words occur at the
expected offsets, its key phrases are verified word by word, and the match is scored against the full wording.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bindery.llm import arrays
from bindery.llm.batches import Columns, map_batches, with_computed_columns
from bindery.llm.license_templates import TEMPLATES, Template

_INDEXED_WORDS = 3
# Maximum distance, in words, between a non-leading key phrase and its expected position.
_MATCH_SLACK = 12
# Lower-cases A-Z and maps non-alphanumeric ASCII characters to spaces.
_CASE_FOLD_TABLE = np.arange(256, dtype=np.uint8)
_CASE_FOLD_TABLE[:128] = [
    ord(char.lower() if char.isalnum() else " ") for char in map(chr, range(128))
]


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``notices``, a list of ``start, template, label, score`` ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. ``start`` is the
    zero-based word offset of the leading key phrase, and ``template`` is an index into ``templates``. ``score`` is
    the fraction of the template's words found nearby, weighted by their IDF across all rows. Only the scores
    depend on other rows. Ids are ignored, and a null or empty text has no notices.
    """
    index = _TemplateIndex(templates)
    texts = docs.selectExpr("string(text) AS text")
    counts = map_batches(texts, index.count_documents, "word int, documents long")
    totals = counts.groupBy("word").agg(F.sum("documents")).collect()
    if totals:
        *doc_frequencies, num_docs = (doc_count for _, doc_count in sorted(totals))
        index.idf = 1 + np.log((1 + num_docs) / (1 + np.array(doc_frequencies)))
    schema = "n_words long, notices array<struct<start: long, template: int, label: string, score: double>>"
    return with_computed_columns(docs, index.scan, schema)


class _CompiledTemplate(NamedTuple):
    """A template encoded as word ids, with the span of each key phrase."""

    label: str
    words: np.ndarray
    phrases: list[range]


class _TemplateIndex:
    """Templates compiled against a shared vocabulary, with each word's inverse document frequency."""

    def __init__(self, templates: Sequence[Template]):
        self.vocabulary = _split(
            pa.array([wording for _, wording in templates], pa.string())
        ).vocabulary
        self.idf = np.ones(len(self.vocabulary))
        self.templates = [self._compile(template) for template in templates]

    def count_documents(self, batch: pa.RecordBatch) -> Columns:
        """Return the document frequency of each template word, plus a final row with the document count."""
        word_ids, offsets = self._number(batch["text"])
        occurs = np.zeros((len(self.vocabulary) + 1, len(batch)), bool)
        occurs[word_ids, arrays.parent_indices(offsets)] = occurs[-1] = True
        return np.arange(len(occurs)), occurs.sum(axis=1)

    def scan(self, batch: pa.RecordBatch) -> Columns:
        word_ids, offsets = self._number(batch["text"])
        notices = [[] for _ in range(len(batch))]
        for template_id, position in self._candidates(word_ids):
            template = self.templates[template_id]
            row = np.searchsorted(offsets, position, "right") - 1
            doc_words = word_ids[offsets[row] : offsets[row + 1]]
            start = position - int(offsets[row])
            match_start = start - template.phrases[0].start
            if all(self._phrases_found(template, doc_words, match_start)):
                notices[row].append(
                    (
                        start,
                        template_id,
                        template.label,
                        self._score(template, doc_words, match_start),
                    )
                )
        return np.diff(offsets), [sorted(doc_notices) for doc_notices in notices]

    def _compile(self, template: Template) -> _CompiledTemplate:
        word_ids, offsets = self._number(
            pa.array(template.wording.replace("]", "[").split("["))
        )
        phrases = [
            range(start, end) for start, end in zip(offsets[1:-1:2], offsets[2::2])
        ]
        if not phrases or not all(phrases):
            raise ValueError(
                f"A template needs key phrases in square brackets, but got {template.wording!r}"
            )
        return _CompiledTemplate(template.label, word_ids, phrases)

    def _number(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's id in the template vocabulary (-1 if absent) and the offsets of the texts."""
        words = _split(texts)
        vocabulary_ids = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        return vocabulary_ids[words.codes], words.bounds

    def _candidates(self, word_ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield a template index and leading phrase position wherever all of the template's indexed words align."""
        postings = [self._postings(template) for template in self.templates]
        indexed_words = {
            word for template_postings in postings for word, _ in template_postings
        }
        hits = np.flatnonzero(np.isin(word_ids, list(indexed_words)))
        positions = {word: hits[word_ids[hits] == word] for word in indexed_words}
        for template_id, template_postings in enumerate(postings):
            starts = reduce(
                np.intersect1d,
                (positions[word] - offset for word, offset in template_postings),
            )
            yield from (
                (template_id, position) for position in starts[starts >= 0].tolist()
            )

    def _postings(self, template: _CompiledTemplate) -> list[tuple[int, int]]:
        """Return the rarest words of the leading phrase, with their offsets within it."""
        first_phrase = template.words[template.phrases[0]]
        return [
            (first_phrase[offset], offset)
            for offset in np.argsort(-self.idf[first_phrase])[:_INDEXED_WORDS]
        ]

    def _phrases_found(
        self, template: _CompiledTemplate, doc_words: np.ndarray, match_start: int
    ) -> Iterator[bool]:
        for phrase in template.phrases:
            slack = 0 if phrase is template.phrases[0] else _MATCH_SLACK
            starts = range(
                max(match_start + phrase.start - slack, 0),
                match_start + phrase.start + slack + 1,
            )
            expected = template.words[phrase].tolist()
            yield any(
                doc_words[start : start + len(expected)].tolist() == expected
                for start in starts
            )

    def _score(
        self, template: _CompiledTemplate, doc_words: np.ndarray, match_start: int
    ) -> float:
        context = doc_words[
            max(match_start - _MATCH_SLACK, 0) : match_start
            + len(template.words)
            + _MATCH_SLACK
        ]
        return float(
            np.average(
                np.isin(template.words, context), weights=self.idf[template.words]
            )
        )


def _split(texts: pa.Array) -> arrays.EncodedWords:
    data, offsets = arrays.flatten_bytes(texts.fill_null(""))
    return arrays.split_words(
        arrays.as_binary(_CASE_FOLD_TABLE[data], offsets).view(pa.string())
    )
