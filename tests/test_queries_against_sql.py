"""Compare every query that can be expressed in SQL with its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bindery.queries import (
    incremental,
    incremental_sql,
    language,
    language_sql,
    lengths,
    lengths_sql,
    lines,
    lines_sql,
    sentiment,
    sentiment_sql,
    statistics,
    statistics_sql,
    texts,
    texts_sql,
    vocabulary,
    vocabulary_sql,
)
from tests.helpers import STRESS_SETTINGS, assert_same_table, configured, run_sql

REFERENCE_SQL = {
    lines.union_corpus: lines_sql.NUMBERED_UNION,
    lines.head_lines: lines_sql.HEAD_LINES,
    lines.file_profile: lines_sql.FILE_PROFILE,
    lines.marker_flags: lines_sql.MARKER_FLAGS,
    lines.marker_audit: lines_sql.MARKER_AUDIT,
    lines.split_on_delimiter: lines_sql.FRAGMENTS,
    lines.assign_book_ids: lines_sql.BOOK_IDS,
    lines.group_lines_to_books: lines_sql.BOOKS,
    lines.book_index: lines_sql.BOOK_INDEX,
    lines.book_sections: lines_sql.BOOK_SECTIONS,
    lines.concat_by_key: lines_sql.FEED_FILE_TEXTS,
    texts.documents_as_texts: texts_sql.DOCUMENT_TEXTS,
    texts.sample_books: texts_sql.SAMPLED_BOOKS,
    texts.trim_text: texts_sql.TRIMMED_TEXTS,
    texts.lowercase_text: texts_sql.LOWERCASE_TEXTS,
    texts.normalize_whitespace: texts_sql.COLLAPSED_TEXTS,
    texts.strip_metadata: texts_sql.STRIPPED_TEXTS,
    texts.clean_books: texts_sql.CLEAN_BOOKS,
    texts.clean_books_lowercase: texts_sql.CLEAN_LOWERCASE_BOOKS,
    texts.boilerplate_audit: texts_sql.BOILERPLATE_AUDIT,
    texts.explode_sentences: texts_sql.SENTENCES,
    texts.words_per_sentence: texts_sql.SENTENCE_LENGTHS,
    texts.explode_words: texts_sql.WORDS,
    statistics.corpus_statistics: statistics_sql.COLLECTION_STATISTICS,
    statistics.count_books: statistics_sql.BOOK_COUNT,
    statistics.count_sentences: statistics_sql.SENTENCE_COUNT,
    statistics.count_words: statistics_sql.WORD_COUNT,
    statistics.count_unique_words: statistics_sql.UNIQUE_WORD_COUNT,
    statistics.mean_words_per_sentence: statistics_sql.MEAN_SENTENCE_LENGTH,
    statistics.median_words_per_sentence: statistics_sql.MEDIAN_SENTENCE_LENGTH,
    statistics.document_statistics: statistics_sql.STATISTICS_BY_LANGUAGE,
    statistics.corpus_statistics_nonempty: statistics_sql.NONEMPTY_STATISTICS,
    statistics.book_statistics: statistics_sql.STATISTICS_BY_BOOK,
    statistics.sentence_length_distribution: statistics_sql.SENTENCE_LENGTH_DISTRIBUTION,
    lengths.word_count: lengths_sql.WORD_COUNTS,
    lengths.words_per_book: lengths_sql.CLEAN_BOOK_LENGTHS,
    lengths.filter_min_words: lengths_sql.LONG_BOOKS,
    lengths.length_frequency: lengths_sql.LENGTH_FREQUENCY,
    lengths.length_histogram: lengths_sql.LENGTH_HISTOGRAM,
    lengths.top_books: lengths_sql.TOP_BOOKS,
    lengths.top_books_per_file: lengths_sql.TOP_BOOKS_PER_FILE,
    lengths.word_count_summary: lengths_sql.FRAGMENT_LENGTH_SUMMARY,
    lengths.length_percentiles: lengths_sql.LENGTH_PERCENTILES,
    vocabulary.word_frequencies: vocabulary_sql.WORD_FREQUENCIES,
    vocabulary.vocabulary_growth: vocabulary_sql.VOCABULARY_GROWTH,
    vocabulary.book_term_counts: vocabulary_sql.NUMBERED_TERM_COUNTS,
    vocabulary.book_keywords: vocabulary_sql.BOOK_KEYWORDS,
    vocabulary.collocations: vocabulary_sql.COLLOCATIONS,
    vocabulary.concordance: vocabulary_sql.CONCORDANCE,
    language.assemble_document: language_sql.DOCUMENT_LAYER,
    language.detect_sentences: language_sql.SENTENCES,
    language.tokenize: language_sql.TOKENS,
    language.spell_correct: language_sql.CORRECTED_TOKENS,
    language.corpus_misspellings: language_sql.MISSPELLINGS,
    language.spelling_variant_groups: language_sql.VARIANT_GROUPS,
    language.lemmatize: language_sql.LEMMATIZED_TOKENS,
    language.lemma_frequencies: language_sql.LEMMA_FREQUENCIES,
    sentiment.analyze_sentiment: sentiment_sql.SENTENCE_SENTIMENT,
    sentiment.first_sentiment: sentiment_sql.FIRST_SENTIMENT,
    sentiment.sentiment_arc: sentiment_sql.SENTIMENT_ARC,
    sentiment.book_sentiment: sentiment_sql.BOOK_SENTIMENT,
    sentiment.train_sentiment_model: sentiment_sql.FEATURE_WEIGHTS,
    incremental.append_books: incremental_sql.MERGED_BOOKS,
    incremental.merge_vocabulary: incremental_sql.MERGED_VOCABULARY,
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request, spark):
    """Yield the directory of the sample, edge-case (under stress settings) or empty corpus."""
    with configured(spark, STRESS_SETTINGS if request.param == "odd_dir" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Yield a future per query. Queries run concurrently because they mostly wait on tables this small."""

    def run_query(query):
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in REFERENCE_SQL}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(data_dir, results, query):
    assert_same_table(results[query].result(), run_sql(REFERENCE_SQL[query], data_dir))
