"""DuckDB reference SQL for the ``sentiment`` queries that have exact results."""

from bindery.queries import shared_sql as sql

_BOOK_FRAGMENTS = sql.fragments(
    sql.with_book_ids(sql.CORPUS), "book_id, file_id, line_no"
)

SENTENCE_SENTIMENT = f"SELECT * FROM {sql.sentence_sentiment('book_texts', 'book_id')}"

FIRST_SENTIMENT = sql.with_first_sentiment(
    f"(SELECT *, {sql.word_count('text')} AS num_words FROM book_texts)", "book_id"
)

SENTIMENT_ARC = f"""
SELECT book_id, (10 * sent_idx // total)::INT AS tenth, count(*) AS num_sentences,
       count(*) FILTER (sentiment = 'negative') AS num_negative, avg(score) AS mean_score
FROM (SELECT *, count(*) OVER (PARTITION BY book_id) AS total FROM ({SENTENCE_SENTIMENT}))
GROUP BY ALL
"""

BOOK_SENTIMENT = f"""
SELECT book_id, count(*) FILTER (sentiment = 'positive') AS num_positive,
       count(*) FILTER (sentiment = 'negative') AS num_negative,
       count(*) FILTER (sentiment = 'neutral') AS num_neutral,
       num_negative / nullif(num_positive + num_negative, 0) AS negative_share
FROM (SELECT DISTINCT book_id FROM {sql.with_book_ids(sql.CORPUS)})
LEFT JOIN ({sql.with_first_sentiment(_BOOK_FRAGMENTS, "file_id, line_no, frag_idx")}) USING (book_id)
GROUP BY book_id
"""

FEATURE_WEIGHTS = f"""
WITH passages AS (
    SELECT DISTINCT passage_id, text, label = 'positive' AS is_positive FROM rated_passages
    WHERE text IS NOT NULL AND label IN ('positive', 'negative') AND held_out IS NOT TRUE),
present AS (
    SELECT DISTINCT passage_id, is_positive, if(is_negated, 'not_', '') || word AS feature
    FROM {sql.negated_tokens("passages", "passage_id, is_positive")})
SELECT feature, count(*) FILTER (is_positive) AS num_positive,
       count(*) FILTER (NOT is_positive) AS num_negative,
       round(1000000 * ln(
           ((num_positive + 1) / (SELECT count(*) + 2 FROM passages AS p WHERE p.is_positive)) /
           ((num_negative + 1) / (SELECT count(*) + 2 FROM passages AS p WHERE NOT p.is_positive))
       ))::BIGINT AS weight
FROM present GROUP BY feature HAVING count(*) >= 2
"""
