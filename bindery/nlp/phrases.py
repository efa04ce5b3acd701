"""Collocation extraction and keyword-in-context (KWIC) concordances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    sequence,
    when,
)

from bindery.functions.aggregates import collect_sorted
from bindery.functions.tokens import starts_with_letter
from bindery.nlp.morphology import lemma_dictionary, lemmatize
from bindery.nlp.tokenization import detect_sentences, tokenize, tokenize_in_context
from bindery.operators.blocks import (
    block_key,
    line_key,
    repartition_by_block,
    with_block,
)
from bindery.operators.books import assign_book_ids
from bindery.operators.joins import SkewAwareLookup
from bindery.operators.ordering import with_rank
from bindery.operators.placement import estimate_num_partitions
from bindery.sources.workspace import checkpoint

# Maximum number of stop words sent with each task. The rest are filtered out after bigrams are counted.
_EARLY_STOP_WORDS = 2000
# Bigrams with a stop word are aggregated in buckets of this many books to avoid skew on frequent bigrams.
_BOOKS_PER_BUCKET = 2**14


def find_collocations(
    lines: DataFrame, stop_words: DataFrame, min_occurrences: int = 5
) -> DataFrame:
    """Find lower-cased bigrams that occur within sentences more often than expected by chance.

    Each row has ``occurrences``, ``num_books`` and ``lift``, the ratio of the observed count to the count
    expected if the two words were independent. Bigrams containing a stop word contribute to the
    expected counts but are excluded from the output.
    """
    num_partitions = estimate_num_partitions(lines, "line")
    book_bigram_key = ["book_id", "first_word", "second_word"]
    book_lines = assign_book_ids(with_block(lines), tasks=num_partitions)
    tokens = tokenize_in_context(detect_sentences(book_lines, "line"))
    bigrams = tokens.withColumns(
        {"first_word": lower("token"), "second_word": lower("following")}
    )
    bigrams = bigrams.filter(
        starts_with_letter("first_word") & starts_with_letter("second_word")
    )
    bigrams = _mask_stop_words(bigrams, stop_words)
    # Pre-aggregate each block locally. Few bigrams repeat within a book, so keep the same partition count.
    bigrams = (
        bigrams.groupBy(*block_key(lines), *book_bigram_key)
        .count()
        .repartition(num_partitions, *book_bigram_key)
    )
    bigram_counts = bigrams.groupBy("first_word", "second_word").agg(
        F.sum("count").alias("occurrences"),
        count_distinct("book_id").alias("num_books"),
    )
    bigram_counts = checkpoint(bigram_counts)
    total = bigram_counts.agg(F.sum("occurrences")).first()[0] or 0

    unpivot_sql = "stack(2, first_word, occurrences, 0L, second_word, 0L, occurrences) AS (word, firsts, seconds)"
    stop_word_flags = stop_words.selectExpr("lower(word)", "0L", "0L", "true")
    word_counts = (
        bigram_counts.selectExpr(unpivot_sql, "false AS stops")
        .union(stop_word_flags)
        .groupBy("word")
    )
    word_counts = word_counts.agg(
        *map(
            expr, ["sum(firsts) firsts", "sum(seconds) seconds", "bool_or(stops) stops"]
        )
    )
    join_keys = {"a_": col("first_word"), "b_": col("second_word")}
    frequent = bigram_counts.dropna().filter(col("occurrences") >= min_occurrences)
    frequent = SkewAwareLookup(word_counts, "word").attach_each(frequent, join_keys)

    # Decimal products avoid overflow and rounding, so a lift of exactly 1 is reliably excluded.
    observed = f"CAST(occurrences AS DECIMAL(19)) * {total}"
    expected = "CAST(a_firsts AS DECIMAL(19)) * b_seconds"
    return frequent.filter(
        f"{observed} > {expected} AND NOT a_stops AND NOT b_stops"
    ).selectExpr(
        *bigram_counts.columns, f"double({observed}) / double({expected}) AS lift"
    )


def _mask_stop_words(bigrams: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Replace stop words with null, and replace ``book_id`` with a bucket ID in the affected bigrams.

    Most bigrams contain a stop word. These only contribute to the totals, which depend on neither the stop
    word nor the book. Masking both lets partial aggregation greatly reduce the rows shuffled.
    """
    limited_stop_words = (
        stop_words.select(lower("word")).dropna().limit(_EARLY_STOP_WORDS)
    )
    words_to_mask = [word for (word,) in limited_stop_words.collect()]
    word_cols = ("first_word", "second_word")
    masked = bigrams.withColumns(
        {name: when(~col(name).isin(words_to_mask), col(name)) for name in word_cols}
    )
    book_id_sql = f"if(first_word IS NULL OR second_word IS NULL, book_id div {_BOOKS_PER_BUCKET}, book_id)"
    return masked.withColumn("book_id", expr(book_id_sql))


def concordance(
    lines: DataFrame, lemma_forms: DataFrame, words: Sequence[str], width: int = 5
) -> DataFrame:
    """Return each token whose lower-cased lemma is in ``words``, with ``width`` context tokens on each side.

    The context can span sentences, lines and files, but never crosses a book boundary.
    """
    if width < 0:
        raise ValueError(f"width must not be negative, but got {width}")
    words = [word.lower() for word in words]
    token_key = [*line_key(lines), "sent_idx", "token_idx"]
    relevant_lemmas = lemma_dictionary(lemma_forms).filter(
        lower("lemma").isin(words) | col("form").isin(words)
    )
    book_lines = assign_book_ids(
        with_block(repartition_by_block(lines, estimate_num_partitions(lines, "line")))
    )
    tokens = lemmatize(tokenize(detect_sentences(book_lines, "line")), relevant_lemmas)
    tokens = tokens.withColumn("word", when(lower("lemma").isin(words), lower("lemma")))

    # Context tokens are either near a match in the same block or at another block's boundary. Shuffle
    # only those tokens; each match still has the same nearest neighbours as in the full text.
    context_window = (
        Window.partitionBy(*block_key(lines))
        .orderBy(*token_key[-3:])
        .rowsBetween(-width, width)
    )
    is_needed = (count("word").over(context_window) > 0) | (
        count("*").over(context_window) <= 2 * width
    )
    candidates = tokens.withColumn("is_needed", is_needed).filter("is_needed")
    candidates = checkpoint(
        with_rank(
            checkpoint(candidates.select(*token_key, "book_id", "word", "token")),
            token_key,
        )
    )

    offsets = explode(sequence(lit(-width), lit(width)))
    context_positions = candidates.filter("word IS NOT NULL").withColumn(
        "distance", offsets
    )
    context_positions = context_positions.withColumn("rank", expr("rank + distance"))
    context_tokens = context_positions.join(
        candidates.selectExpr("book_id", "rank", "token AS neighbour"),
        ["book_id", "rank"],
    )
    left, right = (
        array_join(
            collect_sorted(expr(f"if(distance {op} 0, neighbour, NULL)"), ["rank"]), " "
        )
        for op in "<>"
    )
    matches = context_tokens.groupBy(*token_key, "book_id", "word", "token")
    matches = matches.agg(left.alias("left_context"), right.alias("right_context"))
    return matches.select(
        *token_key, "book_id", "word", "left_context", "token", "right_context"
    )
