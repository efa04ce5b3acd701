"""Context-sensitive spelling correction for both non-word and real-word errors.

Implements the noisy-channel model of Mays, Damerau and Mercer, "Context Based Spelling Correction"
(1991). The candidates for an ambiguous token are the token itself and the dictionary words at edit distance 1.
A candidate's score is how often it would be spelled this way, multiplied by its likelihood next to the two
adjacent tokens. Rare bigrams back off to suffix bigrams, which catches inflection errors. All counts come
from the corpus being corrected, excluding the token being scored.

The left and right contexts are treated as independent. Candidates are therefore scored once per distinct
bigram (there are far fewer bigrams than trigrams), and each token just multiplies its two bigram scores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    initcap,
    lit,
    lower,
    split,
    when,
)

from bindery.functions.aggregates import collect_sorted
from bindery.nlp.edits import filed_keys, sought_keys
from bindery.nlp.spelling import is_correctable, spelling_dictionary
from bindery.nlp.tokenization import tokenize_in_context
from bindery.operators.joins import SkewAwareLookup, broadcast_if_small
from bindery.sources.workspace import checkpoint

# Fraction of words that are mistyped, and the effective number of ways to mistype one letter.
TYPO_RATE = 0.01
TYPOS_PER_LETTER = 10
# How many times more likely a real-word error is to survive proofreading than a non-word error.
REAL_WORD_ERROR_FACTOR = 5
# Pseudocounts added to a word's correct occurrences. The out-of-vocabulary (OOV) prior decays with
# length, because a longer word is less likely to be one edit from a dictionary word by chance.
DICTIONARY_WORD_PRIOR = 2
OOV_PRIOR_PER_LETTER = 0.1
# Only occurrences above this multiple of the expected typo count are treated as correct spellings.
DICTIONARY_TYPO_TOLERANCE = 3
OOV_TYPO_TOLERANCE = 10
# Occurrences of an OOV spelling attributed to coincidence; any more suggest a proper noun.
COINCIDENT_TYPOS = 2
# Added to a word's distinct neighbour count, which weights unseen bigrams (Witten-Bell smoothing).
MIN_CONTEXT_DIVERSITY = 10

_SIDES = ("previous", "following")
_SUFFIX_LENGTH = 2
_SHORT_WORD_LENGTH = 4


def context_spell_correct(
    sentences: DataFrame, spelling_words: DataFrame, min_confidence: float = 0.8
) -> DataFrame:
    """Tokenize the sentences and add ``corrected``, ``error_kind`` and ``confidence`` to each token.

    ``error_kind`` is ``non_word`` or ``real_word``. Both it and ``confidence`` are null for unchanged
    tokens. Likely proper nouns are skipped: all-caps tokens, tokens capitalised mid-sentence, and capitalised
    or OOV tokens whose word is capitalised mid-sentence elsewhere. OOV words too frequent to be typos
    are also left unchanged. Corrections preserve the token's initial capital.
    """
    tokens = tokenize_in_context(sentences).filter("token_idx IS NOT NULL")
    output_cols = tokens.drop(*_SIDES).columns
    # An empty string marks a sentence boundary.
    lowercase_context = {side: expr(f"lower(nvl({side}, ''))") for side in _SIDES}
    tokens = tokens.withColumns({"word": lower("token"), **lowercase_context})
    is_capitalised = col("token").rlike(r"\A\p{Lu}")
    is_mid_sentence = col("token_idx") > 0
    # All statistics derive from these counts, so the text is only re-tokenized to apply corrections.
    bigrams = checkpoint(
        _count_bigrams(tokens.withColumn("as_name", is_mid_sentence & is_capitalised))
    )
    words = checkpoint(
        _with_suffix_counts(checkpoint(_count_words(bigrams, spelling_words)))
    )
    word_counts = words.select("word", "uses")
    candidates = SkewAwareLookup(
        _generate_candidates(words), "word", key_counts=word_counts
    )
    choices = candidates.table.withColumn(
        "choices", array_join("readings.reading", " ")
    ).drop("readings")
    choices = SkewAwareLookup(choices, "word", key_counts=word_counts)
    scores = SkewAwareLookup(
        _score_candidates(
            _count_ambiguous_contexts(bigrams, choices), candidates, words, bigrams
        ),
        "key",
        "count",
    )

    is_proper_noun = is_capitalised & (
        is_mid_sentence | expr("token = upper(token) OR is_ever_name")
    )
    is_ambiguous = col("choices").isNotNull() & ~is_proper_noun
    join_keys = {
        f"{side}_": when(is_ambiguous, _context_key(lit(side[0]), side))
        for side in _SIDES
    }
    scored = _with_corrections(
        scores.attach_each(choices.attach(tokens), join_keys), min_confidence
    )
    corrected = coalesce(when(is_capitalised, initcap("reading")), "reading", "token")
    return scored.select(
        *output_cols, corrected.alias("corrected"), "error_kind", "confidence"
    )


def _count_bigrams(tokens: DataFrame) -> DataFrame:
    """Count each bigram (``pair``) and how often its second word is flagged ``as_name``."""
    final_bigram = "if(following = '', word || ' ', NULL)"
    bigrams = tokens.selectExpr(
        f"stack(2, previous || ' ' || word, as_name, {final_bigram}, false)"
    )
    bigrams = bigrams.toDF("pair", "as_name").filter("pair IS NOT NULL")
    return bigrams.groupBy("pair").agg(
        count("*").alias("count"), count_if("as_name").alias("as_name")
    )


def _count_words(bigram_counts: DataFrame, spelling_words: DataFrame) -> DataFrame:
    """Count occurrences (``uses``) and distinct neighbours per side for each corpus or dictionary word."""
    bigram_words = bigram_counts.selectExpr(
        "count", "as_name", "posexplode(split(pair, ' ')) AS (place, word)"
    )
    dictionary_words = spelling_dictionary(spelling_words).select("word")
    return (
        bigram_words.unionByName(dictionary_words, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            expr("sum(if(place = 0, count, 0)) AS uses"),
            expr("count_if(place = 1) AS previous_variety"),
            expr("count_if(place = 0) AS following_variety"),
            expr("bool_or(place IS NULL) AS is_listed"),
            expr("count_if(place = 1 AND as_name > 0) > 0 AS is_ever_name"),
        )
    )


def _suffix_sql(word: str) -> str:
    """Return SQL for a word's suffix. Short words are usually function words, so they are kept whole."""
    return f"if(length({word}) <= {_SHORT_WORD_LENGTH}, {word}, '-' || right({word}, {_SUFFIX_LENGTH}))"


def _suffix_bigram(first: str, second: str) -> Column:
    return expr(f"{_suffix_sql(first)} || ' ' || {_suffix_sql(second)}")


def _with_suffix_counts(words: DataFrame) -> DataFrame:
    suffix = expr(_suffix_sql("word"))
    suffix_counts = words.groupBy(suffix.alias("ending")).agg(
        F.sum("uses").alias("ending_uses")
    )
    return SkewAwareLookup(suffix_counts, "ending").attach(words, suffix)


def _generate_candidates(words: DataFrame) -> DataFrame:
    """Generate candidates (``readings``) for each word that has alternatives, up to about 54 per letter.

    A candidate's ``prior`` is how often it is expected to appear with the observed spelling. A dictionary
    word can only be corrected to a more frequent word.
    """
    correctable = words.filter(
        is_correctable("word") & expr("uses > 0 AND (is_listed OR NOT is_ever_name)")
    )
    edit_index = broadcast_if_small(
        filed_keys(words.filter("is_listed").selectExpr("word", "uses AS freq"))
    )
    matches = sought_keys(correctable.select("word", "uses", "is_listed")).join(
        edit_index, "key"
    )
    matches = matches.filter("freq > uses OR NOT is_listed").selectExpr(
        "word AS slip", "neighbour AS word"
    )

    def build_candidate_sql(prior: str) -> str:
        count_cols = "uses, ending_uses, previous_variety, following_variety"
        return f"struct(word AS reading, {count_cols}, {prior} AS prior)"

    typo_prior = f"(uses + {DICTIONARY_WORD_PRIOR}) * {TYPO_RATE}D / ({TYPOS_PER_LETTER} * length(word))"
    alternatives = matches.join(words, "word").groupBy(col("slip").alias("word"))
    alternatives = alternatives.agg(
        expr(f"sort_array(collect_set({build_candidate_sql(typo_prior)})) AS others")
    )
    expected_typos = (
        "aggregate(others.prior, 0D, (total, prior) -> total + prior) AS expected_slips"
    )
    no_error_prior = f"""if(is_listed,
        greatest(uses - 1 - {DICTIONARY_TYPO_TOLERANCE} * expected_slips, 0) + {DICTIONARY_WORD_PRIOR},
        greatest(uses - {COINCIDENT_TYPOS} - {OOV_TYPO_TOLERANCE} * expected_slips, 0)
            + pow({OOV_PRIOR_PER_LETTER}, length(word)))"""
    ambiguous = correctable.join(alternatives.selectExpr("*", expected_typos), "word")
    candidates_sql = (
        f"array_append(others, {build_candidate_sql(no_error_prior)}) AS readings"
    )
    return ambiguous.selectExpr("word", "is_listed", "is_ever_name", candidates_sql)


def _context_key(side: Column, neighbour: str) -> Column:
    return concat(side, neighbour, lit(" "), "word")


def _count_ambiguous_contexts(
    bigrams: DataFrame, choices: SkewAwareLookup
) -> DataFrame:
    """Count each ambiguous ``word`` by ``neighbour`` and ``side`` (``p`` for previous, ``f`` for following)."""
    unpivot_sql = "stack(2, 'p', halves[0], halves[1], 'f', halves[1], halves[0]) AS (side, neighbour, word)"
    contexts = bigrams.selectExpr("count", "split(pair, ' ') AS halves").selectExpr(
        "count", unpivot_sql
    )
    return checkpoint(
        choices.attach(contexts).filter("choices IS NOT NULL").select(contexts.columns)
    )


def _score_candidates(
    contexts: DataFrame,
    candidates: SkewAwareLookup,
    words: DataFrame,
    bigrams: DataFrame,
) -> DataFrame:
    """Return each context's ``key``, ``count`` and array of ``scores``, in candidate order.

    A candidate's likelihood is the product of its left and right scores. The left score includes the prior.
    """
    total = words.agg(F.sum("uses")).first()[0] or 1
    frequency_exprs = (
        f"uses / {total} AS share",
        f"ending_uses / {total} AS ending_share",
    )
    contexts = SkewAwareLookup(
        words.selectExpr("word", "uses", *frequency_exprs), "word", "uses"
    ).attach(contexts, col("neighbour"))
    scored = candidates.attach(contexts).selectExpr(
        "*", "posexplode(readings) AS (place, entry)"
    )
    scored = scored.select(*contexts.columns, "is_listed", "place", "entry.*")

    is_previous = col("side") == "p"
    suffix_bigrams = bigrams.groupBy(
        _suffix_bigram("split(pair, ' ')[0]", "split(pair, ' ')[1]").alias("endings")
    )
    suffix_bigrams = SkewAwareLookup(
        suffix_bigrams.agg(F.sum("count").alias("ending_count")), "endings"
    )
    scored = scored if suffix_bigrams.is_small else checkpoint(scored)
    first = "if(side = 'p', neighbour, reading)"
    second = "if(side = 'p', reading, neighbour)"
    scored = suffix_bigrams.attach(scored, _suffix_bigram(first, second))

    same_word = "int(reading = word)"
    same_suffix = f"int({_suffix_sql('reading')} = {_suffix_sql('word')})"
    diversity = f"(if(side = 'p', previous_variety, following_variety) + {MIN_CONTEXT_DIVERSITY})"
    expected_count = f"ending_share * (ending_uses - {same_suffix})"
    suffix_lift = (
        f"(zeroifnull(ending_count) - {same_suffix} + 1) / ({expected_count} + 1)"
    )
    prior = expr(
        f"prior * if(is_listed AND reading != word, {REAL_WORD_ERROR_FACTOR}, 1)"
    )
    score_components = {
        "weight": when(is_previous, prior).otherwise(1),
        "unseen": expr(f"{diversity} * share * {suffix_lift}"),
        "chances": expr(f"uses - {same_word} + {diversity}"),
    }
    # A bigram is only looked up by bigrams within one edit of it, which bounds skew on the join key.
    observed_counts = bigrams.selectExpr("pair", "count AS seen")
    scored = scored.withColumns(score_components).join(
        observed_counts, expr(f"pair = {first} || ' ' || {second}"), "left"
    )
    score = expr(f"weight * ((zeroifnull(seen) - {same_word} + unseen) / chances)")
    key = _context_key(col("side"), "neighbour")
    # Repartition first: a key's rows span tasks, and plain rows are cheaper to shuffle than one-element lists.
    scored = scored.select(
        key.alias("key"), "count", "place", score.alias("score")
    ).repartition("key")
    return scored.groupBy("key", "count").agg(
        collect_sorted("score", ["place"]).alias("scores")
    )


def _with_corrections(tokens: DataFrame, min_confidence: float) -> DataFrame:
    """Add the best candidate as ``reading`` if it differs from the word and its posterior meets ``min_confidence``."""
    best_candidate = "array_max(arrays_zip(likelihoods, choices)).choices"
    posterior = "array_max(likelihoods) / aggregate(likelihoods, 0D, (total, next) -> total + next)"
    likelihoods = expr("zip_with(previous_scores, following_scores, (a, b) -> a * b)")
    tokens = tokens.withColumns(
        {"likelihoods": likelihoods, "choices": split("choices", " ")}
    )
    tokens = tokens.withColumn("reading", expr(best_candidate))
    tokens = tokens.withColumn(
        "confidence", expr(f"if(reading != word, round({posterior}, 6), NULL)")
    )
    tokens = tokens.withColumn(
        "error_kind", expr("if(is_listed, 'real_word', 'non_word')")
    )
    meets_threshold = col("confidence") >= min_confidence
    correction_cols = ("reading", "error_kind", "confidence")
    return tokens.withColumns(
        {name: when(meets_threshold, col(name)) for name in correction_cols}
    )
