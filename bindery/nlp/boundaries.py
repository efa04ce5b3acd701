"""Detect book boundaries that have no marker line.

Two signals are combined. The first is front matter: a preceding closing line, a first chapter heading,
or an imprint. The second is lexical cohesion (Hearst, "TextTiling", 1997). Names and topical words are
bursty, so their nearby repetitions form lexical ties between the lines of a book. Cohesion drops where
one book ends and the next begins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    least,
    lit,
    lower,
    regexp_extract_all,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from bindery.functions.text import BOOK_MARKER, is_book_start
from bindery.operators.blocks import line_key
from bindery.operators.joins import SkewAwareLookup
from bindery.operators.lines import number_lines
from bindery.sources.workspace import checkpoint

# Patterns for a book's closing, opening and imprint lines, and the standalone confidence of each cue.
CLOSING_PATTERN = r"(?i)\A\W*+(?:the\s+end|finis)\W*+\z"
OPENING_PATTERN = (
    r"(?i)\A\W*+(?:chapter\s+(?:1|one|i)|prologue|table\s+of\s+contents)\W*+\z"
)
IMPRINT_PATTERN = r"(?i)\A\W*+(?:copyright(?![a-z])|all\s+rights\b|printed\s+in\b|published\s+by\b|e?isbn)"
CLOSING_CONFIDENCE = 0.8
OPENING_CONFIDENCE = 0.7
IMPRINT_CONFIDENCE = 0.5

# In lines: the maximum distance between word occurrences that form a tie, and the maximum front matter length.
CONTEXT_LINES = 30
FRONT_MATTER_LINES = 8
# Tie weights and cohesion drops below these thresholds are treated as noise.
MIN_TIE_WEIGHT = 10
MIN_COHESION_DROP = 0.25

_SEGMENT_LINES = 4096


def detect_unmarked_books(
    lines: DataFrame, min_confidence: float = 0.8, marker: str = BOOK_MARKER
) -> DataFrame:
    """Return the lines that are likely book starts and have no marker nearby.

    Each row has the line key, ``line``, the evidence (``has_front_matter`` and a ``vocabulary_shift``
    from 0 to 1), and the resulting ``confidence``. Without front matter the position can be off by a
    few lines, since not every line contains a name.
    """
    key = line_key(lines)
    numbered = checkpoint(number_lines(lines.select(*key, "line")))
    evidence = _find_boundary_evidence(
        numbered.join(_compute_lexical_cohesion(numbered), "line_index", "left"), marker
    )

    vocabulary_shift = _rolling_max("dip", 0, FRONT_MATTER_LINES)
    no_boundary_prob = (1 - vocabulary_shift) * (1 - col("closing"))
    for cue in ("opening", "imprint"):
        no_boundary_prob *= 1 - _rolling_max(cue, 0, FRONT_MATTER_LINES)
    scored = evidence.select(
        *key,
        "line",
        col("is_cue").alias("has_front_matter"),
        F.round(vocabulary_shift, 6).alias("vocabulary_shift"),
        F.round(1 - no_boundary_prob, 6).alias("confidence"),
        (col("is_home") & _is_candidate()).alias("is_candidate"),
    )
    return scored.filter(
        col("is_candidate") & (col("confidence") >= min_confidence)
    ).drop("is_candidate")


def _rolling_max(column: Column | str, start: int, end: int) -> Column:
    """Return the maximum over line offsets ``start`` to ``end`` from the current row, within its segment."""
    return F.max(column).over(
        Window.partitionBy("stretch").orderBy("line_index").rangeBetween(start, end)
    )


def _find_boundary_evidence(numbered: DataFrame, marker: str) -> DataFrame:
    """Return the lines in each segment that are known starts, front matter cues or cohesion drops."""

    def cue_confidence(pattern: str, confidence: float) -> Column:
        return when(col("line").rlike(pattern), confidence).otherwise(0.0)

    df = _assign_overlapping_segments(
        numbered.fillna({"cohesion": 0}), 4 * CONTEXT_LINES
    )
    lower_peak = least(
        _rolling_max("cohesion", -CONTEXT_LINES, 0),
        _rolling_max("cohesion", 0, CONTEXT_LINES),
    )
    df = df.withColumns(
        {
            "dip": zeroifnull(1 - try_divide("cohesion", lower_peak)),
            "closing": zeroifnull(
                _rolling_max(
                    cue_confidence(CLOSING_PATTERN, CLOSING_CONFIDENCE), -1, -1
                )
            ),
            "opening": cue_confidence(OPENING_PATTERN, OPENING_CONFIDENCE),
            "imprint": cue_confidence(IMPRINT_PATTERN, IMPRINT_CONFIDENCE),
            "is_known_start": is_book_start("line", marker) | (col("line_index") == 1),
        }
    )
    df = df.withColumn("is_cue", expr("closing + opening + imprint > 0"))
    return df.filter(f"is_known_start OR is_cue OR dip > {MIN_COHESION_DROP}")


def _is_candidate() -> Column:
    """Flag one line per unmarked start: its first front matter line, or else its largest cohesion drop."""
    follows_cue = coalesce(
        _rolling_max("is_cue", -FRONT_MATTER_LINES // 2, -1), lit(False)
    )
    depth = struct("dip", "line_index")
    is_deepest = depth == _rolling_max(depth, -CONTEXT_LINES, CONTEXT_LINES)
    near_cue_or_start = _rolling_max(
        expr("is_cue OR is_known_start"), -CONTEXT_LINES, CONTEXT_LINES
    )
    near_known_start = _rolling_max(
        "is_known_start", -FRONT_MATTER_LINES, FRONT_MATTER_LINES
    )
    return (
        (col("is_cue") & ~follows_cue) | (is_deepest & ~near_cue_or_start)
    ) & ~near_known_start


def _assign_overlapping_segments(df: DataFrame, overlap: int) -> DataFrame:
    """Assign rows to a segment (``stretch``) by ``line_index``, replicating edge rows to the adjacent one.

    A window over a segment then includes ``overlap`` lines around each row for which ``is_home`` is true.
    """
    first, last = (
        f"(line_index {sign} {overlap}) div {_SEGMENT_LINES}" for sign in "-+"
    )
    replicated = df.selectExpr("*", f"explode(sequence({first}, {last})) AS stretch")
    return replicated.withColumn(
        "is_home", expr(f"stretch = line_index div {_SEGMENT_LINES}")
    )


def _compute_lexical_cohesion(numbered: DataFrame) -> DataFrame:
    """Sum the weights of the ties spanning the gap before each ``line_index``, omitting lines with none."""
    words = array_distinct(regexp_extract_all(lower("line"), lit(r"\p{L}{3,}+"), 0))
    tokens = numbered.select("line_index", explode(words).alias("word"))
    tokens = SkewAwareLookup(
        _compute_tie_weights(tokens, numbered.count()), "word", frequency="lines"
    ).attach(tokens)
    # Repartition by segment so that each gap's tie weights are partially aggregated before the shuffle.
    tokens = _assign_overlapping_segments(
        tokens.filter(col("weight") >= MIN_TIE_WEIGHT), CONTEXT_LINES
    ).repartition("stretch")
    prev_index = lag("line_index").over(
        Window.partitionBy("word", "stretch").orderBy("line_index")
    )
    ties = tokens.withColumn("last_use", prev_index).filter(
        f"is_home AND line_index - last_use <= {CONTEXT_LINES}"
    )
    gaps = ties.selectExpr(
        "weight", "explode(sequence(last_use + 1, line_index)) AS line_index"
    )
    return gaps.groupBy("line_index").agg(F.sum("weight").alias("cohesion"))


def _compute_tie_weights(tokens: DataFrame, num_lines: int) -> DataFrame:
    """Compute each word's ``weight`` (0 to 1000), high if it occurs in far fewer tiles than expected by chance."""
    tile_lines = 2 * CONTEXT_LINES
    num_tiles = num_lines // tile_lines + 1
    word_counts = tokens.groupBy("word").agg(
        count("*").alias("lines"),
        expr(f"count(DISTINCT line_index div {tile_lines})").alias("tiles"),
    )
    expected_tiles = f"{num_tiles} * (1 - pow(1 - 1 / {num_tiles}, lines))"
    burstiness = f"greatest(1 - tiles / ({expected_tiles}), 0) * lines / (lines + 1)"
    return word_counts.selectExpr(
        "word", "lines", f"int(1000 * pow({burstiness}, 3)) AS weight"
    )
