"""Sort-based exact deduplication using only DataFrame functions.

Rows are range-partitioned on their normalised bytes using sampled splitters. Spark's external sort makes equal
texts adjacent within each range, and each row is compared with the previous one by full content, not by digest.

A splitter may fall between equal texts, which spreads a very large duplicate group over many tasks. Runs of
equal texts at range boundaries are then merged using the first row of each run.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    first,
    inline,
    lag,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    row_number,
    rpad,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from bindery.llm.tables import (
    columns_except,
    pack_other_columns,
    settle,
    shuffle_partitions,
)

# Range sizes vary by about 1 / sqrt(samples per range). The overall cap limits what the driver collects.
_SAMPLES_PER_RANGE = 128
_MAX_SAMPLES = 2**20
# Sort key layout: content prefix, hash of the full content, and hash of the id to break ties between equal texts.
_LEADING_BYTES = 24
_CONTENT_KEY_BYTES = _LEADING_BYTES + 8
_KEY_BYTES = _CONTENT_KEY_BYTES + 8


def mark_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every input row.

    Texts are duplicates if they are identical after lower-casing A-Z; the digest is computed on that form.
    Exactly one row per group is ``kept``: the one with the ``"smallest"`` or ``"largest"`` id, even if that row
    is repeated. Rows with a null id are counted normally, but one is kept only if its group has no non-null id.
    """
    rows = _sort_within_ranges(docs.select("doc_id", "text"), keep).selectExpr(
        "range",
        "place",
        "opens_run",
        "doc_id",
        "sha2(content, 256) AS text_sha256",
        "IF(opens_run AND touches_splitter, content, NULL) AS content",
    )
    range_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    rows = rows.withColumn("run", count_if("opens_run").over(range_window)).withColumns(
        {
            "group_size": count("*").over(run_window),
            "keep_id": F.max(when(col("opens_run"), col("doc_id"))).over(run_window),
        }
    )
    rows = settle(rows)

    content_window = Window.partitionBy("content").orderBy(_dedup_order(keep), "range")
    full_content_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_runs = rows.filter("content IS NOT NULL").select(
        "range",
        "run",
        first("doc_id").over(full_content_window).alias("overall_id"),
        F.sum("group_size").over(full_content_window).alias("overall_size"),
        (row_number().over(content_window) == 1).alias("leads"),
    )
    return rows.join(boundary_runs, ["range", "run"], "left").selectExpr(
        "doc_id",
        "coalesce(overall_id, keep_id) AS keep_id",
        "coalesce(overall_size, group_size) AS group_size",
        "opens_run AND coalesce(leads, true) AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, unchanged and with all their columns."""
    run_heads = _sort_within_ranges(
        pack_other_columns(docs, "doc_id", "text"), keep
    ).filter("opens_run")
    content_window = Window.partitionBy("content").orderBy(_dedup_order(keep), "range")
    boundary_runs = run_heads.filter("touches_splitter").withColumn(
        "place", row_number().over(content_window)
    )
    deduplicated = run_heads.filter("NOT touches_splitter").unionByName(
        boundary_runs.filter("place = 1")
    )
    return deduplicated.select("doc_id", "text", "others.*").select(
        *columns_except(docs)
    )


def _dedup_order(keep: str) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', but got {keep!r}")
    return asc_nulls_last("doc_id") if keep == "smallest" else desc_nulls_last("doc_id")


def _sort_within_ranges(docs: DataFrame, keep: str) -> DataFrame:
    """Range-partition and sort the rows, adding ``range, touches_splitter, content, place, opens_run``."""
    range_window = Window.partitionBy("range").orderBy("content", _dedup_order(keep))
    splitters = _sample_splitters(docs)
    with_range = docs.select("*", inline(array(_find_range(_sort_key(), splitters))))
    # Recompute the content after the shuffle so that only one copy of the text is shuffled.
    shuffled = with_range.repartitionById(
        max(len(splitters) + 1, 2), "range"
    ).withColumn("content", _normalized_content())
    return shuffled.withColumns(
        {
            "place": row_number().over(range_window),
            "opens_run": ~col("content").eqNullSafe(lag("content").over(range_window)),
        }
    )


def _normalized_content() -> Column:
    """Return the text as bytes with A-Z lower-cased. ``lower`` is much faster, but only equivalent for ASCII."""
    text = coalesce(col("text").cast("string"), lit(""))
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return (
        when(length(text) == octet_length(text), lower(text))
        .otherwise(translated)
        .cast("binary")
    )


def _sort_key() -> Column:
    def hash_to_bytes(value: Column | str) -> Column:
        return unhex(lpad(F.hex(xxhash64(value)), 16, "0"))

    def build_key(content: Column) -> Column:
        return concat(
            rpad(content, _LEADING_BYTES, lit(b"\0")),
            hash_to_bytes(content),
            hash_to_bytes("doc_id"),
        )

    # Bind the content to a lambda argument so that it is evaluated only once.
    return transform(array(_normalized_content()), build_key)[0]


def _sample_splitters(docs: DataFrame) -> list[bytes]:
    """Sample sort keys that split the rows into roughly equal ranges, one per shuffle partition."""
    num_ranges = shuffle_partitions(docs)
    sample_size = min(_SAMPLES_PER_RANGE * num_ranges, _MAX_SAMPLES)
    sample = docs.sample(
        fraction=min(1.0, sample_size / max(docs.count(), 1)), seed=0
    ).select(_sort_key())
    keys = sorted(bytes(key) for (key,) in sample.collect())
    return (
        sorted({keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)})
        if keys
        else []
    )


def _find_range(key: Column, splitters: list[bytes]) -> Column:
    """Binary-search the splitters for ``key`` and return a struct of ``range`` and ``touches_splitter``."""
    packed_splitters = lit(b"".join(splitters))

    def get_splitter(position: Column, num_bytes: int) -> Column:
        splitter = substring(
            packed_splitters, (position - 1) * _KEY_BYTES + 1, num_bytes
        )
        return when(position.between(1, len(splitters)), splitter)

    def advance(state: Column, step: Column) -> Column:
        candidate = state["range"] + step
        should_advance = get_splitter(candidate, _KEY_BYTES) <= state["key"]
        return when(should_advance, state.withField("range", candidate)).otherwise(
            state
        )

    def finish(state: Column) -> Column:
        content_key = substring(state["key"], 1, _CONTENT_KEY_BYTES)
        matches_lower, matches_upper = (
            content_key.eqNullSafe(
                get_splitter(state["range"] + offset, _CONTENT_KEY_BYTES)
            )
            for offset in (0, 1)
        )
        return struct(
            state["range"].alias("range"),
            (matches_lower | matches_upper).alias("touches_splitter"),
        )

    steps = array(
        *(lit(2**power) for power in range(len(splitters).bit_length(), -1, -1))
    )
    return aggregate(
        steps, struct(key.alias("key"), lit(0).alias("range")), advance, finish
    )
