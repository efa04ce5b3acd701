"""Near-duplicate clustering using an exact, trie-based Jaccard self-join on word shingles.

1. Deduplicate identical sets, and sort each set's tokens by ascending corpus frequency.
2. Partition the sets into small groups (``circle``) that tend to co-locate similar sets, and self-join each
   group using a trie. When similar sets span several groups, replicate the most representative one to each.
3. Assign every set to one block, a larger trie of bounded size. Two similar sets must share one of their
   rarest tokens (prefix filter), so a set probes only the blocks with which it shares one, and only if enough
   tokens remain after it on both sides (positional filter). This finds all remaining links.

Links within a known cluster do not affect the result, so step 3 skips them. The cost of a very large group
of near duplicates is therefore linear in its size rather than quadratic. The same holds for a very large group
of documents that share a template but have too much unique text to be linked.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from bindery.llm.batches import Columns, map_groups
from bindery.llm.components import connected_components, relabel_by_min_id
from bindery.llm.set_trie import SetTrie
from bindery.llm.shingles import build_ordered_sets, profile_sets
from bindery.llm.tables import columns_except, select_texts_with_id, salted_join, settle

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_TOKENS = 2**19

# Fixed overhead of storing a set in a trie, measured in tokens.
_SET_OVERHEAD = 128
# Keep groups small, because self-joining near duplicates takes quadratic time.
_SETS_PER_GROUP = 48
# Whether a posting can have a match in a group of postings, given the group's ``_size_bounds``.
_SIZE_FILTER = "least_size <= reach AND size <= most_reach"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = False,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each input row, plus ``n_links`` if ``count_links`` is set.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words`` words is
    a single shingle, and a text with no words is never linked. Shingles are compared by 57-bit fingerprints.
    Documents are linked if their similarity is at least ``threshold``, and ``component_id`` is the smallest id
    in the connected component. Repeated rows count as one document; rows with a null id are excluded.

    ``n_links`` is the number of other documents linked directly. Computing it enumerates every similar pair.
    ``block_tokens`` limits the memory used by each trie and does not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    trie_join = _TrieJoin(Fraction(threshold).limit_denominator(10**6), block_tokens)
    texts = select_texts_with_id(docs)
    profiles = profile_sets(texts, shingle_words)
    doc_digests = profiles.select("doc_id", "size", "digest")
    copy_count = count_distinct("doc_id") if count_links else count("*")
    distinct_sets = doc_digests.filter("size > 0").groupBy("digest", "size")
    distinct_sets = settle(
        distinct_sets.agg(F.min("doc_id").alias("id"), copy_count.alias("copies"))
    )

    sets = build_ordered_sets(texts, profiles, shingle_words).withColumnRenamed(
        "doc_id", "id"
    )
    sets = settle(
        trie_join.with_prefixes(sets.join(distinct_sets.drop("digest"), "id"))
    )
    components = (
        trie_join.count_all_links(sets) if count_links else trie_join.find_classes(sets)
    )

    clusters = distinct_sets.join(components, "id", "left").selectExpr(
        "digest",
        "coalesce(label, id) AS component_id",
        "copies - 1 + zeroifnull(links) AS n_links",
    )
    result = salted_join(doc_digests, clusters, "digest", "doc_id").drop("digest")
    result = result.union(
        doc_digests.filter("size = 0").selectExpr("doc_id", "size", "doc_id", "0L")
    )
    result = result.withColumnRenamed("size", "n_shingles")
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows with the smallest id in each ``cluster_near_duplicates`` cluster, and rows with a null id."""
    duplicates = cluster_near_duplicates(docs, shingle_words, threshold).filter(
        "doc_id != component_id"
    )
    return docs.join(settle(duplicates.select("doc_id")), "doc_id", "left_anti").select(
        *columns_except(docs)
    )


class _TrieJoin:
    """Stages of the similarity join over a DataFrame of distinct sets: ``id, size, copies, tokens``."""

    def __init__(self, threshold: Fraction, block_tokens: int):
        self.threshold = threshold
        self.block_tokens = block_tokens

    def with_prefixes(self, sets: DataFrame) -> DataFrame:
        """Add the prefix filter length (``prefix``) and trie cost (``weight``), and drop sets that cannot match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        new_columns = {
            "prefix": size("tokens") - min_overlap + 1,
            "weight": size("tokens") + _SET_OVERHEAD,
        }
        return sets.withColumns(new_columns).filter("prefix > 0")

    def find_classes(self, sets: DataFrame) -> DataFrame:
        """Cluster the linked sets and return ``id, label, links``, with ``links`` set to null."""
        # A second min-hash round co-locates most of the similar sets that the first one separated.
        assignments = self._deal(sets, deals=2)
        initial_components = connected_components(
            self._join_within_circles(sets, assignments).select("id", "leader")
        )
        set_blocks = assignments.filter("deal = 0").join(
            initial_components, "id", "left"
        )
        set_blocks = settle(
            set_blocks.selectExpr(
                "id", "block", "circle AS searched", "coalesce(label, id) AS label"
            )
        )

        # Rank each token's largest cluster highest, so its sets need not be shuffled to probe other blocks.
        rank = expr("struct(label = largest AS is_largest, label)")
        ranked = _filter_candidate_postings(
            self._postings(sets, set_blocks)
        ).withColumn("rank", rank)
        edges = self._join_across_blocks(
            sets, ranked, ranked.filter("NOT rank.is_largest")
        )
        edges = edges.select("id", "leader").union(set_blocks.select("id", "label"))
        return relabel_by_min_id(connected_components(edges)).withColumn(
            "links", lit(None).cast("long")
        )

    def count_all_links(self, sets: DataFrame) -> DataFrame:
        """Return ``id, label, links`` for the linked sets. Each pair is counted in exactly one trie."""
        assignments = self._deal(sets, deals=1)
        set_blocks = assignments.selectExpr(
            "id", "block", "block AS searched", "block AS label"
        )
        ranked = _filter_candidate_postings(
            self._postings(sets, set_blocks)
        ).withColumn("rank", col("block"))
        cross_block_edges = self._join_across_blocks(sets, ranked, ranked)
        members = assignments.filter("NOT alone").selectExpr(
            "id", "block", "0L AS lot", "false AS visits"
        )
        edges = settle(
            self._search_tries(members.join(_contents(sets), "id")).union(
                cross_block_edges
            )
        )
        link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
        return relabel_by_min_id(
            connected_components(edges.select("id", "leader"))
        ).join(link_counts, "id")

    def _deal(self, sets: DataFrame, deals: int) -> DataFrame:
        """Assign sets to blocks and groups in ``deals`` min-hash rounds: ``id, deal, block, circle, alone, hub``.

        If a min-hash bucket spans several groups, ``hub`` is the set whose rarest shingles are the most frequent.
        It is most likely the original, which near duplicates match even when they do not match each other.
        """
        min_hashes = [
            expr(f"array_min(transform(tokens, t -> xxhash64({seed}, t)))")
            for seed in range(deals)
        ]
        typicality = expr(
            "struct(size(tokens) - size AS unshared, tokens[0] AS rarest, id) AS typicality"
        )
        keyed = sets.select(
            "id",
            "weight",
            typicality,
            posexplode(array(*min_hashes)).alias("deal", "key"),
        )
        assignments = self._with_lots(
            settle(keyed), "key", "count(*) AS members", "max(typicality).id AS hub"
        )
        assignments = assignments.withColumn(
            "circles", expr(f"greatest(lots, ceil(members / {_SETS_PER_GROUP}))")
        )
        # A group has the same id as a block if they have the same members.
        assignments = assignments.selectExpr(
            "id",
            "deal",
            "xxhash64(key, lots, lot) AS block",
            "xxhash64(key, circles, pmod(xxhash64(key, id), circles)) AS circle",
            "members = 1 AS alone",
            "IF(circles > 1, hub, NULL) AS hub",
        )
        return settle(assignments)

    def _with_lots(self, df: DataFrame, key: str, *aggregates: str) -> DataFrame:
        """Split each key's rows into shards of about ``block_tokens``, adding their count ``lots`` and index ``lot``."""
        num_shards_expr = f"ceil(sum(weight) / {self.block_tokens}) AS lots"
        totals = df.groupBy(key).agg(*map(expr, [num_shards_expr, *aggregates]))
        return salted_join(df, totals, key, "id").withColumn(
            "lot", pmod(xxhash64(key, "id"), "lots")
        )

    def _postings(self, sets: DataFrame, set_blocks: DataFrame) -> DataFrame:
        """Return a row per prefix ``token``, with ``reach``: the maximum size of a match that first overlaps there.

        The overlap is then bounded by the remaining tokens, and must be at least a fixed fraction of the combined size.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix_exprs = (
            "size(tokens) AS shared",
            "slice(tokens, 1, int(prefix)) AS prefix",
        )
        prefixes = sets.selectExpr("id", "size", "weight", *prefix_exprs).join(
            set_blocks, "id"
        )
        postings = prefixes.select("*", posexplode("prefix").alias("place", "token"))
        max_match_size = expr(
            f"(shared - place) * {numerator + denominator}L div {numerator} - size"
        )
        return settle(
            postings.withColumn("reach", max_match_size).drop(
                "prefix", "shared", "place"
            )
        )

    def _join_within_circles(
        self, sets: DataFrame, assignments: DataFrame
    ) -> DataFrame:
        group_exprs = "circle AS block", "0L AS lot", "false AS visits"
        members = (
            assignments.filter("NOT alone")
            .selectExpr("id", *group_exprs)
            .join(_contents(sets), "id")
        )
        representatives = (
            assignments.filter("hub IS NOT NULL")
            .selectExpr("hub AS id", *group_exprs)
            .distinct()
        )
        return self._search_tries(
            members.unionByName(
                salted_join(representatives, _contents(sets), "id", "block")
            )
        )

    def _join_across_blocks(
        self, sets: DataFrame, postings: DataFrame, probes: DataFrame
    ) -> DataFrame:
        """Join each probe against the blocks where a set of higher ``rank`` and compatible size shares its token.

        Each trie is built from only the candidate sets, so a few probes do not cause a whole block to be shuffled.
        """
        block_stats = postings.groupBy("token", col("block").alias("host"))
        block_stats = block_stats.agg(
            F.max("rank").alias("top_rank"), *_size_bounds("size", "reach")
        )
        candidates = probes.join(block_stats, "token").filter(
            f"top_rank > rank AND host != searched AND {_SIZE_FILTER}"
        )
        candidates = candidates.withColumn("block", col("host"))
        probe_side = settle(candidates.select("id", "weight", "block").distinct())
        probe_side = settle(
            self._with_lots(probe_side, "block").selectExpr(
                "id", "block", "lot", "true AS visits"
            )
        )
        bounds = candidates.groupBy("token", "block").agg(
            *_size_bounds("size", "reach")
        )
        build_side = (
            postings.join(bounds, ["token", "block"])
            .filter(_SIZE_FILTER)
            .select("id", "block")
            .distinct()
        )
        build_side = build_side.join(
            probe_side.select("block", "lot").distinct(), "block"
        )
        members = probe_side.union(build_side.selectExpr("id", "block", "lot", "false"))
        return self._search_tries(members.join(_contents(sets), "id"))

    def _search_tries(self, assigned_sets: DataFrame) -> DataFrame:
        search = partial(_search_block, self.threshold)
        return map_groups(
            assigned_sets, ["block", "lot"], search, "id long, leader long, links long"
        )


def _filter_candidate_postings(postings: DataFrame) -> DataFrame:
    """Keep postings that may match a set with another ``label``, adding the token's most common label as ``largest``."""
    label_stats = postings.groupBy("token", "label").agg(
        count("*").alias("n"), *_size_bounds("size", "reach")
    )
    token_stats = label_stats.groupBy("token").agg(
        max_by("label", struct("n", "label")).alias("largest"),
        count("*").alias("labels"),
        *_size_bounds("least_size", "most_reach"),
    )
    candidates = salted_join(
        postings, token_stats.filter("labels > 1"), "token", "id"
    ).filter(_SIZE_FILTER)
    return settle(candidates.select(*postings.columns, "largest"))


def _size_bounds(size_col: str, max_match_size_col: str) -> list[Column]:
    return [
        F.min(size_col).alias("least_size"),
        F.max(max_match_size_col).alias("most_reach"),
    ]


def _contents(sets: DataFrame) -> DataFrame:
    return sets.select("id", "size", "copies", "tokens")


def _search_block(threshold: Fraction, block: pa.Table) -> Columns:
    """Search a trie of the build-side sets with the probe-side sets (``visits``), or self-join if there are none.

    Matching pairs stay local to the task. Each linked set produces one row, with its cluster's representative
    in this block (``leader``) and the number of documents it matched.
    """
    block = block.sort_by("id")
    ids, sizes, copies, tokens, is_probe = (
        block[name].to_numpy() for name in ("id", "size", "copies", "tokens", "visits")
    )
    build_rows = np.flatnonzero(~is_probe)
    if not len(build_rows):
        # Probes are routed by a block's aggregate bounds, so every individual set may still fail the size filter.
        return [], [], []
    probe_rows = np.flatnonzero(is_probe) if is_probe.any() else build_rows
    roots = np.arange(len(block))
    link_counts = np.zeros(len(block), np.int64)
    trie = SetTrie(tokens[build_rows], sizes[build_rows])
    for build_index, probe_indices in trie.search(
        tokens[probe_rows], sizes[probe_rows], threshold
    ):
        build_row = build_rows[build_index]
        matches = probe_rows[probe_indices]
        matches = matches[is_probe[matches] | (matches > build_row)]
        link_counts[build_row] += copies[matches].sum()
        link_counts[matches] += copies[build_row]
        merge_mask = np.zeros(len(block), bool)
        merge_mask[roots[matches]] = merge_mask[roots[build_row]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    is_linked = link_counts > 0
    return ids[is_linked], ids[roots[is_linked]], link_counts[is_linked]
