"""Connected components of linked documents, using randomised contraction over bounded partitions (pools).

Each iteration partitions the edges into pools and assigns every id a new pseudo-random rank. Each id is merged
into the lowest-ranked id reachable within any single pool. This shrinks the graph by at least a constant factor,
and by more as the number of pools drops. Edges are partitioned by both endpoints and every join is salted, so
neither a high-degree document nor a very large component can overload a task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from bindery.llm.arrays import mix_hashes
from bindery.llm.batches import Columns, count_pools, map_pools
from bindery.llm.tables import salted_join, settle
from bindery.sources.workspace import working_copy

POOL_EDGES = 2**18

_CONTRACTION_SCHEMA = "id long, label long, rank long"


def connected_components(
    edges: DataFrame, pool_edges: int = POOL_EDGES, seed: int = 0
) -> DataFrame:
    """Return each linked ``id`` in a two-column edge list, with an arbitrary member of its component as ``label``."""
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    edges = working_copy(edges.distinct(), "edges")
    num_pools = count_pools(edges, pool_edges)
    local_labels = map_pools(
        edges,
        num_pools,
        ["a", "b"],
        partial(_contract_edges, seed),
        _CONTRACTION_SCHEMA,
    )
    labels = settle(
        local_labels.groupBy("id").agg(min_by("label", "rank").alias("label"))
    )
    if num_pools == 1:
        return labels

    for endpoint, other_endpoint in ("ab", "ba"):
        edges = salted_join(
            edges, labels.toDF(endpoint, "label"), endpoint, other_endpoint
        )
        edges = edges.select(other_endpoint, col("label").alias(endpoint))
    final_labels = connected_components(edges, pool_edges, seed + 1).toDF(
        "label", "final"
    )
    labels = salted_join(labels, final_labels, "label", "id", "left")
    return labels.selectExpr("id", "coalesce(final, label) AS label")


def relabel_by_min_id(components: DataFrame) -> DataFrame:
    """Relabel each component by its smallest id."""
    components = settle(components)
    min_ids = components.groupBy("label").agg(F.min("id").alias("smallest"))
    return salted_join(components, min_ids, "label", "id").selectExpr(
        "id", "smallest AS label"
    )


def _contract_edges(seed: int, pool: pa.Table) -> Columns:
    """Return each id in the pool, the lowest-ranked id reachable from it (its root), and the root's rank."""
    endpoints = np.concatenate([pool["a"], pool["b"]])
    hashes = mix_hashes(mix_hashes(mix_hashes(endpoints) + np.uint64(seed))).view(
        np.int64
    )
    ranks, first_indices, nodes = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = np.arange(len(ranks))
    edges = nodes.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return endpoints[first_indices], endpoints[first_indices[roots]], ranks[roots]
