"""Graph algorithms for linking words. Both converge in a logarithmic number of iterations.

Each iteration is materialized to Parquet rather than checkpointed. A checkpoint would inherit Spark's size
estimate, which multiplies at every join and reaches millions of digits after a dozen iterations.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from bindery.sources.workspace import checkpoint, working_copy


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each child node in a forest of ``node, parent`` edges.

    Uses pointer jumping: each iteration follows the ancestor's own pointer, doubling the distance covered.
    """
    ancestors = checkpoint(
        edges.selectExpr("node", "parent AS root", "1 AS depth", "true AS moved")
    )
    while not ancestors.filter("moved").isEmpty():
        next_hops = ancestors.selectExpr(
            "node AS root",
            "root AS next_root",
            "depth AS next_depth",
            "moved AS next_moved",
        )
        updated = ancestors.filter("moved").join(next_hops, "root", "left")
        updated = updated.selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "depth + zeroifnull(next_depth) AS depth",
            "coalesce(next_moved, false) AS moved",
        )
        ancestors = working_copy(
            ancestors.filter("NOT moved").union(updated).hint("rebalance"), "roots"
        )
    return ancestors.drop("moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected ``a, b`` edges with an arbitrary ID for its ``component``.

    Uses randomized contraction: each iteration maps every node to the lowest-hashed node among itself and
    its neighbours, using a new seed. This shrinks the graph by a constant factor (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    edges = working_copy(_deduplicate_edges(edges), "edges")
    contractions = []
    for seed in itertools.count():
        if contractions and edges.isEmpty():
            break
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = min_by("neighbour", xxhash64(lit(seed), "neighbour"))
        contraction = checkpoint(
            adjacency.groupBy("node").agg(representative.alias("component"))
        )
        contractions.append(contraction)
        for endpoint in ("a", "b"):
            edges = edges.join(contraction.toDF(endpoint, "merged"), endpoint).drop(
                endpoint
            )
            edges = edges.withColumnRenamed("merged", endpoint)
        edges = working_copy(_deduplicate_edges(edges), "edges")

    # Compose the contractions in reverse so the joins start with the smallest tables.
    components = contractions.pop()
    for contraction in reversed(contractions):
        components = contraction.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = components.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
