"""Tests for connected components, including edge pools small enough to require multiple passes."""

import itertools
import random

import pytest

from bindery.llm.components import POOL_EDGES, connected_components, relabel_by_min_id
from tests.helpers import create_df, collect_rows, normalize_rows


@pytest.mark.parametrize("pool_edges", [200, POOL_EDGES])
def test_labels_paths_stars_and_cliques_by_min_id(spark, pool_edges):
    path = range(400)
    star = random.Random(0).sample(range(1000, 2**62), 300)
    clique = range(-9, -1)
    boundary_ids = (-(2**63), 2**63 - 1)
    edges = [
        *itertools.pairwise(path),
        *((leaf, star[0]) for leaf in star),
        *itertools.permutations(clique, 2),
        boundary_ids,
        (500, 500),
    ]
    components_df = relabel_by_min_id(
        connected_components(create_df(spark, "x long, y long", edges), pool_edges)
    )
    expected = [
        (node, min(nodes))
        for nodes in (path, star, clique, boundary_ids)
        for node in nodes
    ]
    assert collect_rows(components_df) == normalize_rows(expected)


def test_empty_graph_has_no_components(spark):
    assert (
        collect_rows(connected_components(create_df(spark, "a long, b long", []))) == []
    )
