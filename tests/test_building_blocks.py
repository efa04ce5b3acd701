"""Test prefix sums, skew-aware joins and graph algorithms."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from bindery import settings
from bindery.operators.graphs import connected_components, find_roots
from bindery.operators.joins import SkewAwareLookup, fits_broadcast
from bindery.operators.ordering import top_per_group, with_rank, with_prefix_sums
from tests.helpers import configured, create_df, collect_rows, normalize_rows

pytestmark = pytest.mark.usefixtures("strained")


def test_prefix_sums_accumulate_across_range_partitions(spark):
    amounts = random.Random(0).choices([None, -3, 0, 1, 2**40], k=200)
    df = create_df(spark, "place int, amount long", enumerate(amounts)).repartition(5)
    expected_sums = itertools.accumulate((amount or 0 for amount in amounts), initial=0)
    prefix_sums = with_prefix_sums(df, ["place"], {"before": col("amount")})
    assert collect_rows(prefix_sums) == normalize_rows(
        zip(itertools.count(), amounts, expected_sums)
    )


def test_prefix_sums_reset_per_group_across_range_partitions(spark):
    data = [
        (group, position)
        for group, size in enumerate([1, 300, 2, 40])
        for position in range(size)
    ]
    df = create_df(spark, "group int, place int", data)
    prefix_sums = with_prefix_sums(df, ["place"], {"before": lit(1)}, within=["group"])
    assert collect_rows(prefix_sums) == normalize_rows(
        (group, position, position) for group, position in data
    )


def test_ranks_are_consecutive_in_sort_order(spark):
    df = create_df(
        spark, "word string, n int", [("b", 2), ("🌙", 1), ("a", 2), ("ﬂ", 1), ("c", 9)]
    )
    ranked = with_rank(df, [desc("n"), "word"]).select("rank", "word")
    assert collect_rows(ranked) == list(enumerate(["c", "a", "b", "ﬂ", "🌙"], 1))


def test_top_per_group_keeps_all_rows_of_small_groups(spark):
    df = create_df(spark, "group int, n int", [(1, 5), (1, 7), (1, 6), (None, 1)])
    top_rows = top_per_group(df, ["group"], [desc("n")], 2)
    assert collect_rows(top_rows) == normalize_rows(
        [(1, 7, 0), (1, 6, 1), (None, 1, 0)]
    )


def test_fits_broadcast_checks_size_in_bytes(spark):
    assert fits_broadcast(create_df(spark, "word string", [("short",)]))
    assert not fits_broadcast(create_df(spark, "word string", [("long" * 1000,)]))


@pytest.mark.parametrize("limit", [0, 600, 2**20])
def test_lookup_matches_left_join_for_any_broadcast_limit(spark, limit):
    rng = random.Random(0)
    values = {f"w{index}": index or None for index in range(60)}
    keys = [*values, *["w1"] * 40, *["unlisted"] * 20, "rare", None]
    data = [(row_id, *rng.choices(keys, k=2)) for row_id in range(400)]
    with configured(spark, {settings.BROADCAST_BYTES: limit}):
        lookup = SkewAwareLookup(
            create_df(spark, "word string, value int", values.items()), "word"
        )
        pairs = create_df(spark, "id int, a string, b string", data)
        joined = lookup.attach_each(pairs, {"a_": col("a"), "b_": col("b")})
        assert collect_rows(joined) == normalize_rows(
            (n, a, b, values.get(a), values.get(b)) for n, a, b in data
        )


def test_lookup_keeps_hot_key_distributed_across_partitions(spark):
    words = spark.range(6000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 'the', hex(id)) AS word"
    )
    lookup = SkewAwareLookup(
        words.groupBy("word").count().withColumn("value", lit(1)), "word", "count"
    )
    assert not lookup.is_small
    joined = lookup.attach(words).withColumn("task", spark_partition_id())
    partition_counts = joined.filter("word = 'the'").groupBy("task").count()
    assert [count for _, count in collect_rows(partition_counts) if count > 400] == []
    assert joined.filter("value = 1").count() == 6000


def test_find_roots_handles_arbitrary_depth(spark):
    edges = [(node, node - 1) for node in range(1, 14)] + [(50, 60), (51, 60)]
    roots = find_roots(create_df(spark, "node int, parent int", edges))
    assert collect_rows(roots) == normalize_rows(
        [(n, 0, n) for n in range(1, 14)] + [(50, 60, 1), (51, 60, 1)]
    )


def test_connected_components_of_chain_cycle_and_star(spark):
    chain = [(node, node + 1) for node in range(60)]
    cycle = [(100, 101), (101, 102), (102, 100), (101, 100), (100, 100)]
    star = [(200, node) for node in range(201, 230)]
    edges = create_df(spark, "a int, b int", chain + cycle + star + [(300, None)])
    members = {}
    for node, component in collect_rows(connected_components(edges)):
        members.setdefault(component, set()).add(node)
    expected = [set(range(61)), {100, 101, 102}, set(range(200, 230))]
    assert sorted(members.values(), key=min) == expected


def test_ranks_are_stable_after_shuffle_output_loss(spark):
    shuffled = (
        spark.range(5000).select((col("id") * 7 % 5000).alias("value")).repartition(5)
    )
    ranked = with_rank(shuffled, ["value"], first=0)
    expected = normalize_rows((value, value) for value in range(5000))
    assert normalize_rows(ranked.collect()) == expected
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert normalize_rows(ranked.collect()) == expected
