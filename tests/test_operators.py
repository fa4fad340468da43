"""Tests for the generic operators against brute-force references, using skewed keys and many partitions."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from onefold.operators import cascade, components, joins
from onefold.operators.frames import union_all
from onefold.operators.numbering import add_row_number, add_row_number_by_group
from onefold.operators.upsert import upsert
from tests.support import assert_same_records

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def largest_task_share(df):
    partition_sizes = Counter(
        df.select(spark_partition_id().alias("task")).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    groups = set()
    while neighbours:
        group, frontier = set(), {next(iter(neighbours))}
        while frontier:
            group |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - group
        groups.add(frozenset(group))
    return groups


def test_connected_components_of_chains_hubs_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "SLICE_EDGES", 50)
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(3000)]
    edges += [(node, 5000) for node in range(4000, 6000)]
    edges += [
        (rng.randrange(7000, 9000), rng.randrange(7000, 9000)) for _ in range(1100)
    ]
    edges += [(-(2**63), 2**63 - 1), (-1, -1), (1, 0), (1, 0)]
    nodes_by_component = defaultdict(list)
    for node, component_id in components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        nodes_by_component[component_id].append(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)
    assert all(
        component_id in nodes and len(nodes) == len(set(nodes))
        for component_id, nodes in nodes_by_component.items()
    )


@pytest.mark.parametrize("range_edges", [600, cascade.RANGE_EDGES])
def test_cascade_matches_sequential_processing(spark, monkeypatch, range_edges):
    monkeypatch.setattr(cascade, "RANGE_EDGES", range_edges)
    rng = random.Random(2)
    requires = [
        (item, rng.randrange(150))
        for item in range(400)
        for _ in range(rng.randrange(3))
    ]
    provides = [
        (item, rng.randrange(150))
        for item in range(400)
        for _ in range(rng.randrange(3))
    ]
    # Add a long dependency chain in which each item depends on the previous one and the first item fails.
    requires += [(item, item - 1) for item in range(1000, 3000)]
    provides += [(item, item) for item in range(1000, 3000)]
    available, expected = set(), []
    for item in sorted({item for item, _ in requires + provides}):
        if all(
            resource in available for consumer, resource in requires if consumer == item
        ):
            available |= {
                resource for provider, resource in provides if provider == item
            }
        else:
            expected.append({"item": item})
    dfs = [
        spark.createDataFrame(rows, "item long, thing long")
        for rows in (requires, provides)
    ]
    assert_same_records(cascade.find_failed_items(*dfs), expected)


def test_dependency_graph_has_one_edge_per_provider_set_not_per_resource(spark):
    def create_events_df(*spans):
        return union_all(
            spark.range(*bounds).selectExpr(f"{item}L AS item", "id AS thing")
            for item, *bounds in spans
        )

    # Item 1 has an unmet dependency. Item 2 provides half of item 1's resources, which satisfies item 3 but not item 4.
    provides_df = create_events_df((1, 0, 20_000), (2, 0, 10_000), (2, 50_000, 60_000))
    requires_df = create_events_df((1, -1, 0), (3, 0, 10_000), (4, 0, 20_000))
    edges = (
        cascade.build_dependency_graph(requires_df, provides_df)
        .select("item", "is_need")
        .collect()
    )
    assert sorted(edges) == [
        (1, False),
        (1, False),
        (1, True),
        (2, False),
        (3, True),
        (4, True),
        (4, True),
    ]
    assert sorted(cascade.find_failed_items(requires_df, provides_df).collect()) == [
        (1,),
        (4,),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_and_avoids_skew(spark, how):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS k", "-id AS v")
    joined_df = joins.lookup_join(df, lookup_df, ["k"], how, by="id")
    assert_same_records(joined_df, df.join(lookup_df, "k", how))
    assert largest_task_share(joined_df) < 0.15


def test_tiled_join_matches_plain_join_and_avoids_skew(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    left_df, right_df = (
        spark.range(300).selectExpr(f"id AS {side}", "if(id < 150, 0, id div 2) AS k")
        for side in "ab"
    )
    joined_df = joins.tiled_join(left_df, right_df.filter("b % 5 > 0"), ["k"])
    assert_same_records(joined_df, left_df.join(right_df.filter("b % 5 > 0"), "k"))
    assert largest_task_share(joined_df) < 2 / spark.sparkContext.defaultParallelism


def test_pairs_in_blocks_returns_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 7)
    rows = [
        (row_id, 0 if row_id < 60 else row_id // 2 if row_id < 91 else None)
        for row_id in range(100)
    ]
    pairs_df = joins.pairs_in_blocks(
        spark.createDataFrame(rows, "id long, k long"), ["k"], "id"
    )
    expected = [
        {"a": a, "b": b}
        for (a, key_a), (b, key_b) in combinations(rows, 2)
        if key_a == key_b is not None
    ]
    assert_same_records(pairs_df.selectExpr("a.id AS a", "b.id AS b"), expected)


def test_row_numbers_have_no_gaps_across_partitions(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, -1, id % 40) AS team")
    assert_same_records(
        add_row_number(df, [desc("id")], "n", after=10),
        df.withColumn("n", 5010 - col("id")),
    )
    expected_df = df.selectExpr(
        "*", "bigint(row_number() OVER (PARTITION BY team ORDER BY id DESC)) AS n"
    )
    assert_same_records(
        add_row_number_by_group(df, "team", [desc("id")], "n"), expected_df
    )


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    schema = "id long, value string, since string"
    stored_df = spark.createDataFrame(
        [(1, "a", "then"), (2, "b", None), (4, None, None)], schema
    )
    incoming_df = spark.createDataFrame([(2, None, "now"), (3, None, "now")], schema)
    upserted_df = upsert(stored_df, incoming_df, ["id"], preserve=["since"])
    assert sorted(upserted_df.collect()) == [
        (1, "a", "then", "kept"),
        (2, None, None, "updated"),
        (3, None, "now", "inserted"),
        (4, None, None, "kept"),
    ]
    assert_same_records(
        upsert(upserted_df, incoming_df, ["id"], preserve=["since"]).drop("action"),
        upserted_df.drop("action"),
    )
