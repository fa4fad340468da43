"""Explain merges by finding the shortest path of shared match keys from each merged customer to its survivor."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from onefold.operators.frames import union_all
from onefold.operators.joins import lookup_join
from onefold.operators.matching import (
    MATCH_KEY_COLUMNS,
    key_priority,
    extract_match_keys,
)
from onefold.sources.scratch import stage_with_count, stage_measured

# Number of edges (customer to shared match key) that one task searches in memory.
SLICE_LINKS = 200_000

_RESULT_SCHEMA = (
    "customer_id bigint, survivor_id bigint, hops int, via_id bigint, via_key string"
)


def compute_merge_distances(members: DataFrame) -> DataFrame:
    """Return each merged member's distance in ``hops`` to its survivor and the first edge of that path.

    ``members`` holds the cleaned customers in groups of two or more, with their ``survivor_id``.
    ``via_id`` is the lowest id among the neighbours one hop closer to the survivor.

    Runs a multi-source breadth-first search (BFS) from all survivors, one hop per iteration, dropping
    visited keys. The first iteration resolves most customers. Once a group's remaining edges fit within
    ``SLICE_LINKS``, a single task finishes it in memory, so long chains do not need an iteration per hop.
    """
    edges_df = extract_match_keys(members, "customer_id", "survivor_id").withColumn(
        "reached", expr("customer_id = survivor_id")
    )
    result_dfs = []
    for hops in count(1):
        expanded_df, metrics = stage_measured(
            _expand_frontier(edges_df), "hops", open_links=F.sum(size("open_keys"))
        )
        reached_df = expanded_df.filter("via_id IS NOT NULL").withColumn(
            "hops", lit(hops)
        )
        result_dfs.append(
            reached_df.select("customer_id", "survivor_id", "hops", "via_id", "via_key")
        )

        edges_df = expanded_df.selectExpr(
            "customer_id",
            "survivor_id",
            "via_id IS NOT NULL AS reached",
            "inline(open_keys)",
        )
        large_groups_df = (
            edges_df.groupBy("survivor_id").count().filter(col("count") > SLICE_LINKS)
        )
        large_groups_df, large_group_count = stage_with_count(
            large_groups_df, "large-groups"
        )
        small_group_edges_df = lookup_join(
            edges_df, large_groups_df, ["survivor_id"], "left_anti", by="customer_id"
        )
        result_dfs.append(
            _run_partitioned_bfs(small_group_edges_df, hops, metrics["open_links"] or 0)
        )
        if not large_group_count:
            return union_all(result_dfs)
        edges_df = lookup_join(
            edges_df, large_groups_df, ["survivor_id"], "left_semi", by="customer_id"
        )


def _expand_frontier(edges_df: DataFrame) -> DataFrame:
    """Advance the BFS one hop, returning each unvisited customer's predecessor, if any, and unvisited keys."""
    keys_df = edges_df.groupBy(*MATCH_KEY_COLUMNS).agg(
        expr("min(if(reached, customer_id, NULL)) AS via"),
        F.count("*").alias("holders"),
    )
    return (
        lookup_join(
            edges_df.filter("NOT reached"),
            keys_df.filter("holders > 1"),
            MATCH_KEY_COLUMNS,
            "inner",
            by="customer_id",
        )
        .groupBy("customer_id", "survivor_id")
        .agg(
            F.min("via").alias("via_id"),
            min_by(
                "key_type", when(isnotnull("via"), struct("via", key_priority()))
            ).alias("via_key"),
            collect_list(when(isnull("via"), struct(*MATCH_KEY_COLUMNS))).alias(
                "open_keys"
            ),
        )
    )


def _run_partitioned_bfs(
    edges_df: DataFrame, completed_hops: int, edge_count: int
) -> DataFrame:
    """Finish the BFS in memory for groups of bounded size, hashing many groups into each slice."""
    num_slices = max(
        edges_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edge_count / SLICE_LINKS),
    )
    sliced_df = edges_df.withColumns(
        {
            "slice": pmod(xxhash64("survivor_id"), lit(num_slices)),
            "strength": key_priority(),
        }
    )
    return sliced_df.groupBy("slice").applyInArrow(
        _make_bfs_task(completed_hops), _RESULT_SCHEMA
    )


def _make_bfs_task(completed_hops: int) -> Callable:
    """Build the function that runs BFS on one slice. It is a closure, so executors need not import this package."""

    def run_bfs(edges: pa.Table) -> pa.Table:
        edges_by_customer = defaultdict(list)
        customers_by_key = defaultdict(list)
        visited = set()
        for edge in edges.sort_by("strength").to_pylist():
            edges_by_customer[edge["customer_id"]].append(edge)
            customers_by_key[edge["key_type"], edge["key_value"]].append(
                edge["customer_id"]
            )
            if edge["reached"]:
                visited.add(edge["customer_id"])
        results, frontier, hops = [], set(visited), completed_hops
        while frontier:
            outgoing_edges = [
                edge
                for via_id in sorted(frontier)
                for edge in edges_by_customer[via_id]
            ]
            frontier, hops = set(), hops + 1
            for edge in outgoing_edges:
                for neighbour in (
                    set(customers_by_key.pop((edge["key_type"], edge["key_value"]), ()))
                    - visited
                ):
                    visited.add(neighbour)
                    frontier.add(neighbour)
                    results.append(
                        (
                            neighbour,
                            edge["survivor_id"],
                            hops,
                            edge["customer_id"],
                            edge["key_type"],
                        )
                    )
        id_fields = [(name, pa.int64()) for name in ("customer_id", "survivor_id")]
        result_type = pa.struct(
            [
                *id_fields,
                ("hops", pa.int32()),
                ("via_id", pa.int64()),
                ("via_key", pa.string()),
            ]
        )
        return pa.Table.from_struct_array(pa.array(results, result_type))

    return run_bfs
