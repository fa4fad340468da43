"""Connected components: group records that are transitively linked by shared keys.

The graph is contracted iteratively. Each task contracts its edges into stars, every node is
assigned to the star with the lowest priority value among those it appears in, and the edges left
between stars form the next, much smaller graph. Star centers are chosen by a hash that is reseeded
in each iteration, so the expected number of iterations is logarithmic even for long chains of ascending
ids (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, min_by

from onefold.operators.frames import alias_columns
from onefold.operators.joins import fits_broadcast, build_hot_key_predicate, lookup_join
from onefold.sources.scratch import stage, stage_measured

# Approximate maximum number of edges that a task buffers in memory.
SLICE_EDGES = 2_000_000
# A key shared by more records than this is a hot key, and its edges are distributed across all tasks.
HOT_KEY_HOLDERS = 10_000

_STAR_SCHEMA = "node bigint, centre bigint, priority bigint, opens_slice boolean"


def find_components_by_keys(
    keys_df: DataFrame, id_col: str, key: list[str]
) -> DataFrame:
    """Return ``(id_col, component)`` for each record that shares a key with another record.

    Each record is linked only to the lowest id with the same key, so a key yields fewer edges than records.
    """
    # Edges are partitioned by b: those of a regular key are co-located, while those of a hot key are spread out.
    is_hot_key = f"holders > {HOT_KEY_HOLDERS}"
    edges = _add_key_hubs(keys_df, id_col, key).selectExpr(
        f"if({is_hot_key}, hub, {id_col}) AS a", f"if({is_hot_key}, {id_col}, hub) AS b"
    )
    return connected_components(edges).withColumnRenamed("node", id_col)


def connected_components(edges: DataFrame, most_edges: int | None = None) -> DataFrame:
    """Return ``(node, component)`` for the undirected ``edges (a, b)``, using one member's id as the component id.

    Self-loops are ignored, and nodes with no other edge are omitted. ``most_edges`` is an optional upper
    bound on the edge count, used to choose the number of partitions for the first iteration.
    """
    contractions = []
    for seed in count(1):
        # Unlike a repartition, a rebalance splits oversized partitions.
        balanced_edges = edges.filter("a != b").select("a", "b").hint("rebalance", "b")
        if most_edges is not None:
            # Larger partitions contract more edges locally, so coalesce as the graph shrinks.
            balanced_edges = balanced_edges.coalesce(2 * most_edges // SLICE_EDGES + 1)
        stars = balanced_edges.mapInArrow(
            _make_star_contractor(seed, SLICE_EDGES), _STAR_SCHEMA
        )
        stars, metrics = stage_measured(
            stars, "stars", slices=count_if("opens_slice"), size=F.count("*")
        )
        most_edges = metrics["size"]
        if metrics["slices"] <= 1:
            break
        best_centers = stars.groupBy("node").agg(
            min_by("centre", "priority").alias("into"), F.count("*").alias("stars")
        )
        node_mapping, metrics = stage_measured(
            best_centers, "contraction", shared_nodes=F.expr("count_if(stars > 1)")
        )
        if not metrics["shared_nodes"]:
            break
        node_mapping = node_mapping.drop("stars")
        contractions.append(node_mapping)
        edges = lookup_join(
            stars, node_mapping.toDF("centre", "b"), ["centre"], "inner", by="node"
        )
        edges = (
            edges.join(node_mapping.toDF("node", "a"), "node")
            .select("a", "b")
            .filter("a != b")
            .distinct()
        )

    components = stars.selectExpr("node", "centre AS component")
    for node_mapping in reversed(contractions):
        resolved_df = lookup_join(
            node_mapping.toDF("node", "via"),
            components.toDF("via", "component"),
            ["via"],
            by="node",
        )
        components = stage(
            resolved_df.selectExpr("node", "coalesce(component, via) AS component"),
            "components",
        )
    return components


def _add_key_hubs(keys_df: DataFrame, id_col: str, key: list[str]) -> DataFrame:
    """Return the rows with a shared key, adding the key's lowest id as ``hub`` and its row count as ``holders``.

    Keys account for most of the shuffle volume in grouping, so they are shuffled only once. A window would
    send all rows of a hot key to one task, so the few hot keys are aggregated and broadcast-joined instead.
    """
    agg_exprs = {"hub": F.min(id_col), "holders": F.count("*")}

    def aggregate_hubs(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(*alias_columns(agg_exprs)).filter("holders > 1")

    def add_hubs_with_window(df: DataFrame) -> DataFrame:
        window_exprs = {
            name: expr.over(Window.partitionBy(*key))
            for name, expr in agg_exprs.items()
        }
        return df.dropna(subset=key).withColumns(window_exprs).filter("holders > 1")

    if fits_broadcast(aggregate_hubs(keys_df)):
        return keys_df.join(aggregate_hubs(keys_df), key)
    if (is_hot_key := build_hot_key_predicate(keys_df, key)) is None:
        return add_hubs_with_window(keys_df)
    return add_hubs_with_window(keys_df.filter(~is_hot_key)).unionByName(
        keys_df.filter(is_hot_key).join(
            broadcast(aggregate_hubs(keys_df.filter(is_hot_key))), key
        )
    )


def _make_star_contractor(seed: int, max_buffered_edges: int) -> Callable:
    """Return the ``mapInArrow`` function that contracts edges into stars.

    It is a closure so that executors do not need to import this package.
    """

    def hash_ids(ids: np.ndarray) -> np.ndarray:
        """Apply a seeded bijective hash to 64-bit ids, giving each iteration a different node order."""
        bits = ids.view(np.uint64)
        for _ in range(3):
            bits = (bits + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
            bits ^= bits >> np.uint64(32)
        return bits.view(np.int64)

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in "ab" for batch in batches]
        )
        priority, first_index, inverse_index = np.unique(
            hash_ids(endpoints), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_index]
        parent = np.arange(len(nodes))
        a, b = np.split(inverse_index, 2)
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            roots_differ = parent[a] != parent[b]
            a = parent[a[roots_differ]]
            b = parent[b[roots_differ]]
        stars = {"node": nodes, "centre": nodes[parent], "priority": priority[parent]}
        return pa.record_batch(stars | {"opens_slice": np.arange(len(nodes)) == 0})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += batch.num_rows
            if edge_count >= max_buffered_edges:
                yield build_stars(buffer)
                buffer, edge_count = [], 0
        if edge_count:
            yield build_stars(buffer)

    return contract_partition
