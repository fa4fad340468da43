"""Parallel computation of cascading failures among sequentially applied items.

Items are numbered in application order. An item succeeds only if each of its dependencies is
provided by an earlier successful item, so one failure can propagate to many later items: files
that depend on a rejected file, or rows that need a rejected row to release a unique value.

Spark first reduces the required and provided resources to a dependency graph. A file that references
a million parent rows in another file becomes a single edge, and only the edges are processed sequentially.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from onefold.operators.frames import union_all
from onefold.operators.joins import KeySketch, lookup_join, stage_with_sketch
from onefold.sources.scratch import stage_with_count

# Target number of edges per range partition.
RANGE_EDGES = 500_000

_SUPPLIER_SET_KEY = ["lead", "mark"]


def find_failed_items(required_df: DataFrame, provided_df: DataFrame) -> DataFrame:
    """Return the ``item`` numbers that fail because of an unmet dependency.

    Both inputs have columns ``(item, thing)``, where ``thing`` is the required or provided resource.
    Items that fail for other reasons must be excluded from ``provided_df``. Each iteration range-partitions
    the remaining items and processes each partition in order, assuming that suppliers in earlier partitions
    succeed. A failure chain therefore costs one iteration per partition boundary it crosses, not one per item.
    """
    edges = build_dependency_graph(required_df, provided_df).withColumn(
        "first_offer", col("lead")
    )
    failed_dfs = []
    while True:
        sketch = KeySketch(edges, [_SUPPLIER_SET_KEY], by="item")
        edges, edge_count = stage_with_count(sketch.rows, "dependencies")
        num_partitions = max(math.ceil(edge_count / RANGE_EDGES), 1)
        partitioned_df = edges.select(
            "item", "is_need", "first_offer", *_SUPPLIER_SET_KEY
        ).repartitionByRange(num_partitions, "item")
        propagated_df = partitioned_df.sortWithinPartitions("item").mapInArrow(
            _make_failure_propagator(), "item bigint"
        )
        failed_df, failed_count = stage_with_count(propagated_df, "failed")
        failed_dfs.append(failed_df)
        if not failed_count or num_partitions == 1:
            return union_all(failed_dfs)
        edges = sketch.describes(
            edges.join(failed_df, "item", "left_anti").drop("first_offer")
        )
        first_suppliers = (
            edges.filter("NOT is_need")
            .groupBy(*_SUPPLIER_SET_KEY)
            .agg(F.min("item").alias("first_offer"))
        )
        edges = lookup_join(edges, first_suppliers, _SUPPLIER_SET_KEY, by="item")


def build_dependency_graph(required_df: DataFrame, provided_df: DataFrame) -> DataFrame:
    """Return the distinct edges ``(item, is_need, lead, mark)`` between items and supplier sets.

    Resources provided by the same items become available together, so they share one node, identified by
    the first supplier (``lead``) and a checksum of all suppliers (``mark``). An item either depends on a set
    or belongs to it. Resources that no item requires produce no edge; those with no supplier have a null ``lead``.
    """
    events = union_all(
        [
            required_df.withColumn("is_need", lit(True)),
            provided_df.withColumn("is_need", lit(False)),
        ]
    )
    events = stage_with_sketch(events, "needs-and-offers", [["thing"]], by="item")
    suppliers = events.groupBy("thing").agg(
        F.max("is_need").alias("is_needed"),
        expr("min(item) FILTER (WHERE NOT is_need) AS lead"),
        expr(
            "xxhash64(sum(CAST(xxhash64(item) AS decimal(19, 0))) FILTER (WHERE NOT is_need)) AS mark"
        ),
    )
    edges = lookup_join(
        events, suppliers.filter("is_needed"), ["thing"], "inner", by="item"
    )
    return edges.select("item", "is_need", *_SUPPLIER_SET_KEY).distinct()


def _make_failure_propagator() -> Callable:
    """Return the ``mapInArrow`` function that propagates failures within one range partition.

    It is a closure so that executors do not need to import this package.
    """

    def propagate_failures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
        range_start = None
        available_sets = set()
        failed_items = []
        for item, item_edges in groupby(edges, key=itemgetter(0)):
            range_start = item if range_start is None else range_start
            dependencies_met, provided_sets = True, []
            for (
                _,
                is_dependency,
                first_active_supplier,
                first_supplier,
                checksum,
            ) in item_edges:
                if not is_dependency:
                    provided_sets.append((first_supplier, checksum))
                elif first_active_supplier is None or (
                    first_active_supplier >= range_start
                    and (first_supplier, checksum) not in available_sets
                ):
                    dependencies_met = False
            if dependencies_met:
                available_sets.update(provided_sets)
            else:
                failed_items.append(item)
        yield pa.record_batch({"item": pa.array(failed_items, pa.int64())})

    return propagate_failures
