"""Incremental reconciliation metrics for a target, at a cost proportional to what the run wrote.

Row counts and amounts are stored per key range, computed by reading each range back after it is written.
Orphans are also counted per range. An upsert never removes a parent key, so a range without orphans
can only gain them among the rows the run wrote, and a range with orphans can only lose them when it is
rewritten or new parents are inserted. Any other change to the tables triggers a full recount.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from onefold.model import ENTITIES, ID, INVOICES, RELATIONS, TEXT, Entity, Table
from onefold.operators.checks import Totals
from onefold.operators.joins import prefilter_by_broadcast
from onefold.operators.upsert import KEPT
from onefold.session import map_in_parallel
from onefold.sources.ranges import MIN_LONG, RANGE_COLUMN, range_start_for_row, scan
from onefold.sources.scratch import stage
from onefold.sources.store import TableStore

# Metadata key for the cached orphan counts per relation and range, and the signature of the tables they came from.
ORPHANS_METADATA_KEY = "orphans"

CountsByRange = dict[int, int]


def get_stored_totals(store: TableStore, tables: Mapping[Entity, Table]) -> Totals:
    """Return the control totals of stored tables, computed from their per-range statistics."""
    totals = {entity: store.totals(table) for entity, table in tables.items()}
    return {entity.plural: row_count for entity, (row_count, _) in totals.items()} | {
        "total": totals[INVOICES][1]
    }


def count_orphans(
    before: TableStore, target: TableStore, grown: Collection[Entity]
) -> dict[str, int]:
    """Count the rows whose foreign key matches no parent, per relation, and cache the counts in the target's metadata.

    ``target`` must differ from ``before`` by at most one upsert per table, with inserts only for the entities in ``grown``.
    """
    tables = [entity.target for entity in ENTITIES]
    cached_counts = before.notes.get(ORPHANS_METADATA_KEY)
    is_cache_valid = cached_counts is not None and cached_counts[
        "tables"
    ] == before.signature(tables)

    def count_for_relation(relation: str) -> CountsByRange:
        child, parent = RELATIONS[relation]
        if is_cache_valid:
            return _recount_affected_orphans(
                before,
                target,
                child,
                parent,
                dict(cached_counts[relation]),
                parent in grown,
            )
        return _count_orphans_by_range(
            _count_children_by_parent(target.read(_get_physical_table(child)), parent),
            target.read(parent.target),
            parent,
        )

    counts = map_in_parallel(target.spark, count_for_relation, RELATIONS)
    serialized_counts = {
        relation: sorted(by_range.items()) for relation, by_range in counts.items()
    }
    target.notes[ORPHANS_METADATA_KEY] = serialized_counts | {
        "tables": target.signature(tables)
    }
    return {relation: sum(by_range.values()) for relation, by_range in counts.items()}


def _recount_affected_orphans(
    before: TableStore,
    target: TableStore,
    child: Entity,
    parent: Entity,
    cached_counts: CountsByRange,
    has_new_parents: bool,
) -> CountsByRange:
    old_partitions = set(before.parts(child.target))
    affected_partitions = []
    counts = {}
    for partition in target.parts(child.target):
        if partition not in old_partitions or (
            partition.start in cached_counts and has_new_parents
        ):
            affected_partitions.append(partition)
        elif partition.start in cached_counts:
            counts[partition.start] = cached_counts[partition.start]
    if not affected_partitions:
        return counts
    had_orphans = range_start_for_row(
        child.target, (partition.start for partition in old_partitions)
    ).isin(list(cached_counts))
    candidates_df = scan(
        target.spark, _get_physical_table(child), affected_partitions
    ).filter((col("action") != KEPT) | had_orphans)
    child_counts_df = stage(_count_children_by_parent(candidates_df, parent), "links")

    def count_unmatched(parents: DataFrame) -> CountsByRange:
        return _count_orphans_by_range(
            child_counts_df,
            prefilter_by_broadcast(
                parents.select(parent.key), child_counts_df, [parent.key]
            ),
            parent,
        )

    # A key is normally in the range containing the parent's id, but only a full scan can confirm that it is missing.
    if count_unmatched(target.read(parent.target, around=child_counts_df)):
        counts |= count_unmatched(target.read(parent.target))
    return counts


def _get_physical_table(entity: Entity) -> Table:
    return entity.target.extended(**{RANGE_COLUMN: ID, "action": TEXT})


def _count_children_by_parent(child_df: DataFrame, parent: Entity) -> DataFrame:
    """Pre-aggregate child rows by range and parent, so that parents with many children do not skew the join."""
    return child_df.groupBy(
        coalesce(RANGE_COLUMN, lit(MIN_LONG)).alias(RANGE_COLUMN), parent.id, parent.key
    ).count()


def _count_orphans_by_range(
    child_counts_df: DataFrame, parents: DataFrame, parent: Entity
) -> CountsByRange:
    return dict(
        child_counts_df.join(parents, parent.key, "left_anti")
        .groupBy(RANGE_COLUMN)
        .agg(F.sum("count"))
        .collect()
    )
