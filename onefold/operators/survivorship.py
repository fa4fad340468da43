"""Merge each group of duplicates into one master record.

Members are ranked by completeness, with ties broken by lowest id. The top-ranked member is the
survivor and provides the master's id; each field takes the first non-null value in rank order.
The merge uses partial (map-side) aggregation and only processes records that have a duplicate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    isnotnull,
    lit,
    shiftright,
    sort_array,
    struct,
)

from onefold.model import CUSTOMERS, PRODUCTS, Entity
from onefold.operators.cleansing import clean
from onefold.operators.frames import repartition_small_input
from onefold.operators.joins import (
    BloomFilter,
    reuse_sketch,
    sparse_lookup_join,
    stage_with_sketch,
)
from onefold.operators.matching import (
    customer_components,
    add_group_stats,
    product_components,
)
from onefold.operators.numbering import add_row_number_by_group
from onefold.sources.scratch import stage_records

# Member lists are sorted in runs of at most 2 ** ID_RUN_BITS ids.
ID_RUN_BITS = 16

_COMPONENT_FINDERS = {CUSTOMERS: customer_components, PRODUCTS: product_components}


def completeness(entity: Entity) -> Column:
    """Return the number of non-null fields in a cleaned record."""
    return expr(" + ".join(f"int({field} IS NOT NULL)" for field in entity.clean))


def best_ranked_value(entity: Entity, column: str) -> Column:
    """Return an aggregate that selects the column's first non-null value in member rank order."""
    rank = f"struct(-completeness, {entity.id})"
    return expr(f"min_by({column}, CASE WHEN {column} IS NOT NULL THEN {rank} END)")


@dataclass(frozen=True)
class Resolution:
    """The result of duplicate resolution over the cleaned ``records`` of one entity.

    ``duplicates`` has a row for each member of a group of two or more: its id, ``completeness``,
    ``group_id``, ``group_size`` and ``survivor_id``. Both tables are staged. ``sieve`` is a Bloom
    filter on the duplicate ids that lets most other records bypass the joins with ``duplicates``.
    """

    entity: Entity
    records: DataFrame
    duplicates: DataFrame
    sieve: BloomFilter

    def members(self) -> DataFrame:
        """Return every record with its ``group_id``, ``group_size`` and ``survivor_id``."""
        record_id = col(self.entity.id)
        singleton_defaults = {
            "group_id": record_id,
            "group_size": lit(1),
            "survivor_id": record_id,
        }
        joined = self._candidates().join(
            self.duplicates.drop("completeness"), self.entity.id, "left"
        )
        joined = self.sieve.with_others(joined, self.records)
        members = joined.withColumns(
            {name: coalesce(name, value) for name, value in singleton_defaults.items()}
        )
        return reuse_sketch(members, self.duplicates)

    def merged_members(self) -> DataFrame:
        """Like ``members``, but only for groups of two or more."""
        return (
            self._candidates()
            .drop("completeness")
            .join(self.duplicates, self.entity.id)
        )

    def ranked_members(self) -> DataFrame:
        """Return every id with its ``survivor_id``, ``completeness`` and ``member_rank`` within its group."""
        id_column = self.entity.id
        scored = self.duplicates.select(id_column, "survivor_id", "completeness")
        ranked = add_row_number_by_group(
            scored, "survivor_id", [desc("completeness"), id_column], "member_rank"
        )
        singletons = self._singles().selectExpr(
            id_column,
            f"{id_column} AS survivor_id",
            "completeness",
            "1L AS member_rank",
        )
        return singletons.unionByName(ranked)

    def masters(self) -> DataFrame:
        """Return one master record per group, with ``group_size`` and its members' ``source_ids`` in rank order."""
        id_column = self.entity.id
        fields = list(self.entity.clean)
        merged = (
            self.merged_members()
            .groupBy("survivor_id")
            .agg(
                *(
                    best_ranked_value(self.entity, field).alias(field)
                    for field in fields
                ),
                count("*").alias("group_size"),
            )
            .join(self._member_lists(), "survivor_id", "left")
            .withColumnRenamed("survivor_id", id_column)
        )
        singletons = self._singles().selectExpr(
            id_column, *fields, f"array({id_column}) AS source_ids", "1L AS group_size"
        )
        return singletons.unionByName(merged)

    def repoint(self, children: DataFrame, child_id: str) -> DataFrame:
        """Remap the child rows' foreign keys to survivor ids; see the module-level ``repoint``."""
        return repoint(children, child_id, self.entity, self.duplicates)

    def _candidates(self) -> DataFrame:
        return self.sieve.candidates(self.records)

    def _singles(self) -> DataFrame:
        unmatched = self._candidates().join(
            self.duplicates, self.entity.id, "left_anti"
        )
        return self.sieve.with_others(unmatched, self.records)

    def _member_lists(self) -> DataFrame:
        """Return the member ids of each group in rank order.

        Each list is a single array value, so one task has to assemble it. That task only receives
        presorted arrays (runs) of bounded length. Spark prunes this branch of the plan from
        jobs that do not read the list.
        """
        id_column = self.entity.id
        run_keys = [
            (-col("completeness")).alias("tier"),
            shiftright(id_column, ID_RUN_BITS).alias("run"),
        ]
        runs = self.duplicates.groupBy("survivor_id", *run_keys).agg(
            sort_array(collect_list(id_column)).alias("ids")
        )
        sorted_runs = sort_array(collect_list(struct("tier", "run", "ids")))
        return runs.groupBy("survivor_id").agg(
            flatten(sorted_runs.ids).alias("source_ids")
        )


def repoint(
    children: DataFrame, child_id: str, parent: Entity, survivors: DataFrame
) -> DataFrame:
    """Remap each child's foreign key to its parent's ``survivor_id``, keeping the original as ``source_<id>``.

    Only non-surviving parents are joined, so all other foreign keys are unchanged, including orphaned ones.
    """
    foreign_key = parent.id
    id_mapping = survivors.filter(f"{foreign_key} != survivor_id").select(
        foreign_key, "survivor_id"
    )
    columns = list(children.columns)
    index = columns.index(foreign_key)
    columns[index : index + 1] = [
        f"coalesce(survivor_id, {foreign_key}) AS {foreign_key}",
        f"{foreign_key} AS source_{foreign_key}",
    ]
    return sparse_lookup_join(
        children, id_mapping, [foreign_key], by=child_id
    ).selectExpr(*columns)


def resolve_duplicates(entity: Entity, raw: DataFrame) -> Resolution:
    """Clean raw customers or products, group their duplicates and choose the survivors."""
    return resolve_cleaned_duplicates(
        entity, clean(entity, repartition_small_input(raw, entity.id))
    )


def resolve_cleaned_duplicates(entity: Entity, cleaned: DataFrame) -> Resolution:
    """Like ``resolve_duplicates``, but for records that are already cleaned."""
    records = stage_records(
        cleaned.withColumn("completeness", completeness(entity)),
        f"clean-{entity.plural}",
    )
    scored = records.select(entity.id, "completeness").join(
        _COMPONENT_FINDERS[entity](records), entity.id
    )
    scored = stage_with_sketch(
        scored, f"linked-{entity.plural}", [["component"]], by=entity.id
    )
    duplicates = add_group_stats(
        scored, entity.id, survivor_id=best_ranked_value(entity, entity.id)
    )
    duplicates = stage_with_sketch(
        duplicates, f"duplicate-{entity.plural}", [["survivor_id"]], by=entity.id
    )
    # Apply the not-null filter that an inner join would infer anyway, so all joins on the id reuse one shuffle.
    return Resolution(
        entity,
        records.filter(isnotnull(entity.id)),
        duplicates,
        BloomFilter(duplicates, [entity.id]),
    )
