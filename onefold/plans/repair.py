"""Repair target master records that newer data has merged into another duplicate group.

An upsert never deletes, so a stale master would remain alongside its replacement and still hold its unique
document, e-mail or code. Run this before a migration to give each group one row with a stable key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, nvl2

from onefold.functions.dates import timestamp_literal
from onefold.functions.logic import first_matching_case
from onefold.model import CONSOLIDATIONS, CUSTOMERS, LINEAGE, Entity
from onefold.operators.frames import union_all
from onefold.operators.joins import lookup_join
from onefold.operators.survivorship import resolve_duplicates
from onefold.plans.transform import CHILD_BY_PARENT
from onefold.session import map_in_parallel, utc_now
from onefold.sources.scratch import stage
from onefold.sources.store import TableStore


def repair_target(source: TableStore, target: TableStore) -> DataFrame:
    """Retire superseded customer and product masters, and return row counts by table and action."""
    resolutions = map_in_parallel(
        source.spark,
        lambda entity: resolve_duplicates(entity, source.require(entity.source)),
        CHILD_BY_PARENT,
    )
    remapping_df = union_all(
        retire_absorbed_masters(target, entity, resolution.members()).withColumn(
            "table_name", lit(entity.label)
        )
        for entity, resolution in resolutions.items()
    )
    return remapping_df.groupBy("table_name", "action").count()


def retire_absorbed_masters(
    target: TableStore, entity: Entity, survivors_df: DataFrame
) -> DataFrame:
    """Keep one stored master per group in ``survivors_df (id, survivor_id)`` and remap all references to it.

    The survivor's own row is kept ('current'); if there is none, the row with the lowest key is kept under
    the survivor's id ('renamed'). The others are deleted ('retired'), and rows missing from the source are left
    unchanged ('gone'). Invoices or lines, lineage and the consolidation audit are updated in the same commit.
    Returns each stored row's action, new id and key, and its child row count before the repair.
    """
    child = CHILD_BY_PARENT[entity]
    masters_df = target.require(entity.target)
    child_df = target.require(child.target)
    remapping_df = stage(
        _build_master_remapping(entity, masters_df, survivors_df), "moves"
    )
    changes_df = remapping_df.filter("action IN ('renamed', 'retired')").drop(entity.id)

    def remap_keys(df: DataFrame, by: str, *id_columns: str) -> DataFrame:
        replacements = {
            column: coalesce(f"new_{entity.id}", column) for column in id_columns
        } | {
            entity.key: coalesce(f"new_{entity.key}", entity.key),
            "updated_at": nvl2("action", timestamp_literal(utc_now()), "updated_at"),
        }
        return lookup_join(df, changes_df, [entity.key], by=by).withColumns(
            replacements
        )

    repaired_tables = {
        entity.target: remap_keys(masters_df, entity.id, entity.id).filter(
            "NOT action <=> 'retired'"
        ),
        child.target: remap_keys(child_df, child.id, entity.id),
    }
    if entity is CUSTOMERS and target.has(LINEAGE):
        lineage_df = remap_keys(target.read(LINEAGE), "customer_id", "survivor_id")
        repaired_tables[LINEAGE] = lineage_df.withColumn(
            "is_survivor", expr("customer_id = survivor_id")
        )
    if entity is CUSTOMERS and target.has(CONSOLIDATIONS):
        # Audit rows keep their historical survivor id; only the foreign key is remapped.
        repaired_tables[CONSOLIDATIONS] = remap_keys(
            target.read(CONSOLIDATIONS), "survivor_id"
        )
    map_in_parallel(
        target.spark,
        lambda table: target.replace(table, repaired_tables[table]),
        repaired_tables,
    )
    target.commit()

    child_counts_df = child_df.groupBy(entity.key).agg(count("*").alias(child.plural))
    return (
        remapping_df.join(child_counts_df, entity.key, "left")
        .select(*remapping_df.columns, child.plural)
        .fillna({child.plural: 0})
    )


def _build_master_remapping(
    entity: Entity, masters_df: DataFrame, survivors_df: DataFrame
) -> DataFrame:
    id_column, key_column = entity.id, entity.key
    membership_df = masters_df.select(id_column, key_column).join(
        survivors_df.select(id_column, "survivor_id"), id_column, "left"
    )
    membership_df = stage(membership_df, "stored-masters")
    retained_keys_df = (
        membership_df.dropna()
        .groupBy("survivor_id")
        .agg(
            expr(
                f"min_by({key_column}, struct({id_column} != survivor_id, {key_column}))"
            ).alias("kept_key")
        )
    )
    action_conditions = {
        "gone": col("survivor_id").isNull(),
        "current": col(id_column) == col("survivor_id"),
        "renamed": col(key_column) == col("kept_key"),
    }
    return lookup_join(
        membership_df, retained_keys_df, ["survivor_id"], by=id_column
    ).select(
        id_column,
        key_column,
        coalesce("survivor_id", id_column).alias(f"new_{id_column}"),
        coalesce("kept_key", key_column).alias(f"new_{key_column}"),
        first_matching_case(action_conditions, "retired").alias("action"),
    )
