"""Rehearse the migration on a synthetic source with known duplicates.

The source is generated from a clean target: every customer and product gets a reformatted duplicate,
and half of its sales are reassigned to that duplicate. A correct migration merges every pair again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from onefold.functions.dates import timestamp_literal
from onefold.functions.money import amount_or_zero
from onefold.model import ENTITIES, Entity
from onefold.operators.corruption import (
    FORMAT_VARIATIONS,
    to_source_rows,
    generate_reformatted_duplicates,
    repoint_children_to_duplicates,
)
from onefold.operators.frames import union_all
from onefold.plans.load import Load, read_target_tables
from onefold.plans.transform import CHILD_BY_PARENT, control_amount, transform
from onefold.session import map_in_parallel, utc_now
from onefold.sources.scratch import new_scratch_folder, scratch_scope
from onefold.sources.store import TableStore
from onefold.sources.tables import EntityFrames, write_table


def run_rehearsal(
    spark: SparkSession, clean_tables: EntityFrames, folder: str, as_of: date
) -> DataFrame:
    """Write ``source`` and ``target`` under ``folder``; return each duplicate and whether its master was recovered.

    The migration reads only the written source. No validation gate is applied, so any data size can be rehearsed.
    """
    source_dfs = {
        entity: to_source_rows(entity, clean_tables[entity]) for entity in ENTITIES
    }
    duplicates = map_in_parallel(
        spark,
        lambda entity: generate_reformatted_duplicates(
            entity, source_dfs[entity], source_dfs[CHILD_BY_PARENT[entity]]
        ),
        CHILD_BY_PARENT,
    )
    for parent, child in CHILD_BY_PARENT.items():
        source_dfs[parent] = union_all([source_dfs[parent], duplicates[parent]])
        source_dfs[child] = repoint_children_to_duplicates(
            child, source_dfs[child], parent, duplicates[parent]
        )
    timestamp_columns = {
        "created_at": timestamp_literal(utc_now()),
        "updated_at": lit(None),
    }

    def write_source_table(entity: Entity) -> DataFrame:
        return write_table(
            source_dfs[entity].withColumns(timestamp_columns),
            f"{folder}/source",
            entity.source,
        )

    source = map_in_parallel(spark, write_source_table, ENTITIES)
    target = TableStore(spark, f"{folder}/target")
    with scratch_scope(spark):
        Load(target).run(
            transform(source, new_scratch_folder(spark, "transformed"), as_of)
        )
    results_df = union_all(
        _evaluate_recovery(parent, duplicates[parent], read_target_tables(target))
        for parent in CHILD_BY_PARENT
    )
    text_columns = [
        field
        for fields in FORMAT_VARIATIONS.values()
        for field in fields
        if field != "status_text"
    ]
    return results_df.select(
        "entity",
        "source_id",
        *text_columns,
        "status_text",
        "recovered",
        "child_rows",
        "amount",
    )


def _evaluate_recovery(
    parent: Entity, duplicates_df: DataFrame, target_tables: EntityFrames
) -> DataFrame:
    """Flag a duplicate as recovered if it and its original are a master's only members, and total that master's sales."""
    child = CHILD_BY_PARENT[parent]
    sales_df = (
        target_tables[child]
        .groupBy(parent.key)
        .agg(count("*").alias("child_rows"), control_amount(child.target))
    )
    merged_pairs_df = (
        target_tables[parent]
        .filter("size(source_ids) = 2")
        .selectExpr(
            "array_min(source_ids) AS original_id",
            f"array_max(source_ids) AS {parent.id}",
            parent.key,
        )
    )
    joined_df = duplicates_df.join(
        merged_pairs_df.join(sales_df, parent.key, "left"),
        ["original_id", parent.id],
        "left",
    )
    return joined_df.fillna({"child_rows": 0}).withColumns(
        {
            "entity": lit(parent.noun),
            "source_id": col("original_id"),
            "recovered": isnotnull(parent.key),
            "amount": amount_or_zero("amount"),
        }
    )
