"""Validate target constraints per row, so that one invalid row never fails a load."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    printf,
    struct,
    when,
    xxhash64,
)

from onefold.functions.json_values import record_json
from onefold.functions.logic import map_value
from onefold.functions.money import invalid_amount_conditions
from onefold.model import Entity
from onefold.operators.cascade import find_failed_items
from onefold.operators.frames import melt, union_all
from onefold.operators.joins import (
    KeySketch,
    BloomFilter,
    fits_broadcast,
    lookup_join,
    prefilter_by_broadcast,
    sparse_lookup_join,
)
from onefold.session import map_in_parallel
from onefold.sources.scratch import (
    stage,
    stage_with_count,
    stage_measured,
    stage_records,
)
from onefold.sources.tables import EntityFrames

# Message template per reject reason. Arguments are the column, its value and the conflicting row's id.
REJECT_MESSAGES = {
    "no_parent": "%1$s %2$s points to a row that was not accepted.",
    "too_wide": "%1$s does not fit its target column.",
    "missing": "%1$s is required but missing.",
    "bad_amount": "%1$s %2$s is below the least allowed value.",
    "duplicate": "%1$s '%2$s' must be unique, but the target row with source id %3$s holds it.",
}

_UNIQUE_VALUE_KEY = ["field", "value"]


class ConstraintResult(NamedTuple):
    """The accepted rows with their parents' surrogate keys, and reject records for the invalid rows."""

    accepted: DataFrame
    refused: DataFrame


def enforce_constraints(
    entity: Entity,
    incoming_df: DataFrame,
    existing_df: DataFrame,
    parents: EntityFrames,
) -> ConstraintResult:
    """Split transformed rows into accepted and rejected, as if they were upserted sequentially by id.

    Master records are ordered by their lowest member id. ``parents`` holds the target rows that
    incoming rows may reference. ``incoming_df`` is scanned several times, so it should be
    materialized, ideally with a ``KeySketch`` of its foreign keys.
    """
    validated_df = incoming_df
    for parent, parent_df in parents.items():
        parent_keys = prefilter_by_broadcast(
            parent_df.select(parent.id, parent.key), incoming_df, [parent.id]
        )
        validated_df = lookup_join(
            validated_df, parent_keys, [parent.id], by=entity.id, keys_like=incoming_df
        )
    validated_df = validated_df.withColumn("fault", build_row_violation_expr(entity))
    if not entity.unique:
        return ConstraintResult(
            validated_df.filter("fault IS NULL"),
            _build_rejects(entity, _add_row_violations(entity, incoming_df, parents)),
        )
    if parents:
        validated_df = stage_records(validated_df, f"judged-{entity.plural}")
    upsert_order = array_min("source_ids") if entity.merged else col(entity.id)
    valid_df = validated_df.filter("fault IS NULL").select(
        entity.id, upsert_order.alias("turn"), *entity.unique
    )
    conflicts = find_uniqueness_violations(
        valid_df, existing_df, entity.id, list(entity.unique)
    )
    conflicts = conflicts.selectExpr(
        entity.id,
        f"{_build_violation_sql('duplicate', 'field', 'value', 'holder_id')} AS clash",
    )
    bloom_filter = BloomFilter(conflicts, [entity.id])
    validated_df = bloom_filter.with_others(
        bloom_filter.candidates(validated_df).join(conflicts, entity.id, "left"),
        validated_df,
    )
    validated_df = validated_df.withColumn("fault", coalesce("fault", "clash"))
    return ConstraintResult(
        validated_df.filter("fault IS NULL"), _build_rejects(entity, validated_df)
    )


def build_row_violation_expr(entity: Entity) -> Column:
    """Return an expression for a row's constraint violation, or null if it has none. Uniqueness is not checked.

    The row must already have its parents' surrogate keys. The result reports the first applicable
    reason and the first target column that triggers it.
    """
    length_conditions = {
        column: f"length({column}) > {width}" for column, width in entity.widths.items()
    }
    overflow_conditions = {
        column: f"{column} IS NOT NULL AND try_cast({column} AS {data_type}) IS NULL"
        for column, data_type in entity.target_types.items()
    }
    conditions = {
        "no_parent": {parent.id: f"{parent.key} IS NULL" for parent in entity.parents},
        "too_wide": length_conditions | overflow_conditions,
        "missing": {column: f"{column} IS NULL" for column in entity.required},
        "bad_amount": invalid_amount_conditions(entity),
    }
    when_clauses = (
        f"WHEN {column_conditions[column]} THEN {_build_violation_sql(reason, repr(column), column)}"
        for reason, column_conditions in conditions.items()
        for column in entity.target.columns
        if column in column_conditions
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def find_uniqueness_violations(
    incoming_df: DataFrame, existing_df: DataFrame, id_col: str, unique: list[str]
) -> DataFrame:
    """Return the rows that would violate a unique constraint if upserted sequentially in ``turn`` order.

    The result is ``(id_col, field, value, holder_id)``, where ``holder_id`` is the row holding the value at that point.

    An existing row releases its value when an update that changes it is accepted, so a row can depend
    on the outcome of earlier rows. Only one incoming row per value is eligible: the first one ordered
    after all rows that would release the value. It gets the value if all of those rows are accepted.

    With multiple unique columns, incoming rows should not share a value, which master records never do.
    If they do, the constraints still hold, but a row may be rejected unnecessarily.
    """
    columns = {column: col(column) for column in unique}
    incoming_values = melt(
        incoming_df, [id_col, "turn"], columns, *_UNIQUE_VALUE_KEY
    ).withColumn("is_claim", lit(True))
    existing_values = melt(
        existing_df, [id_col], columns, *_UNIQUE_VALUE_KEY
    ).withColumn("is_claim", lit(False))
    all_values = union_all(
        [
            incoming_values,
            prefilter_by_broadcast(existing_values, incoming_values, _UNIQUE_VALUE_KEY),
        ]
    )
    sketch = KeySketch(all_values, [_UNIQUE_VALUE_KEY], by=id_col)
    value_stats = (
        _filter_conflict_candidates(all_values, sketch, id_col)
        .groupBy(*_UNIQUE_VALUE_KEY)
        .agg(
            (F.min(id_col) != F.max(id_col)).alias("contested"),
            (~F.min("is_claim")).alias("is_held"),
            min_by(id_col, "turn").alias("first_claimant"),
        )
    )
    conflicting_values, conflict_counts = stage_measured(
        value_stats.filter("contested"),
        "contested-values",
        all=count("*"),
        held=count_if("is_held"),
    )
    if not conflict_counts["all"]:
        return incoming_values.selectExpr(
            id_col, *_UNIQUE_VALUE_KEY, f"{id_col} AS holder_id"
        ).limit(0)
    if len(unique) == 1 and not conflict_counts["held"]:
        # No row depends on the outcome of another, so each value goes to the first row that claims it.
        holders = conflicting_values.selectExpr(
            *_UNIQUE_VALUE_KEY, "first_claimant AS holder_id"
        )
        claims_with_holder = sparse_lookup_join(
            sketch.describes(incoming_values),
            holders,
            _UNIQUE_VALUE_KEY,
            "inner",
            by=id_col,
        )
        return stage(
            claims_with_holder.filter(f"{id_col} != holder_id").select(
                id_col, *_UNIQUE_VALUE_KEY, "holder_id"
            ),
            "clashes",
        )

    conflicting_rows = (
        sparse_lookup_join(
            sketch.describes(all_values),
            conflicting_values.select(*_UNIQUE_VALUE_KEY),
            _UNIQUE_VALUE_KEY,
            "left_semi",
            by=id_col,
        )
        .groupBy(*_UNIQUE_VALUE_KEY, id_col)
        .agg(F.max("is_claim").alias("claims"), (~F.min("is_claim")).alias("holds"))
        .join(incoming_df.select(id_col, "turn"), id_col, "left")
    )
    conflicting_rows, metrics = stage_measured(
        conflicting_rows,
        "parties",
        releases=expr("count_if(holds AND NOT claims AND turn IS NOT NULL)"),
    )
    eligibility_df = lookup_join(
        sketch.describes(conflicting_rows),
        _find_eligible_claimants(conflicting_rows, id_col),
        _UNIQUE_VALUE_KEY,
        by=id_col,
    )
    ineligible_df = eligibility_df.filter("claims AND NOT turn <=> contender").select(
        id_col, "turn"
    )
    if not metrics["releases"]:
        return _find_conflicting_holders(
            conflicting_rows, ineligible_df, id_col, unique
        )

    releases = eligibility_df.filter("holds AND NOT claims AND contender IS NOT NULL")
    required_df = releases.selectExpr("contender AS item", "turn AS thing")
    provided_df = releases.join(ineligible_df, "turn", "left_anti").selectExpr(
        "turn AS item", "turn AS thing"
    )
    cascaded_failures = conflicting_rows.join(
        find_failed_items(required_df, provided_df).toDF("turn"), "turn", "left_semi"
    )
    return _find_conflicting_holders(
        conflicting_rows, union_all([ineligible_df, cascaded_failures]), id_col, unique
    )


def _filter_conflict_candidates(
    values_df: DataFrame, sketch: KeySketch, id_col: str
) -> DataFrame:
    """Keep the rows whose value is shared with another row, allowing false positives. The scan also populates ``sketch``.

    Nearly every value belongs to a single row, so a large table is first grouped by a hash, which is much
    smaller than the value. Hash collisions only add false positives, so they never change the final result.
    """
    if fits_broadcast(values_df):
        return sketch.rows
    digest = xxhash64(*_UNIQUE_VALUE_KEY)
    digest_stats = sketch.rows.groupBy(digest.alias("digest")).agg(
        (F.min(id_col) != F.max(id_col)).alias("contested")
    )
    shared_digests, shared_count = stage_with_count(
        digest_stats.filter("contested").select("digest"), "shared-digests"
    )
    if not shared_count:
        return values_df.limit(0)
    return BloomFilter(shared_digests, ["digest"], always=True).candidates(
        values_df.withColumn("digest", digest)
    )


def _add_row_violations(
    entity: Entity, incoming_df: DataFrame, parents: EntityFrames
) -> DataFrame:
    """Add the ``fault`` column. Joining only the few missing parent ids avoids staging or shuffling all rows."""

    def find_missing_parent_ids(parent: Entity) -> DataFrame:
        missing_ids = (
            incoming_df.select(parent.id)
            .distinct()
            .join(parents[parent], parent.id, "left_anti")
        )
        return stage(
            missing_ids.withColumn(parent.key, lit(0)), f"absent-{parent.plural}"
        )

    flagged_df = incoming_df
    for parent, missing_ids in map_in_parallel(
        incoming_df.sparkSession, find_missing_parent_ids, parents
    ).items():
        placeholder_key = when(isnotnull(parent.id) & isnull(parent.key), 0)
        flagged_df = sparse_lookup_join(
            flagged_df, missing_ids, [parent.id], by=entity.id, keys_like=incoming_df
        )
        flagged_df = flagged_df.withColumn(parent.key, placeholder_key)
    return flagged_df.withColumn("fault", build_row_violation_expr(entity))


def _build_rejects(entity: Entity, validated_df: DataFrame) -> DataFrame:
    message_args = ("fault.cause_column", "fault.cause_value", "fault.holder_id")
    return validated_df.filter("fault IS NOT NULL").select(
        lit(entity.label).alias("table_name"),
        col(entity.id).alias("source_id"),
        "fault.*",
        printf(map_value(col("fault.reason"), REJECT_MESSAGES), *message_args).alias(
            "message"
        ),
        record_json(
            column
            for column in entity.transformed.columns
            if column in validated_df.columns
        ).alias("record_json"),
    )


def _build_violation_sql(
    reason: str, column: str, value: str, holder_id: str = "NULL"
) -> str:
    """Return SQL for a violation struct. ``column``, ``value`` and ``holder_id`` are SQL expressions."""
    cause_fields = f"{column} AS cause_column, string({value}) AS cause_value, bigint({holder_id}) AS holder_id"
    return f"struct('{reason}' AS reason, {cause_fields})"


def _find_conflicting_holders(
    conflicting_rows: DataFrame, rejected_df: DataFrame, id_col: str, unique: list[str]
) -> DataFrame:
    """For each rejected row, return its first unique value held by another row at upsert time and the lowest holder id."""
    outcomes = conflicting_rows.join(
        rejected_df.select(id_col, lit(True).alias("lost")).distinct(), id_col, "left"
    )
    is_applied = "turn IS NOT NULL AND lost IS NULL"
    holder_intervals = outcomes.filter(f"holds OR {is_applied}").selectExpr(
        *_UNIQUE_VALUE_KEY,
        f"{id_col} AS id",
        "if(holds, NULL, turn) AS since",
        f"if({is_applied} AND NOT claims, turn, NULL) AS till",
    )
    # Among rows that hold a value for the whole load, the two lowest ids suffice to find one other than the rejected row.
    row_number = F.row_number().over(
        Window.partitionBy(*_UNIQUE_VALUE_KEY, "since", "till").orderBy("id")
    )
    holder_intervals = (
        holder_intervals.withColumn("place", row_number)
        .filter("place <= 2")
        .groupBy(*_UNIQUE_VALUE_KEY)
    )
    holder_intervals = holder_intervals.agg(
        collect_list(struct("id", "since", "till")).alias("tenures")
    )
    is_held_at_upsert = (
        f"t.id != {id_col} AND (t.since > turn OR t.till < turn) IS NOT TRUE"
    )
    rejected_claims = lookup_join(
        outcomes.filter("claims AND lost"),
        holder_intervals,
        _UNIQUE_VALUE_KEY,
        by=id_col,
        keys_like=conflicting_rows,
    )
    rejected_claims = rejected_claims.withColumn(
        "holder_id", expr(f"array_min(filter(tenures, t -> {is_held_at_upsert}).id)")
    )
    sort_key = struct(isnull("holder_id"), array_position(lit(unique), col("field")))
    first_conflict = min_by(struct(*_UNIQUE_VALUE_KEY, "holder_id"), sort_key).alias(
        "clash"
    )
    return stage(
        rejected_claims.groupBy(id_col).agg(first_conflict).select(id_col, "clash.*"),
        "clashes",
    )


def _find_eligible_claimants(conflicting_rows: DataFrame, id_col: str) -> DataFrame:
    """Return the ``turn`` of the one row eligible for each conflicting value, omitting values with no eligible row.

    An existing row keeps its value if it is not in the load or is upserted with the same value, which blocks all other rows.
    """
    holders = (
        conflicting_rows.filter("holds")
        .groupBy(*_UNIQUE_VALUE_KEY)
        .agg(
            expr("count_if(turn IS NULL OR claims)").alias("staying"),
            expr("max(turn) FILTER (WHERE NOT claims)").alias("free_after"),
        )
    )
    eligible_df = lookup_join(
        conflicting_rows.filter("claims"),
        holders,
        _UNIQUE_VALUE_KEY,
        by=id_col,
        keys_like=conflicting_rows,
    ).filter(
        "coalesce(staying, 0) = int(holds) AND (free_after IS NULL OR turn > free_after)"
    )
    return stage(
        eligible_df.groupBy(*_UNIQUE_VALUE_KEY).agg(F.min("turn").alias("contender")),
        "contenders",
    )
