"""Verify that a stored target satisfies every constraint of its schema.

The load validates the rows it writes, but neither Parquet nor the database tables created by this library
enforce constraints on other writers. The audit is read-only. Values and keys are pre-aggregated before
the shuffle, so even a placeholder value in a third of the rows causes no skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from onefold.functions.text import ACTIVE, INACTIVE, INVOICE_STATUSES
from onefold.model import ENTITIES, INVOICES, Entity
from onefold.operators.checks import ChecksFailedError
from onefold.operators.frames import aggregate_rows, melt, union_all
from onefold.session import map_in_parallel
from onefold.sources.store import TableStore
from onefold.sources.tables import EntityFrames, create_small_df

_RESULT_SCHEMA = "table_name string, column_name string, rule string, rows_checked bigint, violations bigint, first_id bigint"


@dataclass(frozen=True)
class ConstraintAudit:
    """Audit outcome: ``results`` has one row per constraint, and ``broken`` lists the violated constraints."""

    results: DataFrame
    broken: list[str]

    @property
    def ok(self) -> bool:
        return not self.broken

    def require(self) -> None:
        if self.broken:
            raise ChecksFailedError(f"Broken constraints: {', '.join(self.broken)}")


def audit_target(spark: SparkSession, folder: str) -> ConstraintAudit:
    """Run ``audit_tables`` on the latest version of the target in ``folder``."""
    target = TableStore(spark, folder)
    return audit_tables(
        map_in_parallel(spark, lambda entity: target.require(entity.target), ENTITIES)
    )


def audit_tables(tables: EntityFrames) -> ConstraintAudit:
    """Check the constraints of the four target tables, read from files or from a database.

    The rules are ``not_null``, ``unique``, ``width``, ``allowed`` (statuses), ``range`` (amounts) and
    ``reference`` (foreign keys). Values are compared exactly, and a null can only violate ``not_null``.
    Each result reports the number of rows checked, the number of violations and the lowest violating id.
    """
    spark = tables[INVOICES].sparkSession

    def audit_entity(entity: Entity) -> list[dict]:
        df = tables[entity]
        foreign_key_results = (
            _audit_foreign_key(entity, df, parent, tables[parent])
            for parent in entity.parents
        )
        results = union_all(
            [
                _audit_row_constraints(entity, df),
                _audit_uniqueness(entity, df),
                *foreign_key_results,
            ]
        ).collect()
        return [{"table_name": entity.label, **result.asDict()} for result in results]

    results = [
        result
        for entity_results in map_in_parallel(spark, audit_entity, ENTITIES).values()
        for result in entity_results
    ]
    violated_constraints = [
        "{table_name}.{column_name} {rule}".format(**result)
        for result in results
        if result["violations"]
    ]
    return ConstraintAudit(
        create_small_df(spark, results, _RESULT_SCHEMA), violated_constraints
    )


def _build_result_exprs(
    column: str, rule: str, scope_condition: str, violation_condition: str
) -> str:
    """Build the SQL select list for one constraint. The input must have a ``rows`` count and a ``first_id`` per group."""
    return f"""
        '{column}' AS column_name, '{rule}' AS rule,
        coalesce(sum(rows) FILTER (WHERE {scope_condition}), 0) AS rows_checked,
        coalesce(sum(rows) FILTER (WHERE {scope_condition} AND {violation_condition}), 0) AS violations,
        min(first_id) FILTER (WHERE {scope_condition} AND {violation_condition}) AS first_id
    """


def _audit_row_constraints(entity: Entity, df: DataFrame) -> DataFrame:
    """Check all row-level constraints in a single scan."""
    nullable_columns = entity.clean.keys() - {
        *entity.required,
        "status",
        *(parent.id for parent in entity.parents),
    }
    violation_conditions = {
        (column, "width"): f"length({column}) > {width}"
        for column, width in entity.widths.items()
    }
    violation_conditions |= {
        (name, "range"): f"{name} {'<=' if name == 'quantity' else '<'} 0"
        for name in entity.target_types
    }
    if "status" in entity.clean:
        violation_conditions["status", "allowed"] = (
            f"status NOT IN {INVOICE_STATUSES if entity is INVOICES else (ACTIVE, INACTIVE)}"
        )
    required_columns = (
        column for column in entity.target.columns if column not in nullable_columns
    )
    result_exprs = [
        _build_result_exprs(column, "not_null", "true", f"{column} IS NULL")
        for column in required_columns
    ]
    result_exprs += [
        _build_result_exprs(column, rule, f"{column} IS NOT NULL", condition)
        for (column, rule), condition in violation_conditions.items()
    ]
    return aggregate_rows(
        df.selectExpr("*", "1 AS rows", f"{entity.id} AS first_id"), result_exprs
    )


def _audit_uniqueness(entity: Entity, df: DataFrame) -> DataFrame:
    unique_columns = {
        column: col(column).cast("string")
        for column in (entity.id, entity.key, *entity.unique)
    }
    unpivoted_df = melt(
        df.withColumn("row_id", col(entity.id)),
        ["row_id"],
        unique_columns,
        "field",
        "value",
    )
    result_exprs = (
        _build_result_exprs(column, "unique", f"field = '{column}'", "rows > 1")
        for column in unique_columns
    )
    return aggregate_rows(
        _counted(unpivoted_df, ["field", "value"], "row_id"), result_exprs
    )


def _audit_foreign_key(
    entity: Entity, df: DataFrame, parent: Entity, parent_df: DataFrame
) -> DataFrame:
    parent_keys_df = parent_df.selectExpr(parent.key, "true AS is_known").distinct()
    references_df = _counted(df, [parent.key], entity.id).join(
        parent_keys_df, parent.key, "left"
    )
    return aggregate_rows(
        references_df,
        [
            _build_result_exprs(
                parent.key, "reference", f"{parent.key} IS NOT NULL", "is_known IS NULL"
            )
        ],
    )


def _counted(df: DataFrame, group_columns: list[str], id_column: str) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        count("*").alias("rows"), F.min(id_column).alias("first_id")
    )
