"""Set-based upserts and surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from onefold.model import Entity
from onefold.operators.numbering import add_row_number
from onefold.sources.ranges import RangeLayout

# Values of the ``action`` column returned by ``upsert``.
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key_columns: Sequence[str],
    preserve: Iterable[str] = (),
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` and return all rows, each with the ``action`` taken on it.

    An incoming row overwrites the entire existing row, even with nulls, except for the insert-only
    columns in ``preserve``. No rows are deleted. Both inputs must be unique on ``key_columns``.
    """
    preserve = set(preserve)
    value_columns = [column for column in incoming.columns if column not in key_columns]
    old = existing.select(*key_columns, struct(*value_columns).alias("old"))
    new = incoming.select(*key_columns, struct(*value_columns).alias("new"))

    def build_merge_expr(column: str) -> str:
        preferred, fallback = ("old", "new") if column in preserve else ("new", "old")
        return f"if({preferred} IS NOT NULL, {preferred}.{column}, {fallback}.{column}) AS {column}"

    action = f"CASE WHEN new IS NULL THEN '{KEPT}' WHEN old IS NULL THEN '{INSERTED}' ELSE '{UPDATED}' END"
    return old.join(new, list(key_columns), "full").selectExpr(
        *key_columns, *map(build_merge_expr, value_columns), f"{action} AS action"
    )


def action_counts() -> dict[str, Column]:
    """Return aggregates that count the inserted and updated rows in an ``upsert`` result."""
    return {action: count_if(col("action") == action) for action in (INSERTED, UPDATED)}


def get_max_key(entity: Entity, existing: DataFrame) -> int:
    return existing.agg(F.max(entity.key)).first()[0] or 0


def new_keys(
    entity: Entity, rows: DataFrame, after: int, layout: RangeLayout | None = None
) -> DataFrame:
    """Return ``(id, key)`` for new rows, with consecutive surrogate keys in id order starting at ``after + 1``.

    Rows already partitioned by ``layout`` are numbered without another shuffle.
    """
    order_by, own_range = (
        (layout.on, layout.range_no) if layout else ([entity.id], None)
    )
    return add_row_number(
        rows.select(*order_by), order_by, entity.key, after, own_range=own_range
    ).select(entity.id, entity.key)


def assign_consecutive_keys(
    entity: Entity, rows: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return ``(id, key, is_new)`` for all rows, reusing existing keys and generating the rest with ``new_keys``."""
    existing_keys = rows.select(entity.id).join(
        existing.select(entity.id, entity.key), entity.id
    )
    generated_keys = new_keys(
        entity,
        rows.join(existing, entity.id, "left_anti"),
        get_max_key(entity, existing),
    )
    return existing_keys.withColumn("is_new", lit(False)).unionByName(
        generated_keys.withColumn("is_new", lit(True))
    )
