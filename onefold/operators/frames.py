"""Small helpers for shaping and sizing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

# Bytes per core between which an input is worth spreading out; see ``spread``.
_REPARTITION_MIN_BYTES = 64 * 1024
_REPARTITION_MAX_BYTES = 16 * 1024 * 1024
# Less input than this does not pay for a task and a file of its own; see ``scattered``.
_MIN_TASK_BYTES = 1024 * 1024
# Tasks per core at most, since an unknown size is estimated as enormous.
_MAX_TASK_WAVES = 64


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column that a frame lacks is null there."""
    return reduce(
        lambda upper, lower: upper.unionByName(lower, allowMissingColumns=True), frames
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def melt(
    rows: DataFrame,
    keep: list[str],
    values: Mapping[str, Column],
    name: str,
    value: str,
) -> DataFrame:
    """One row per input row and non-null entry of ``values``, with the entry's name and value."""
    wide = rows.select(*keep, *alias_columns(values))
    entries = ", ".join(f"'{entry}', `{entry}`" for entry in values)
    return wide.selectExpr(
        *keep, f"stack({len(values)}, {entries}) AS ({name}, {value})"
    ).filter(f"{value} IS NOT NULL")


def aggregate_rows(rows: DataFrame, select_lists: Iterable[str]) -> DataFrame:
    """One result row for each list of aggregates. Unlike with a ``groupBy``, none is lost on empty input."""
    return rows.selectExpr(
        f"inline(array({', '.join(f'struct({columns})' for columns in select_lists)}))"
    )


def combine_aggregates(figures: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row aggregates into one row, without a join."""
    stacked = union_all(figures)
    return stacked.agg(*(F.max(column).alias(column) for column in stacked.columns))


def stringify_source_ids(masters: DataFrame) -> DataFrame:
    """Write ``source_ids`` as ``'7,3,12'``, for readers that cannot take arrays."""
    return masters.withColumn(
        "source_ids", array_join(col("source_ids").cast("array<string>"), ",")
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """The optimizer's size estimate, on which it also bases its choice of join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_input(rows: DataFrame, row_id: str) -> DataFrame:
    """Put every core to work on costly expressions over an input with too few row groups to split.

    A large input splits by itself and is returned as it is, so this never shuffles much.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        not _REPARTITION_MIN_BYTES
        <= estimate_size_bytes(rows) // cores
        <= _REPARTITION_MAX_BYTES
    ):
        return rows
    return rows.repartition(cores, row_id)


def repartition_by_size(rows: DataFrame, by: list[str], like: DataFrame) -> DataFrame:
    """Deal out rows that may have bunched up, over as many tasks as the size of the table ``like`` calls for."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(like)
    first_wave = min(size // _MIN_TASK_BYTES + 1, cores)
    return rows.repartition(
        max(first_wave, min(size // _REPARTITION_MAX_BYTES, _MAX_TASK_WAVES * cores)),
        *by,
    )
