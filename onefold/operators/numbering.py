"""Consecutive row numbering without window functions, which would move a table or large group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from onefold.operators.joins import lookup_join
from onefold.sources.scratch import stage


def add_row_number(
    rows: DataFrame,
    order_by: list[Column | str],
    name: str,
    after: int = 0,
    range_name: str | None = None,
    own_range: Column | None = None,
) -> DataFrame:
    """Add consecutive row numbers as column ``name``, starting at ``after + 1``; ties are broken arbitrarily.

    Rows are range-partitioned by ``order_by`` and numbered within each partition. They are staged
    before the partitions are counted, because range boundaries are sampled and would change on
    recomputation. Only one summary row per partition is collected to the driver. If ``range_name``
    is set, each row's range index is added as a column with that name.

    If the rows are already range-partitioned by ``order_by``, with each range in a single task, pass
    the zero-based range index as ``own_range`` to skip the sampling and the shuffle.
    """
    if own_range is None:
        rows = rows.repartitionByRange(*order_by)
        own_range = spark_partition_id()
    staged = stage(
        rows.sortWithinPartitions(*order_by).withColumns(
            {"range_no": own_range, "slot": monotonically_increasing_id()}
        ),
        "numbering",
    )
    range_stats = sorted(
        staged.groupBy("range_no").agg(F.min("slot"), count("*")).collect()
    )
    offsets = [0] * (range_stats[-1].range_no + 1 if range_stats else 1)
    for range_no, first_slot, row_count in range_stats:
        offsets[range_no] = after + 1 - first_slot
        after += row_count
    row_number = expr(
        f"slot + array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    )
    result = staged.withColumn(name, row_number).drop("slot")
    return (
        result.withColumnRenamed("range_no", range_name)
        if range_name
        else result.drop("range_no")
    )


def add_row_number_by_group(
    rows: DataFrame, group_column: str, order_by: list[Column | str], name: str
) -> DataFrame:
    """Like ``add_row_number``, but restart at 1 for each group. Scales to groups of any size."""
    numbered = add_row_number(rows, [group_column, *order_by], name)
    group_offsets = numbered.groupBy(group_column).agg(
        (F.min(name) - 1).alias("rows_before")
    )
    joined = lookup_join(numbered, group_offsets, [group_column], "inner", by=name)
    return joined.withColumn(name, col(name) - col("rows_before")).drop("rows_before")


def add_running_count(
    rows: DataFrame, order_by: str, flag: str, name: str
) -> DataFrame:
    """Add column ``name`` with the inclusive running count of rows where ``flag`` is true. The flag must not be null."""
    numbered = add_row_number_by_group(
        add_row_number(rows, [order_by], name), flag, [order_by], "among_like"
    )
    return numbered.withColumn(
        name, expr(f"if({flag}, among_like, {name} - among_like)")
    ).drop("among_like")
